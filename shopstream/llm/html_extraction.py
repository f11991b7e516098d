"""Main text of web pages, by boosted trees over the blocks of a page.

The trees judge every block by its subtree's text density, its depth and
siblings, its tag and the words in its attributes. Judgements are then made
consistent from the leaves up: nothing inside a dropped block can be kept, and
of all such choices the likeliest one as a whole is taken.

The trees are trained on layouts that this module composes, since what is main
text is known for them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.boosted_trees import Trees, fit, log_odds
from shopstream.llm.html_nodes import NAME_GROUPS, Page, block_features, parse
from shopstream.sources.tables import read_table

TRAINING_PAGES = 700
#: Attribute that marks main text in composed pages; it is not a feature.
MARK = "data-main"
PAGES_AT_A_TIME = 256
#: Added to a block's log odds: a lost paragraph is worse than a kept caption.
KEEP_MORE = 0.75


def compose_page(rng: random.Random) -> str:
    """A page of made-up words in a random layout, its main text marked with :data:`MARK`."""

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice([".", ","]) if rng.random() < 0.12 else w for w in made)

    def named(group: int) -> str:
        name = rng.choice(NAME_GROUPS[group].split())
        return f'{rng.choice(["class", "id"])}="{rng.choice(["", "site-", "block "])}{name}{rng.choice(["", "-box", " wide"])}"'

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.6 else " ".join(items)

    def box(tag: str, group: int, inner: str) -> str:
        plain = tag != "div" and rng.random() < 0.5
        return f"<{tag}>{inner}</{tag}>" if plain else f"<{rng.choice([tag, 'div'])} {named(group)}>{inner}</div></{tag}>"

    def prose(low: int, high: int) -> str:
        return "".join(f"<p>{words(8, 70)}</p>" for _ in range(rng.randint(low, high)))

    def furniture() -> str:
        return rng.choice([
            lambda: box("nav", 1, links(2, 9)),
            lambda: box("div", 2, rng.choice([words(2, 40), prose(1, 2)])),
            lambda: box("aside", 4, f"<h3>{words(1, 3)}</h3>" + rng.choice([links(2, 8), prose(1, 2)])),
            lambda: box("div", 7, rng.choice([words(5, 40), prose(1, 1)])),
            lambda: box("form", 8, f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>" + rng.choice(["", prose(1, 1)])),
        ])()

    def comments() -> str:
        rows = "".join(f"<{t}>{rng.choice([prose(1, 3), words(4, 60)])}</{t}>" for t in [rng.choice(["li", "div", "article"])] for _ in range(rng.randint(1, 8)))
        return box("section", 3, f"<h3>{words(1, 3)}</h3>{rows}")

    mark = f' {MARK}=""'
    body = [f"<h{rng.choice('112')}{mark}>{words(2, 14)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 20])):
        tag = rng.choices(["p", "h2", "ul", "blockquote", "pre", "table", "div"], [14, 2, 1, 1, 1, 1, 2])[0]
        cell = {"ul": "li", "table": "td"}.get(tag)
        inner = "".join(f"<{cell}{mark}>{words(2, 20)}</{cell}>" for _ in range(rng.randint(2, 6))) if cell else words(1, 8) if tag == "h2" else words(1, rng.choice([6, 40, 110]))
        if rng.random() < 0.2:
            inner += f' <a href="/x">{words(1, 6)}</a> {words(1, 8)}'
        body.append(f"<{tag}{mark}>{inner}</{tag}>")
        if rng.random() < 0.07:
            body.append(furniture())
    if rng.random() < 0.25:
        body.append(comments())
    article = "".join(body)
    article = rng.choice([f"<article>{article}</article>", f"<main>{article}</main>", f"<div {named(0)}>{article}</div>",
                          f"<div {named(0)}><article {named(0)}>{article}</article></div>", f"<div>{article}</div>"])
    before = [box("header", 6, words(1, 5) + rng.choice(["", links(2, 6)]))] * (rng.random() < 0.6) + [furniture() for _ in range(rng.randint(0, 3))]
    after = [comments()] * (rng.random() < 0.35) + [furniture() for _ in range(rng.randint(0, 2))]
    after += [box("footer", 5, rng.choice([words(2, 40), links(2, 8), prose(1, 2)]))] * (rng.random() < 0.8)
    page = "".join(before) + article + "".join(after)
    return f"<html><body>{f'<div id=wrapper>{page}</div>' if rng.random() < 0.3 else page}</body></html>"


@lru_cache(maxsize=1)
def train_trees() -> Trees:
    """Trees fitted on TRAINING_PAGES composed pages; a block is wanted if it holds any main text."""
    rng, x, y = random.Random(17), [], []
    for _ in range(TRAINING_PAGES):
        page = parse(compose_page(rng))
        wanted = [MARK in names for names in page.names]
        for i in range(len(wanted) - 1, 0, -1):
            wanted[page.parent[i]] |= wanted[i]
        x.append(block_features(page)[1:])
        y += wanted[1:]
    return fit(np.concatenate(x), np.array(y, float))


def kept_blocks(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of blocks in which no kept block is inside a dropped one."""
    odds = np.clip(odds + KEEP_MORE, -20, 20)
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parent[i]] += max(keep[i], drop[i])
        drop[page.parent[i]] += drop[i]
    kept = [True] * len(keep)
    for i in range(1, len(keep)):
        kept[i] = kept[page.parent[i]] and keep[i] > drop[i]
    return kept


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """Main text of each page, its blocks joined by single blanks; empty if there is none."""
    texts = []
    for at in range(0, len(pages), PAGES_AT_A_TIME):
        parsed = [parse(p or "") for p in pages[at : at + PAGES_AT_A_TIME]]
        features = [block_features(p) for p in parsed]
        odds = np.split(log_odds(trees, np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        for page, own in zip(parsed, odds):
            kept = kept_blocks(page, own)
            texts.append(" ".join(text for block, text in page.texts if kept[block]))
    return texts


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the column ``into`` (replaced if present): the page's main text, empty if it has none or is null."""
    trees = pages.sparkSession.sparkContext.broadcast(train_trees())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(main_texts(batch.to_pylist(), trees.value), pa.string())

    # Declared nondeterministic so that further columns made from the text do not run it again.
    return pages.withColumn(into, extract.asNondeterministic()(F.col(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
