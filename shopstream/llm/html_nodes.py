"""Block elements of an HTML page with features that tell content from page furniture."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np

# Quotes hold a value only right after "=".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)>?", re.S
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style template noscript title textarea select svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "html body div section article main header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd"
    " table thead tbody tfoot tr td th caption blockquote pre figure figcaption details summary address dialog hgroup".split()
)
#: Elements that another one of the same group ends.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
TAG_GROUPS = ("article main", "nav menu", "header hgroup", "footer", "aside", "form fieldset dialog", "p blockquote pre", "h1 h2 h3 h4 h5 h6",
              "ul ol dl", "li dt dd", "table tbody tr td th", "div section", "figure figcaption")
#: Words in class, id and role that name what an element is for.
NAME_GROUPS = (
    "content article post entry story main body text blog page",
    "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner adsense",
    "comment comments reply replies respond disqus discussion reviews",
    "sidebar side aside related recommended widget widgets share social trending more",
    "footer foot copyright bottom legal contentinfo",
    "header head masthead topbar top brand logo",
    "cookie cookies consent notice alert warning popup modal overlay gdpr message",
    "form login signin signup search subscribe newsletter register contact",
)
_TAG = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
_NAME = {name: i for i, group in enumerate(NAME_GROUPS) for name in group.split()}
#: Features of text and place, then the groups of the block's tag and names, then those of its ancestors.
FLAGS = len(TAG_GROUPS) + len(NAME_GROUPS)
N_FEATURES = 11 + 2 * FLAGS


class Page(NamedTuple):
    """Blocks in page order; ``parent`` is -1 for the root. ``texts`` are (block, text) in page order."""

    parent: list[int]
    tags: list[str]
    names: list[str]
    children: list[int]
    links: list[int]
    texts: list[tuple[int, str]]


def parse(page: str) -> Page:
    """The page's blocks and their own text. Broken markup never fails; open elements end where their parent does."""
    out = Page([-1], ["html"], [""], [0], [0], [])
    stack: list[tuple[str, int]] = [("html", 0)]
    open_tags: Counter[str] = Counter()
    run: list[str] = []
    in_link = False
    at = 0

    def flush() -> None:
        text = html.unescape("".join(run)).split()
        run.clear()
        if text:
            out.texts.append((stack[-1][1], " ".join(text)))

    while True:
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece:
            run.append(piece)
            out.links[stack[-1][1]] += len(piece) * in_link
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN and not found["end"]:
            end = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not found["end"]
        elif tag in VOID:
            run.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = False
            if found["end"]:
                ended = not open_tags[tag]
                while not ended:
                    last, _ = stack.pop()
                    open_tags[last] -= 1
                    ended = last == tag
                continue
            if tag in ("html", "body"):
                continue
            if stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
                open_tags[stack.pop()[0]] -= 1
            parent = stack[-1][1]
            out.children[parent] += 1
            for column, value in zip(out[:5], (parent, tag, found["attrs"], 0, 0)):
                column.append(value)
            stack.append((tag, len(out.parent) - 1))
            open_tags[tag] += 1
        elif tag == "head" and not found["end"]:
            end = re.compile(r"</head\s*>|<body", re.I).search(page, at)
            at = end.start() if end else at
    flush()
    return out


def block_features(page: Page) -> np.ndarray:
    """One row of N_FEATURES a block: text density of the subtree, place in the tree and among siblings, tag, names."""
    n = len(page.parent)
    chars, runs, stops, tags = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    links = np.array(page.links, float)
    for block, text in page.texts:
        chars[block] += len(text)
        runs[block] += 1
        stops[block] += text.count(".") + text.count(",")
    depth = np.zeros(n)
    for i in range(1, n):
        depth[i] = depth[page.parent[i]] + 1
    for i in range(n - 1, 0, -1):
        for column in (chars, runs, stops, tags, links):
            column[page.parent[i]] += column[i]
    parent = np.maximum(page.parent, 0)
    siblings = np.array(page.children)[parent]
    place, seen, same = np.zeros(n), {}, {}
    for i in range(1, n):
        place[i] = seen[parent[i]] = seen.get(parent[i], 0) + 1
        same[parent[i], page.tags[i]] = same.get((parent[i], page.tags[i]), 0) + 1
    x = np.zeros((n, N_FEATURES))
    x[:, :11] = np.column_stack([
        depth, np.log1p(chars), links / np.maximum(chars, 1), chars / tags, chars / np.maximum(runs, 1), 100 * stops / np.maximum(chars, 1),
        siblings, place / np.maximum(siblings, 1), chars / max(chars[0], 1), chars / np.maximum(chars[parent], 1),
        [same.get((p, t), 1) for p, t in zip(parent.tolist(), page.tags)],
    ])
    for i, (tag, names) in enumerate(zip(page.tags, page.names)):
        if tag in _TAG:
            x[i, 11 + _TAG[tag]] = 1
        if names:
            for match in NAMES.finditer(names):
                for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", match[1] or match[2] or match[3] or "").lower()):
                    if word in _NAME:
                        x[i, 11 + len(TAG_GROUPS) + _NAME[word]] = 1
        if i:
            above = x[page.parent[i], 11:]
            x[i, 11 + FLAGS :] = np.maximum(above[:FLAGS], above[FLAGS:])
    return x
