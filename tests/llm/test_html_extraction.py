from __future__ import annotations

import random
import re
import time

from shopstream.llm.html_extraction import MARK, compose_page, main_texts, page_texts, train_trees, with_main_text
from shopstream.llm.html_nodes import parse

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><div class="cookie-notice">We use cookies on this site.</div>
<nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">Menu two</a></li></ul></nav><!-- <p>no</p> -->
<article><h1>A &amp; B</h1><p>First   para&shy;graph with <b>bold</b>ness, and\n more words in it.<br>After a break.
<p>Second paragraph, not closed, with <a href="#">a link</a> in the middle of it.</p><script>var t="</p>";</script>
<div class="ad">Buy this now.</div><ul><li>One item of a list</li><li>Another item of it</li></ul></article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with this at all, dear author.</p></div></section>
<aside class="sidebar"><h3>Related</h3><a href="/c">Other story</a></aside>
<form><label>Mail</label><input><button>Send</button></form><footer>&copy; 2025 Somebody</footer></body></html>"""


def test_article_without_furniture():
    text = main_texts([PAGE], train_trees())[0]
    assert text == ("A & B First para\xadgraph with boldness, and more words in it. After a break. Second paragraph, not closed,"
                    " with a link in the middle of it. One item of a list Another item of it")


def test_held_out_layouts():
    rng, right, kept, wanted = random.Random(99), 0, 0, 0
    for _ in range(150):
        page = compose_page(rng)
        parsed = parse(page)
        true = sum(len(t) for b, t in parsed.texts if MARK in parsed.names[b])
        texts = {t for b, t in parsed.texts if MARK in parsed.names[b]}
        found = main_texts([page], train_trees())[0]
        right += sum(len(t) for t in texts if t in found)
        kept, wanted = kept + len(re.sub(" ", "", found)), wanted + true
    assert right / wanted > 0.95 and kept < 1.05 * wanted


def test_given_pages_give_their_articles(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    found = {r.page_id: r for r in page_texts(spark, small_dir).collect()}
    for page in pages:
        article = re.search(r"<article>(.*?)(</article>|\Z)", page.html, re.S)[1]
        parsed = parse(article)
        assert found[page.page_id].text == " ".join(t for _, t in parsed.texts)


def test_stray_quotes_keep_text():
    page = PAGE.replace("<p>Second", "<p don't>It's the second one. Second").replace('<a href="#">', """<a href = "#>" title='"' it's>""")
    text = main_texts([page], train_trees())[0]
    assert "break. It's the second one. Second paragraph, not closed, with a link in the middle" in text


def test_deeply_nested_pages():
    """Time grows with the number of blocks, not with its square."""
    started = time.process_time()
    parsed = parse("<div>" * 100_000 + "deep" + "</div>" * 99_999 + "<p>after")
    assert [(text, parsed.parent[block]) for block, text in parsed.texts] == [("deep", 99_999), ("after", 1)]
    assert len(main_texts(["<div>" * 100_000 + "deep"], train_trees())) == 1
    assert time.process_time() - started < 60


def test_odd_pages(spark):
    odd = [None, "", "<", "plain words", "<p>", "<div " * 50, "<a href='x>never closed", "<p>" + "long " * 50000, "<!-- open", "</p></div>x"]
    rows = with_main_text(spark.createDataFrame([(i, h, 1) for i, h in enumerate(odd)], "page_id int, html string, text int")).collect()
    assert len(rows) == len(odd) and all(r.text is not None for r in rows)
    assert with_main_text(spark.createDataFrame([], "html string")).count() == 0
