"""File readers: drop files, map files, text, and report output."""

from __future__ import annotations

import os

from shopstream.operators import words as W
from shopstream.sources import category_map as M
from shopstream.sources import drops as D
from shopstream.sources.text import declare_tsv_table, write_tsv

from .compare import assert_same_rows


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    os.utime(path, (mtime, mtime))


def test_read_views_and_orders_from_files(spark, work_dir):
    # Made-up drop files: good lines, a blank line, a broken line, a quoted quantity.
    root = os.path.join(work_dir, "drops")
    _write(os.path.join(root, "inbox", "product-views_20260301_000000.json"),
           '{"userid":"u1","properties":{"productid":"p1"}}\n\n{"userid":"u2"\n{"userid":"u3"}\n', 1_700_000_000)
    _write(os.path.join(root, "inbox", "orders_20260301_000000.json"),
           '{"userid":"u1","lineitems":[{"productid":"p1","quantity":2}],"orderid":7}\n'
           '{"userid":"u1","lineitems":[{"productid":"p1","quantity":"2"}]}\n', 1_700_000_000)
    views = D.read_views(spark, os.path.join(root, "*", "product-views_*.json"))
    got = views.select("drop_file", "line_no", "userid", "productid", "archived_as").collect()
    assert_same_rows(got, [
        ("inbox/product-views_20260301_000000.json", 1, "u1", "p1", "product-views_20231114_221320.json"),
        ("inbox/product-views_20260301_000000.json", 4, "u3", None, "product-views_20231114_221320.json"),
    ])
    orders = D.read_orders(spark, os.path.join(root, "*", "orders_*.json")).select("line_no", "orderid").collect()
    assert_same_rows(orders, [(1, 7)])
    lines = D.read_drop_files(spark, os.path.join(root, "*", "*.json"))
    bad = D.quarantine(lines).select("line_no", "record_type").collect()
    assert_same_rows(bad, [(3, "view"), (2, "order")])


def test_map_files_latest_file_wins_and_every_header_skipped(spark, work_dir):
    # Made-up map files: the second moves p1 and repeats the header; bad lines set aside.
    root = os.path.join(work_dir, "maps")
    _write(os.path.join(root, "catalog", "product-category-map_1.csv"),
           "productid,categoryid\np1,c1\np2,c1\np3\n,c9\np4,c2,extra\n", 1_700_000_000)
    _write(os.path.join(root, "catalog", "product-category-map_2.csv"),
           "productid,categoryid\np1,c2\np1,c0\n\n", 1_700_000_100)
    current = M.read_category_map(spark, os.path.join(root, "catalog"))
    assert_same_rows(current.collect(), [
        ("p1", "c2", "catalog/product-category-map_2.csv"),
        ("p2", "c1", "catalog/product-category-map_1.csv"),
        ("p4", "c2", "catalog/product-category-map_1.csv"),
    ])
    lines = D.read_drop_files(spark, os.path.join(root, "catalog"))
    bad = M.map_line_quarantine(lines).select("line_no", "line").collect()
    assert_same_rows(bad, [(4, "p3"), (5, ",c9")])


def test_word_count_documented_example(spark):
    docs = spark.createDataFrame([("hello dear world hello",), (None,), ("  a\tb  a\r\nb\rc ",)], "text string")
    space = {r.word: r["count"] for r in W.word_count(docs, "space").collect()}
    assert space == {"hello": 2, "dear": 1, "world": 1, "a\tb": 1, "a": 1, "b": 1, "c": 1}
    ws = {r.word: r["count"] for r in W.word_count(docs, "whitespace").collect()}
    assert ws == {"hello": 2, "dear": 1, "world": 1, "a": 2, "b": 2, "c": 1}


def test_tsv_table_round_trips_awkward_words(spark, work_dir):
    # Made-up tokens with quotes, backslashes, commas and non-ASCII text.
    words = ['"', 'a"b', "c\\", '\\"', "x,y", "naïve", "'q'", '""', " nb "]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, count int")
    path = os.path.join(work_dir, "counts")
    write_tsv(counts, path)
    declare_tsv_table(spark, "awkward_counts", "word STRING, `count` INT", path)
    back = spark.sql("SELECT word, `count` FROM awkward_counts").collect()
    assert_same_rows(back, counts.collect())


def test_global_rank_is_dense_and_ordered(spark):
    counts = spark.createDataFrame([(f"w{i:03d}", i % 7) for i in range(200)], "word string, count int").repartition(5)
    ranked = W.words_by_count(counts).collect()
    expected = sorted(((r[1], r[0]) for r in counts.collect()))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 201))
    assert [(r["count"], r.word) for r in got] == expected


def test_line_numbers_exact_across_file_splits(spark, work_dir):
    # Made-up files large enough to be cut into many splits, with blank lines,
    # carriage returns and non-ASCII text.
    root = os.path.join(work_dir, "split")
    expected = []
    for f in range(3):
        lines = [("x" * (i % 37)) + ("é" if i % 5 == 0 else "") + ("\r" if i % 11 == 0 else "") for i in range(700)]
        lines[10] = ""
        name = f"product-views_2026030{f + 1}_000000.json"
        _write(os.path.join(root, "inbox", name), "\n".join(lines) + "\n", 1_700_000_000 + f)
        expected += [(f"inbox/{name}", i + 1, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        raw = spark.read.text(os.path.join(root, "inbox"), lineSep="\n")
        assert raw.rdd.getNumPartitions() > 20
        got = D.read_drop_files(spark, os.path.join(root, "inbox")).select("drop_file", "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert_same_rows(got, expected)


def test_failfast_reader_raises_on_a_bad_line(spark, work_dir):
    import pytest

    # Made-up drop file with one broken line.
    root = os.path.join(work_dir, "drops")
    _write(os.path.join(root, "inbox", "orders_20260301_000000.json"),
           '{"userid":"u1","lineitems":[]}\n{"userid":\n', 1_700_000_000)
    pattern = os.path.join(root, "*", "orders_*.json")
    assert D.read_orders(spark, pattern).count() == 1
    with pytest.raises(ValueError, match="bad order line 2"):
        D.read_orders(spark, pattern, mode="failfast")
