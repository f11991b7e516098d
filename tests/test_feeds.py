"""Drop-file and topic decoding checked against plain-Python rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shopstream.sources import topics as TP
from shopstream.sources.tables import read_table

from . import brute
from .compare import assert_same_rows


def _file_kind(path):
    name = path.rsplit("/", 1)[-1]
    if name.startswith("product-views_"):
        return "view"
    if name.startswith("orders_"):
        return "order"
    return None


def test_strict_codec_edge_cases(spark):
    # Made-up payloads covering each rule of the codec.
    cases = [
        ('{"userid":"u1","properties":{"productid":"p1"}}', True),
        ('{"userid":1}', False),
        ("{'userid':'u1'}", False),
        ('{"userid":"u1"} trailing', False),
        ('{"userid":"u1"}{"userid":"u2"}', False),
        ("42", False),
        ('"text"', False),
        ("[]", False),
        ('{"properties":"p1"}', False),
        ('{"properties":null,"context":null}', True),
        ("{}", True),
        ('  {"userid":"u\\u00e9"}  ', True),
        ('{"userid":"u1"', False),
    ]
    df = spark.createDataFrame([(c, ok) for c, ok in cases], "line string, ok boolean")
    from shopstream.functions import json_codec as J

    got = df.select("line", "ok", J.view_is_good(J.parse_object(F.col("line"))).alias("good")).collect()
    for r in got:
        assert r.good == r.ok, r.line
        assert (brute.view(r.line) is not None) == r.ok, r.line


def test_order_codec_numbers(spark):
    # Made-up order payloads: quantities and order ids at and past their limits.
    cases = [
        ('{"lineitems":[{"productid":"p","quantity":2147483647}]}', True),
        ('{"lineitems":[{"productid":"p","quantity":2147483648}]}', False),
        ('{"lineitems":[{"productid":"p","quantity":-2147483648}]}', True),
        ('{"lineitems":[{"productid":"p","quantity":"3"}]}', False),
        ('{"lineitems":[{"productid":"p","quantity":3.0}]}', False),
        ('{"lineitems":[{"productid":"p","quantity":1e2}]}', False),
        ('{"lineitems":[null,{"productid":"p"}]}', True),
        ('{"lineitems":[5]}', False),
        ('{"lineitems":{"productid":"p"}}', False),
        ('{"lineitems":[],"orderid":9223372036854775807}', True),
        ('{"orderid":9223372036854775808}', False),
        ('{"orderid":"7"}', False),
    ]
    df = spark.createDataFrame([(c, ok) for c, ok in cases], "line string, ok boolean")
    from shopstream.functions import json_codec as J

    got = df.select("line", "ok", J.order_is_good(J.parse_object(F.col("line"))).alias("good")).collect()
    for r in got:
        assert r.good == r.ok, r.line
        assert (brute.order(r.line) is not None) == r.ok, r.line


def test_map_topic_latest_wins_and_quotes_drop(spark):
    # Made-up map topic records: a move, a quoted value and a deletion.
    rows = [
        ("product-category-map", 0, 0, b"p1", b"c1"),
        ("product-category-map", 0, 1, b"p2", b'"c2"'),
        ("product-category-map", 0, 2, b"p1", b"c9"),
        ("product-category-map", 0, 3, b"p3", b"c3"),
        ("product-category-map", 0, 4, b"p3", None),
        ("product-category-map", 0, 5, b"p4", b'"'),
        ("product-category-map", 0, 6, None, b"c5"),
        ("orders", 0, 0, b"p5", b"c5"),
    ]
    df = spark.createDataFrame(
        [(t, p, o, k, v) for t, p, o, k, v in rows],
        "topic string, partition int, offset bigint, key binary, value binary",
    ).withColumn("timestamp", F.current_timestamp())
    got = TP.category_map_from_topic(df).collect()
    assert_same_rows(got, [("p1", "c9", 2), ("p2", "c2", 1), ("p4", '"', 5)])
