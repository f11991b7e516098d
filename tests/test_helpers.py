"""Small operators: changelog reduction, key/value decoding, flattening, sorting, printing."""

from __future__ import annotations

from shopstream.operators import orders as O
from shopstream.operators.ranking import sort_by_measure, top_n, desc_measure_then_id
from shopstream.sources import topics as TP
from shopstream.streaming.sinks import latest_rows

from .compare import assert_same_rows


def test_latest_per_key_takes_greatest_position(spark):
    # Made-up changelog records.
    log = spark.createDataFrame(
        [(b"p1", b"9", 0), (b"p2", b"4", 0), (b"p1", b"12", 1), (b"p1", b"11", 0)],
        "key binary, value binary, offset bigint",
    )
    assert_same_rows(TP.latest_per_key(log).collect(), [(b"p1", b"12"), (b"p2", b"4")])
    rows = spark.createDataFrame([("p1", 9, 0), ("p1", 12, 1)], "productid string, quantity bigint, batch_id int")
    assert_same_rows(latest_rows(rows, ["productid"]).collect(), [("p1", 12)])


def test_decode_key_value(spark):
    # Made-up topic records, one with a non-ASCII value and one all null.
    records = spark.createDataFrame([(b"p1", "cé".encode()), (None, None)], "key binary, value binary")
    assert_same_rows(TP.decode_key_value(records, "productid", "categoryid").collect(), [("p1", "cé"), (None, None)])


def test_basket_lines_and_orders_by_user(spark):
    # Made-up orders: one with items, one empty, one without an item list.
    orders = spark.createDataFrame(
        [("u1", [("p1", 2), ("p2", 9)], 1), ("u2", [], 2), ("u3", None, 3)],
        "userid string, lineitems array<struct<productid:string,quantity:int>>, orderid bigint",
    )
    assert O.orders_by_user(orders).columns == ["userid", "lineitems"]
    baskets = O.merged_baskets(orders.withColumn("messageid", orders.userid))
    assert_same_rows(O.basket_lines(baskets).collect(), [("p1", 2), ("p2", 9)])


def test_sort_and_top_n_break_ties_by_id(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 5)], "productid string, view_count bigint")
    assert [r.productid for r in sort_by_measure(df, "view_count", "productid").collect()] == ["c", None, "a", "b"]
    ranked = top_n(df, desc_measure_then_id("view_count", "productid"), None).collect()
    assert sorted((r["rank"], r.productid) for r in ranked) == [(1, "c"), (2, None), (3, "a"), (4, "b")]


def test_kafka_paths_fail_clearly_without_the_connector(spark):
    import pytest

    if TP.kafka_available(spark):
        pytest.skip("the Kafka connector is on the class path")
    with pytest.raises(RuntimeError, match="Kafka connector"):
        TP.read_topic(spark, "orders", fmt="kafka")


def test_names_and_stamps_ignore_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from shopstream.functions.naming import archive_name
    from shopstream.operators.quality import written_at

    # Made-up landing time and file names.
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 59, 41, tzinfo=dt.timezone.utc), "f/orders_20260302_005903.json")],
        "dropped_at timestamp, drop_file string",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                archive_name("orders_", F.col("dropped_at"), ".json").alias("name"),
                F.unix_timestamp(written_at(F.col("drop_file"))).alias("stamp"),
            ).collect()[0]
            assert row.name == "orders_20260302_005941.json", zone
            assert row.stamp == 1772413143, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
