"""Streams equal batch results, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shopstream.operators import orders as O
from shopstream.operators import views as V
from shopstream.schemas import PARSED_ORDER, PARSED_VIEW
from shopstream.streaming import queries as Q

from .compare import assert_same_rows
from .landing import land_portion

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# Made-up orders: repeats, a null user, a null product, a null quantity,
# negative and huge quantities, an empty and a null item list.
ORDERS_1 = [
    ("order_completed", "m1", "u1", [("p1", 2), ("p2", 9)], 1, "in/orders_1.json", T0),
    ("order_completed", "m2", "u2", [("p1", 20), ("p1", 1)], 2, "in/orders_1.json", T0),
    ("order_completed", "m2", "u2", [("p1", 20), ("p1", 1)], 2, "in/orders_1.json", T0),
    ("order_completed", "m3", None, [("p1", 5)], 3, "in/orders_1.json", T0),
]
ORDERS_2 = [
    ("order_completed", "m4", "u1", [("p1", 3), ("p3", 2147483647)], 4, "in/orders_2.json", T0),
    ("order_completed", "m5", "u3", [("p3", 2147483647), (None, 4), ("p5", None)], 5, "in/orders_2.json", T0),
    ("order_completed", "m6", "u3", [], 6, "in/orders_2.json", T0),
    ("order_completed", "m7", "u3", None, 7, "in/orders_2.json", T0),
    ("order_completed", "m8", "u4", [("p2", -3)], 8, "in/orders_2.json", T0),
]


def _orders(spark, rows):
    return spark.createDataFrame(rows, PARSED_ORDER)


def test_product_totals_resume_equals_batch(spark, work_dir):
    source = os.path.join(work_dir, "orders")
    land_portion(_orders(spark, ORDERS_1), source, 1)
    first = Q.run_product_totals(spark, source, work_dir)
    assert_same_rows(first.collect(), [("p1", 44), ("p2", 9)])
    land_portion(_orders(spark, ORDERS_2), source, 2)
    final = Q.run_product_totals(spark, source, work_dir)
    expected = O.product_totals(_orders(spark, ORDERS_1 + ORDERS_2)).collect()
    assert_same_rows(final.collect(), expected)
    assert {r.productid: r.quantity for r in final.collect()}["p3"] == 2 * 2147483647


def test_user_baskets_stream_equals_batch(spark, work_dir):
    source = os.path.join(work_dir, "orders")
    land_portion(_orders(spark, ORDERS_1), source, 1)
    land_portion(_orders(spark, ORDERS_2), source, 2)
    final = Q.run_user_baskets(spark, source, work_dir)
    expected = O.user_product_units(_orders(spark, ORDERS_1 + ORDERS_2)).drop("lines")
    assert_same_rows(final.collect(), expected.collect())


def test_published_totals_are_decimal_text(spark, work_dir):
    source = os.path.join(work_dir, "orders")
    land_portion(_orders(spark, ORDERS_1), source, 1)
    land_portion(_orders(spark, ORDERS_2), source, 2)
    final = {bytes(r.key).decode(): bytes(r.value).decode() for r in Q.run_publish_totals(spark, source, work_dir).collect()}
    assert final == {"p1": "47", "p2": "6", "p3": "4294967294", "p5": "0"}


# Made-up views: a repeated view, a null user, a null product struct.
VIEWS_1 = [
    ("product_view", "v1", "u1", ("p1",), ("desktop",), "in/product-views_1.json", T0),
    ("product_view", "v2", "u1", ("p1",), ("ios",), "in/product-views_1.json", T0),
    ("product_view", "v3", None, ("p1",), None, "in/product-views_1.json", T0),
]
VIEWS_2 = [
    ("product_view", "v4", "u2", ("p1",), None, "in/product-views_2.json", T0),
    ("product_view", "v5", "u1", ("p1",), None, "in/product-views_2.json", T0),
    ("product_view", "v6", "u2", None, None, "in/product-views_2.json", T0),
    ("product_view", "v7", None, ("p1",), None, "in/product-views_2.json", T0),
]


def test_distinct_viewers_across_batches(spark, work_dir):
    source = os.path.join(work_dir, "views")
    land_portion(spark.createDataFrame(VIEWS_1, PARSED_VIEW), source, 1)
    first = Q.run_distinct_viewers(spark, source, work_dir)
    assert_same_rows(first.collect(), [("p1", 2)])
    land_portion(spark.createDataFrame(VIEWS_2, PARSED_VIEW), source, 2)
    final = Q.run_distinct_viewers(spark, source, work_dir)
    expected = V.viewers_per_product(spark.createDataFrame(VIEWS_1 + VIEWS_2, PARSED_VIEW))
    assert_same_rows(final.collect(), expected.collect())


def test_view_pairs_emitted_once_across_restart(spark, work_dir):
    source = os.path.join(work_dir, "views")
    land_portion(spark.createDataFrame(VIEWS_1, PARSED_VIEW), source, 1)
    Q.run_view_pairs(spark, source, work_dir)
    land_portion(spark.createDataFrame(VIEWS_2, PARSED_VIEW), source, 2)
    pairs = Q.run_view_pairs(spark, source, work_dir)
    expected = spark.createDataFrame(VIEWS_1 + VIEWS_2, PARSED_VIEW).select(
        F.col("properties.productid"), "userid", "drop_file"
    )
    assert_same_rows(pairs.collect(), expected.collect())


def test_replayed_batch_leaves_no_duplicate(spark, work_dir):
    from shopstream.streaming import sinks as S

    out = os.path.join(work_dir, "out")
    sink = S.BatchFolderSink(out)
    batch = spark.createDataFrame([("p1", 3)], "productid string, quantity bigint")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([("p1", 5)], "productid string, quantity bigint"), 1)
    log = S.read_batches(spark, out)
    assert log.count() == 2
    assert_same_rows(S.latest_rows(log, ["productid"]).collect(), [("p1", 5)])


def _drop_orders(drops, days):
    # Made-up order files that all landed in the same second, and an empty one.
    os.makedirs(drops, exist_ok=True)
    for i in days:
        path = os.path.join(drops, f"orders_2026030{i}_000000.json")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(f'{{"userid":"u{i}","lineitems":[]}}\nnot json\n' if i != 3 else "")
        os.utime(path, (1_700_000_000, 1_700_000_000))


def _files(folder):
    return sorted(os.path.relpath(os.path.join(top, f), folder) for top, _, files in os.walk(folder)
                  for f in files if not f.endswith(".crc"))


@pytest.fixture()
def many_small_files(spark, work_dir):
    # 200 made-up order files of one line; by Spark's own count, a task would read four of them.
    folder = os.path.join(work_dir, "many")
    os.makedirs(folder)
    for i in range(200):
        with open(os.path.join(folder, f"orders_{i}.json"), "w", encoding="utf-8") as handle:
            handle.write(f'{{"userid":"u{i}"}}\n')
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    yield folder
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_orders_table_holds_exactly_the_good_records(spark, work_dir):
    from shopstream.plans import flows

    # Made-up lines: two good ones, then shapes that a lenient reader would accept.
    lines = ['{"userid":"u1"}', '{"userid":\r"u2"}', '{"userid":3}', '{"lineitems":[{"productid":4}]}',
             '{"userid":"u5"} x', '{"userid":"u6"}{"userid":"u6"}', '[{"userid":"u7"}]', '{"userid":"u8"}] x',
             '{"userid":"u9","userid":"u9"}', '{"lineitems":[{"quantity":"1"}]}', "", "{"]
    folder = os.path.join(work_dir, "orders")
    os.makedirs(folder)
    with open(os.path.join(folder, "orders_1.json"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    assert_same_rows(flows.orders_json_table(spark, folder, "orders_strict").select("userid").collect(), [("u1",), ("u2",)])


def test_orders_table_reads_many_small_files_in_few_tasks(spark, many_small_files):
    from shopstream.plans import flows

    orders = flows.orders_json_table(spark, many_small_files, "orders_many")
    assert orders.count() == 200
    assert orders.rdd.getNumPartitions() <= max(10, 2 * spark.sparkContext.defaultParallelism)


def test_state_store_equals_changelog(spark, work_dir):
    from shopstream.streaming import sinks as S

    source = os.path.join(work_dir, "orders")
    land_portion(_orders(spark, ORDERS_1), source, 1)
    Q.run_product_totals(spark, source, work_dir)
    land_portion(_orders(spark, ORDERS_2), source, 2)
    final = Q.run_product_totals(spark, source, work_dir)
    state = S.read_state(spark, os.path.join(work_dir, "_checkpoints", "product_totals"))
    assert_same_rows(state.collect(), final.collect())


def _topic(spark, rows):
    # Made-up topic records: (topic, partition, offset, value text).
    return spark.createDataFrame(
        [(t, p, o, None, None if v is None else v.encode("utf-8"), T0) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp",
    )


TOPIC_1 = [
    ("product-views", 0, 0, '{"userid":"u1","properties":{"productid":"p1"}}'),
    ("product-views", 0, 1, '{"userid":"u1","properties":{"productid":"p1"}}'),
    ("product-views", 1, 0, "not json"),
    ("orders", 0, 0, '{"userid":"u1","lineitems":[{"productid":"p1","quantity":2}]}'),
]
TOPIC_2 = [
    ("product-views", 0, 2, '{"userid":"u2"}'),
    ("product-views", 1, 1, None),
    ("orders", 0, 1, '{"userid":"u2","lineitems":[{"productid":"p1","quantity":3},{"productid":"p2"}]}'),
    ("orders", 0, 2, '{"userid":"u2","lineitems":[{"productid":"p1","quantity":"3"}]}'),
]


def test_topic_streams_resume_without_repeats(spark, work_dir):
    from shopstream.plans import streams

    topic = os.path.join(work_dir, "topic")
    land_portion(_topic(spark, TOPIC_1), topic, 1)
    streams.run_topic_view_pairs(spark, topic, work_dir)
    first = streams.run_topic_product_totals(spark, topic, work_dir)
    assert_same_rows(first.collect(), [("p1", 2)])
    land_portion(_topic(spark, TOPIC_2), topic, 2)
    pairs = streams.run_topic_view_pairs(spark, topic, work_dir)
    assert_same_rows(pairs.collect(), [(0, 0, "p1", "u1"), (0, 1, "p1", "u1"), (0, 2, None, "u2")])
    totals = streams.run_topic_product_totals(spark, topic, work_dir)
    assert_same_rows(totals.collect(), [("p1", 5), ("p2", 0)])


def test_empty_sources_give_empty_results(spark, work_dir):
    from shopstream.plans import streams

    os.makedirs(os.path.join(work_dir, "orders"))
    os.makedirs(os.path.join(work_dir, "views"))
    os.makedirs(os.path.join(work_dir, "topic"))
    assert Q.run_product_totals(spark, os.path.join(work_dir, "orders"), work_dir).count() == 0
    assert Q.run_view_pairs(spark, os.path.join(work_dir, "views"), work_dir).count() == 0
    assert streams.run_topic_product_totals(spark, os.path.join(work_dir, "topic"), work_dir).count() == 0
    assert streams.run_topic_view_pairs(spark, os.path.join(work_dir, "topic"), work_dir).count() == 0


def test_report_flow_with_only_map_files(spark, work_dir):
    from shopstream.plans import flows

    # Made-up drop root holding a map file and no view or order files.
    catalog = os.path.join(work_dir, "drops", "catalog")
    os.makedirs(catalog)
    with open(os.path.join(catalog, "product-category-map_20260301_000000.csv"), "w", encoding="utf-8") as handle:
        handle.write("productid,categoryid\np1,c1\n")
    result = flows.run_report_flow(spark, os.path.join(work_dir, "drops"), os.path.join(work_dir, "work"))
    assert result.count() == 0


def test_report_flow_end_to_end_golden(spark, work_dir):
    import json

    from shopstream.plans import flows

    # Made-up feed: p1, p2 in c1; p3, p4 in c2; p5 in c3; p9 unmapped.
    root = os.path.join(work_dir, "drops")
    views = [("u1", "p1"), ("u1", "p1"), ("u2", "p1"), ("u3", "p1"), ("u1", "p2"), ("u2", "p2"),
             ("u2", "p3"), ("u1", "p9"), ("u3", "p9")]
    orders = [("u1", [("p1", 2), ("p2", 9)]), ("u2", [("p1", 20), ("p1", 1)]), ("u1", [("p1", 2), ("p3", 100)]),
              ("u3", [("p5", 4)]), ("u3", [])]
    files = {
        "catalog/product-category-map_20260301_000000.csv": "productid,categoryid\np1,c1\np2,c1\np3,c2\np4,c2\np5,c3\n",
        "inbox/product-views_20260302_000000.json": "".join(
            json.dumps({"event": "view", "messageid": f"v{i}", "userid": u, "properties": {"productid": p}}) + "\n"
            for i, (u, p) in enumerate(views)) + "not json\n",
        "inbox/orders_20260302_000000.json": "".join(
            json.dumps({"event": "order", "userid": u, "orderid": i,
                        "lineitems": [{"productid": p, "quantity": q} for p, q in items]}) + "\n"
            for i, (u, items) in enumerate(orders)) + '{"userid":"u9","lineitems":[{"productid":"p1","quantity":"5"}]}\n',
    }
    for index, (name, text) in enumerate(files.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))
    out = os.path.join(work_dir, "reports")
    result = flows.run_report_flow(spark, root, os.path.join(work_dir, "work"), out_dir=out)
    assert_same_rows(result.collect(), [
        ("top_viewed", 1, "p1", "c1", 3, None, None),
        ("top_viewed", 2, "p2", "c1", 2, None, None),
        ("top_viewed", 4, "p3", "c2", 1, None, None),
        ("top_bought", 1, "p3", "c2", None, 100, None),
        ("top_bought", 2, "p1", "c1", None, 25, None),
        ("top_bought", 3, "p2", "c1", None, 9, None),
        ("top_bought", 4, "p5", "c3", None, 4, None),
        ("conversion", 1, "p3", None, 1, 100, 100.0),
        ("conversion", 2, "p1", None, 3, 25, 25 / 3),
        ("conversion", 3, "p2", None, 2, 9, 4.5),
    ])
    for report in ("top_viewed", "top_bought", "conversion"):
        parts = [f for f in os.listdir(os.path.join(out, report)) if f.startswith("part-")]
        assert len(parts) == 1
    quarantined = spark.read.parquet(os.path.join(work_dir, "work", "quarantine", "views")).collect()
    assert [r.line for r in quarantined] == ["not json"]


def test_compacted_changelog_reads_only_recent_batches(spark, work_dir):
    from shopstream.streaming import sinks as S

    source = os.path.join(work_dir, "orders")
    land_portion(_orders(spark, ORDERS_1), source, 1)
    Q.run_product_totals(spark, source, work_dir)
    log = os.path.join(work_dir, "product_totals")
    covered = S.compact_changelog(spark, log, ["productid"])
    assert covered is not None
    land_portion(_orders(spark, ORDERS_2), source, 2)
    final = Q.run_product_totals(spark, source, work_dir)
    expected = O.product_totals(_orders(spark, ORDERS_1 + ORDERS_2)).collect()
    assert_same_rows(final.collect(), expected)
    import re

    plan = final._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+\), \(batch_id#\d+ > %d\)\]" % covered, plan)
