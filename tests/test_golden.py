"""A small hand-checked feed and the exact reports it must give."""

from __future__ import annotations

import datetime as dt

import pytest

from shopstream.operators import orders as O
from shopstream.operators import reports as R
from shopstream.operators import views as V
from shopstream.plans import flows
from shopstream.schemas import PARSED_ORDER, PARSED_VIEW
from shopstream.sources import category_map as M

from .compare import assert_same_rows

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up feed: p1 and p2 in c1, p3 and p4 in c2, p5 in c3; p9 is unmapped.
    map_lines = spark.createDataFrame(
        [
            ("catalog/m1.csv", 1, T0, "productid,categoryid"),
            ("catalog/m1.csv", 2, T0, "p1,c1"),
            ("catalog/m1.csv", 3, T0, "p2,c1"),
            ("catalog/m1.csv", 4, T0, "p3,c2"),
            ("catalog/m1.csv", 5, T0, "p4,c2"),
            ("catalog/m1.csv", 6, T0, "p5,c3"),
        ],
        "drop_file string, line_no int, dropped_at timestamp, line string",
    )
    pairs = [("u1", "p1"), ("u1", "p1"), ("u2", "p1"), ("u3", "p1"), ("u1", "p2"), ("u2", "p2"),
             ("u2", "p3"), ("u1", "p9"), ("u3", "p9")]
    views = spark.createDataFrame(
        [("view", f"v{i}", u, (p,), ("desktop",), "in/v.json", T0) for i, (u, p) in enumerate(pairs)], PARSED_VIEW
    )
    orders = spark.createDataFrame(
        [
            ("order", "o1", "u1", [("p1", 2), ("p2", 9)], 1, "in/o.json", T0),
            ("order", "o2", "u2", [("p1", 20), ("p1", 1)], 2, "in/o.json", T0),
            ("order", "o3", "u1", [("p1", 2), ("p3", 100)], 3, "in/o.json", T0),
            ("order", "o4", "u3", [("p5", 4)], 4, "in/o.json", T0),
            ("order", "o5", "u3", [], 5, "in/o.json", T0),
        ],
        PARSED_ORDER,
    )
    return views, orders, M.current_category_map(map_lines)


def test_top_viewed_leaves_gap_for_unmapped(feed):
    views, _, cmap = feed
    assert_same_rows(R.top_viewed_report(views, cmap).collect(),
                     [("p1", "c1", 3, 1), ("p2", "c1", 2, 2), ("p3", "c2", 1, 4)])
    assert_same_rows(R.top_viewed_report(views, cmap, n=3).collect(), [("p1", "c1", 3, 1), ("p2", "c1", 2, 2)])
    assert_same_rows(R.top_viewed_report(views, cmap, n=2).collect(), [("p1", "c1", 3, 1), ("p2", "c1", 2, 2)])


def test_top_bought_numeric_and_text_order(feed):
    _, orders, cmap = feed
    numeric = R.top_bought_report(orders, cmap).collect()
    assert [(r.productid, r.quantity) for r in sorted(numeric, key=lambda r: r["rank"])] == [
        ("p3", 100), ("p1", 25), ("p2", 9), ("p5", 4)]
    text = R.top_bought_report(orders, cmap, order="text").collect()
    assert [(r.productid, r.quantity) for r in sorted(text, key=lambda r: r["rank"])] == [
        ("p2", 9), ("p5", 4), ("p1", 25), ("p3", 100)]


def test_product_conversion(feed):
    views, orders, _ = feed
    got = R.product_conversion_report(views, orders).select("productid", "view_count", "order_count", "conversion_rate")
    assert_same_rows(got.collect(), [("p1", 3, 25, 25 / 3), ("p2", 2, 9, 4.5), ("p3", 1, 100, 100.0)])


def test_per_category_reports(feed):
    views, orders, cmap = feed
    assert_same_rows(R.top_viewed_per_category(views, cmap).collect(),
                     [("c1", "p1", 3, 1), ("c1", "p2", 2, 2), ("c2", "p3", 1, 1)])
    assert_same_rows(R.top_bought_per_category(orders, cmap).collect(),
                     [("c1", "p1", 2, 1), ("c1", "p2", 1, 2), ("c2", "p3", 1, 1), ("c3", "p5", 1, 1)])
    assert_same_rows(R.category_conversion_report(views, orders, cmap).collect(),
                     [("c1", 5, 34, 6.8), ("c2", 1, 100, 100.0), ("c3", 0, 4, None)])
    assert_same_rows(R.top_categories_by_buyers(orders, cmap).collect(), [("c1", 2, 1), ("c2", 1, 2), ("c3", 1, 3)])
    assert_same_rows(R.top_categories_by_viewers(views, cmap).collect(), [("c1", 3, 1), ("c2", 1, 2)])


def test_baskets(feed):
    _, orders, _ = feed
    baskets = {r.userid: [tuple(e) for e in r.itemList] for r in O.user_baskets(orders).collect()}
    assert baskets == {"u1": [("p1", 2), ("p1", 2), ("p2", 9), ("p3", 100)], "u2": [("p1", 1), ("p1", 20)],
                       "u3": [("p5", 4)]}
    merged = {r.userid: [tuple(e) for e in r.itemList] for r in O.merged_baskets(orders).collect()}
    assert merged == {"u1": [("p1", 4), ("p2", 9), ("p3", 100)], "u2": [("p1", 21)], "u3": [("p5", 4)]}
    arrays = {r.userid: (r.productids, r.quantities) for r in O.basket_arrays(O.basket_payloads(O.merged_baskets(orders))).collect()}
    assert arrays["u1"] == (["p1", "p2", "p3"], ["4", "9", "100"])


def test_conversion_without_limit_covers_all_viewed_best_sellers(feed):
    views, orders, _ = feed
    got = R.product_conversion_report(views, orders, n=None)
    assert_same_rows(got.select("productid", "view_count", "order_count", "rank").collect(),
                     [("p3", 1, 100, 1), ("p1", 3, 25, 2), ("p2", 2, 9, 3)])
    assert "leftHint=(strategy=broadcast)" not in got._jdf.queryExecution().optimizedPlan().toString()
    bounded = R.product_conversion_report(views, orders, n=2)
    assert "leftHint=(strategy=broadcast)" in bounded._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_lines_and_basket_sizes(feed):
    views, orders, _ = feed
    assert_same_rows(V.distinct_view_pairs(views).collect(),
                     [("p1", "u1"), ("p1", "u2"), ("p1", "u3"), ("p2", "u1"), ("p2", "u2"), ("p3", "u2"), ("p9", "u1"), ("p9", "u3")])
    assert_same_rows(O.order_lines(orders).collect(), [
        (1, "o1", "u1", 1, "p1", 2), (1, "o1", "u1", 2, "p2", 9), (2, "o2", "u2", 1, "p1", 20), (2, "o2", "u2", 2, "p1", 1),
        (3, "o3", "u1", 1, "p1", 2), (3, "o3", "u1", 2, "p3", 100), (4, "o4", "u3", 1, "p5", 4)])
    assert_same_rows(O.basket_sizes(orders).collect(), [("u1", 4, 3, 113), ("u2", 2, 1, 21), ("u3", 1, 1, 4)])
    assert_same_rows(O.buyers_per_product(orders).collect(), [("p1", 2), ("p2", 1), ("p3", 1), ("p5", 1)])


def test_product_reports(feed):
    views, orders, cmap = feed
    assert_same_rows(M.category_sizes(cmap).collect(), [("c1", 2), ("c2", 2), ("c3", 1)])
    assert_same_rows(R.product_conversion_all(views, orders).collect(),
                     [("p1", 3, 25, 25 / 3), ("p2", 2, 9, 4.5), ("p3", 1, 100, 100.0)])
    assert_same_rows(R.product_scorecard(views, orders, cmap).collect(), [
        ("p1", "c1", 3, 2, 25, 25 / 3), ("p2", "c1", 2, 1, 9, 4.5), ("p3", "c2", 1, 1, 100, 100.0),
        ("p4", "c2", 0, 0, 0, None), ("p5", "c3", 0, 1, 4, None), ("p9", None, 2, 0, 0, 0.0)])
    assert_same_rows(R.unmapped_products(views, orders, cmap).collect(), [("p9", 2, 0, 0)])
    assert_same_rows(R.viewer_buyer_overlap(views, orders).collect(), [
        ("p1", 3, 2, 2, 2 / 3), ("p2", 2, 1, 1, 0.5), ("p3", 1, 1, 0, 0.0), ("p5", 0, 1, 0, None), ("p9", 2, 0, 0, 0.0)])
    day = T0.date()
    assert_same_rows(R.daily_category_activity(views, orders, cmap).collect(),
                     [(day, "c1", 6, 3, 34, 2), (day, "c2", 1, 1, 100, 1), (day, "c3", 0, 0, 4, 1)])


def test_reports_from_topics(spark, work_dir):
    # Made-up topic records: p9 sells best but is unmapped; one map value is quoted.
    records = [("product-views", None, '{"userid":"u1","properties":{"productid":"p1"}}'),
               ("product-views", None, '{"userid":"u2","properties":{"productid":"p1"}}'),
               ("product-views", None, '{"userid":"u1","properties":{"productid":"p2"}}'),
               ("orders", None, '{"userid":"u1","lineitems":[{"productid":"p1","quantity":3},{"productid":"p9","quantity":5}]}'),
               ("product-category-map", "p1", "c1"), ("product-category-map", "p2", '"c1"')]
    rows = [(t, 0, i, k.encode() if k else None, v.encode(), T0) for i, (t, k, v) in enumerate(records)]
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{work_dir}/topic_records.parquet")
    assert_same_rows(flows.topic_report_run(spark, work_dir).collect(), [
        ("top_viewed", 1, "p1", "c1", 2, None, None), ("top_viewed", 2, "p2", "c1", 1, None, None),
        ("top_bought", 2, "p1", "c1", None, 3, None), ("conversion", 2, "p1", None, 2, 3, 1.5)])
