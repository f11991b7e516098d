"""Hand-checked cases of category demand, map changes over time and attribution."""

from __future__ import annotations

import datetime as dt

from shopstream.operators import attribution, reports, restatement
from shopstream.schemas import PARSED_ORDER, PARSED_VIEW
from shopstream.sources.category_map import category_map_history, current_category_map

from .compare import assert_same_rows


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n)


# Made-up map files: p1 moves from c1 to c2 on day 5; p3 is only in the second file.
MAP = [("m/1", 1, day(1), "productid,categoryid"), ("m/1", 2, day(1), "p1,c1"), ("m/1", 3, day(1), "p2,c1"),
       ("m/2", 1, day(5), "p1,c2"), ("m/2", 2, day(5), "p2,c1"), ("m/2", 3, day(5), "p3,c3")]
# Made-up orders: one before the move, one at its very time, one with an unmapped product and null ids.
ORDERS = [("o", "1", "u1", [("p1", 2), ("p1", 3), ("p2", None)], 1, "in/1", day(4)),
          ("o", "2", "u2", [("p1", 10), ("p3", 1)], 2, "in/2", day(5)),
          ("o", "3", "u1", [("p9", 4), (None, 5)], 3, "in/3", day(6)),
          ("o", "4", None, [("p1", 7)], 4, "in/3", day(6))]


def _tables(spark):
    lines = spark.createDataFrame(MAP, "drop_file string, line_no int, dropped_at timestamp, line string")
    return spark.createDataFrame(ORDERS, PARSED_ORDER), lines


def test_units_and_buyers_per_category(spark):
    orders, lines = _tables(spark)
    result = reports.basket_units_by_category(orders, current_category_map(lines))
    assert_same_rows(result.collect(), [("c1", 0, 1), ("c2", 15, 2), ("c3", 1, 1)])


def test_sales_by_category_then_and_now(spark):
    orders, lines = _tables(spark)
    result = restatement.restated_category_sales(orders, lines)
    assert_same_rows(result.collect(), [("c1", "c2", 2, 5), ("c1", "c1", 1, 0), ("c2", "c2", 1, 10),
                                        ("c3", "c3", 1, 1), (None, None, 1, 4)])


def test_report_rows_changed_by_a_map_file(spark):
    orders, lines = _tables(spark)
    views = spark.createDataFrame([("v", "1", "u1", ("p3",), None, "in/1", day(1))], PARSED_VIEW)
    result = restatement.map_move_impact(views, orders, lines)
    assert_same_rows(result.collect(), [("m/2", "top_viewed", "p3", 1, "c3", None), ("m/2", "top_bought", "p1", 1, "c2", "c1"),
                                        ("m/2", "top_bought", "p3", 3, "c3", None)])


def test_purchase_follows_the_last_earlier_view(spark):
    # Made-up records: two views at the same time, one later than the order, one of another user.
    views = spark.createDataFrame(
        [("u1", "p1", "ios", day(1)), ("u1", "p1", None, day(2)), ("u1", "p1", "desktop", day(2)), ("u1", "p1", "ios", day(4)),
         ("u2", "p2", "ios", day(1)), (None, "p1", "ios", day(1)), ("u1", "p3", None, day(3))],
        "userid string, productid string, source string, timestamp timestamp")
    orders = spark.createDataFrame(
        [(0, 1, day(3), "u1", [("p1", 2), ("p2", None), (None, 1), ("p3", 1)]), (0, 2, day(3), None, [("p1", 1)]),
         (0, 3, day(3), "u1", None)],
        "partition int, offset bigint, timestamp timestamp, userid string, lineitems array<struct<productid:string,quantity:int>>")
    result = attribution.purchase_attribution(views, orders)
    assert_same_rows(result.collect(), [
        (0, 1, 1, "u1", "p1", 2, day(2), "desktop"), (0, 1, 2, "u1", "p2", None, None, None),
        (0, 1, 3, "u1", None, 1, None, None), (0, 1, 4, "u1", "p3", 1, day(3), None),
        (0, 2, 1, None, "p1", 1, None, None)])
