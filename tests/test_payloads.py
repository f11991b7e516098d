"""Published and parsed payloads checked against plain-Python JSON handling."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from shopstream.plans import activity
from shopstream.sources.tables import read_table
from .compare import assert_same_rows

FOLDERS = ["sf0.001", "odd"]


def _drop_nulls(value):
    """A record as JSON would hold it with null fields omitted at any depth."""
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def _row_dict(row):
    return row.asDict(recursive=True) if row is not None else None


def _valid_lines(rows):
    for r in rows:
        for item in r.lineitems or []:
            if r.userid is not None and item is not None and item.productid is not None:
                yield r.userid, item.productid, item.quantity or 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_payload_fields(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "order_events").collect()
    want = []
    for r in rows:
        for item in r.lineitems or []:
            productid = None if item is None else item.productid
            quantity = None if item is None or item.quantity is None else str(item.quantity)
            want.append((productid, quantity))
    totals = defaultdict(int)
    for _, productid, quantity in _valid_lines(rows):
        totals[productid] += quantity
    want += [(None, None)] * len(totals)
    assert_same_rows(activity.item_fields_from_payloads(spark, tables).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_arrays_are_parallel(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "order_events").collect()
    merged = defaultdict(lambda: defaultdict(int))
    for user, productid, quantity in _valid_lines(rows):
        merged[user][productid] += quantity
    want = []
    for user, products in merged.items():
        ordered = sorted(products.items(), key=lambda kv: kv[0].encode("utf-8"))
        want.append((user, [p for p, _ in ordered], [str(q) for _, q in ordered]))
    assert_same_rows(activity.basket_arrays(spark, tables).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_baskets_match_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = read_table(spark, tables, "order_events").collect()
    lines = defaultdict(list)
    merged = defaultdict(lambda: defaultdict(int))
    for user, productid, quantity in _valid_lines(rows):
        lines[user].append((productid, quantity))
        merged[user][productid] += quantity
    want_lines = [(u, sorted(items, key=lambda e: (e[0].encode("utf-8"), e[1]))) for u, items in lines.items()]
    want_merged = [(u, sorted(p.items(), key=lambda e: e[0].encode("utf-8"))) for u, p in merged.items()]
    assert_same_rows(activity.user_baskets(spark, tables).collect(), want_lines)
    assert_same_rows(activity.merged_baskets(spark, tables).collect(), want_merged)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_streams_equal_batch_decoding(spark, data_root, folder, work_dir):
    from shopstream.operators import orders as O
    from shopstream.plans import streams
    from shopstream.sources import topics as TP

    tables = os.path.join(data_root, folder)
    records = read_table(spark, tables, "topic_records")
    pairs = streams.topic_view_pairs(spark, tables, os.path.join(work_dir, "pairs"))
    assert_same_rows(pairs.collect(),
                     TP.decode_views(records).select("partition", "offset", "productid", "userid").collect())
    totals = streams.topic_product_totals(spark, tables, os.path.join(work_dir, "totals"))
    assert_same_rows(totals.collect(), O.product_totals(TP.decode_orders(records)).collect())
