"""Feed-quality reports on hand-checked rows, including their boundaries."""

from __future__ import annotations

import datetime as dt

from shopstream.operators import quality as QY
from shopstream.schemas import PARSED_ORDER, PARSED_VIEW

from .compare import assert_same_rows

STAMP = dt.datetime(2026, 3, 2, 0, 0, 0)


def _views(spark, rows):
    return spark.createDataFrame(
        [("view", m, u, (p,), (s,) if s else None, f, t) for m, u, p, s, f, t in rows], PARSED_VIEW
    )


def test_late_files_boundaries(spark):
    # Made-up files: on time, exactly one hour late, one second more, and a name without a stamp.
    hour = dt.timedelta(hours=1)
    views = _views(spark, [
        ("m1", "u1", "p1", None, "in/product-views_20260302_000000.json", STAMP + dt.timedelta(seconds=30)),
        ("m2", "u1", "p1", None, "in/product-views_20260302_000001.json", STAMP + hour + dt.timedelta(seconds=1)),
        ("m3", "u1", "p1", None, "in/product-views_20260302_000002.json", STAMP + hour + dt.timedelta(seconds=3)),
        ("m4", "u1", "p1", None, "in/product-views_20260302_000002.json", STAMP + hour + dt.timedelta(seconds=3)),
        ("m5", "u1", "p1", None, "in/views-without-stamp.json", STAMP + 10 * hour),
    ])
    orders = spark.createDataFrame([], PARSED_ORDER)
    got = QY.late_drop_files(views, orders).select("drop_file", "delay_seconds", "rows").collect()
    assert_same_rows(got, [("in/product-views_20260302_000002.json", 3601, 2)])


def test_resent_events_need_two_files(spark):
    # Made-up events: m1 in two files, m2 twice in one file, null ids ignored.
    views = _views(spark, [
        ("m1", "u1", "p1", None, "in/a.json", STAMP),
        ("m1", "u1", "p1", None, "in/b.json", STAMP + dt.timedelta(days=1)),
        ("m1", "u1", "p1", None, "in/b.json", STAMP + dt.timedelta(days=1)),
        ("m2", "u1", "p1", None, "in/a.json", STAMP),
        ("m2", "u1", "p1", None, "in/a.json", STAMP),
        (None, "u1", "p1", None, "in/a.json", STAMP),
        (None, "u1", "p1", None, "in/b.json", STAMP),
    ])
    orders = spark.createDataFrame([], PARSED_ORDER)
    got = QY.resent_events(views, orders).collect()
    assert_same_rows(got, [("view", "m1", 3, 2, STAMP, STAMP + dt.timedelta(days=1))])


def test_source_mix_counts_null_users_as_views_only(spark):
    # Made-up views of one product from two sources, one with a null user.
    views = _views(spark, [
        ("m1", "u1", "p1", "ios", "f", STAMP),
        ("m2", "u1", "p1", "ios", "f", STAMP),
        ("m3", None, "p1", "ios", "f", STAMP),
        ("m4", "u2", "p1", None, "f", STAMP),
    ])
    got = QY.view_source_mix(views).collect()
    assert_same_rows(got, [("p1", "ios", 3, 1), ("p1", None, 1, 1)])
