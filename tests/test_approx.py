"""Estimated distinct counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import activity
from shopstream.sources.category_map import current_category_map
from shopstream.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_estimates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {r.productid: r.view_count for r in activity.viewers_per_product(spark, tables).collect()}
    approx = {r.productid: r.approx_view_count for r in activity.approx_viewers_per_product(spark, tables).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert max(errors) <= 0.15
    assert all(approx[k] == 1 for k, v in exact.items() if v == 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_estimates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    views = read_table(spark, tables, "product_views")
    cmap = current_category_map(read_table(spark, tables, "map_lines"))
    exact = {
        r.categoryid: r.n
        for r in views.join(cmap, views.properties.productid == cmap.productid)
        .groupBy("categoryid")
        .agg(F.count_distinct("userid").alias("n"))
        .collect()
    }
    approx = {r.category_name: r.approx_user_count for r in activity.approx_category_viewers(spark, tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_category_viewed_only_by_null_users_counts_zero(spark):
    import datetime as dt

    from shopstream.operators import reports as R
    from shopstream.schemas import PARSED_VIEW

    t0 = dt.datetime(2026, 3, 1)
    # Made-up views: category c2 is viewed only by a null user.
    views = spark.createDataFrame(
        [("v", "m1", "u1", ("p1",), None, "f", t0), ("v", "m2", None, ("p2",), None, "f", t0)], PARSED_VIEW
    )
    cmap = spark.createDataFrame([("p1", "c1", "f"), ("p2", "c2", "f")], "productid string, categoryid string, drop_file string")
    assert sorted(tuple(r) for r in R.approx_category_viewers(views, cmap).collect()) == [("c1", 1), ("c2", 0)]
    assert sorted(tuple(r) for r in R.top_categories_by_viewers(views, cmap).collect()) == [("c1", 1, 1), ("c2", 0, 2)]
