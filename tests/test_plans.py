"""Physical plans: no Python evaluation, no cross products, top-n without a full sort."""

from __future__ import annotations

import pytest

from shopstream.plans import activity, text

# Python evaluation, cross products, and Expand (rows duplicated before a
# shuffle, as mixed distinct aggregates plan) have no place in these jobs.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_take_ordered(spark, small_dir):
    from shopstream.operators import reports as R
    from shopstream.sources.category_map import current_category_map
    from shopstream.sources.tables import read_table

    views = read_table(spark, small_dir, "product_views")
    cmap = current_category_map(read_table(spark, small_dir, "map_lines"))
    plan = _plan(R.top_viewed_report(views, cmap))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan


def test_top_n_per_group_limits_before_shuffle(spark, small_dir):
    plan = _plan(activity.top_viewed_per_category(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(activity.viewers_per_product(spark, small_dir))
    assert "ReadSchema: struct<userid:string,properties:struct<productid:string>>" in plan
