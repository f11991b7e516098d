"""Jobs without SQL of their result: small made-up rows, and a plain computation beside each job."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import numpy as np
import pytest
from shopstream.operators import cohorts as C
from shopstream.operators import summaries as SM
from shopstream.operators import visits as V
from shopstream.streaming.days import TIMED_EVENT

from .compare import assert_same_rows

T0 = dt.datetime(2026, 3, 2)


def view(seq, user, product, minutes):
    return (seq, "product_view", T0 + dt.timedelta(minutes=minutes), user, product, "ios", None)


def order(seq, user, products, minutes):
    return (seq, "order_completed", T0 + dt.timedelta(minutes=minutes), user, None, None, [(p, 1) for p in products])


def test_visits_across_slots(spark):
    events = [view(1, "u", "a", 29), view(2, "u", "b", 59), view(3, "u", "a", 89.5), view(4, "u", None, 90), order(5, "u", ["x"], 120),
              view(6, "u", "c", 120.1), order(7, "w", ["x"], 5), view(8, "w", "a", 6), view(9, None, "a", 7), view(10, "w", "a", 6)]
    rows = V.view_sessions(spark.createDataFrame(events, TIMED_EVENT)).collect()
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    assert_same_rows(rows, [("u", at(29), at(59), 2, 2, False), ("u", at(89.5), at(90), 2, 1, True), ("u", at(120.1), at(120.1), 1, 1, False),
                            ("w", at(6), at(6), 2, 1, False)])


def dense_walk(events):
    """The exact solution of the walk's equations."""
    views = sorted((e[3] or "", e[2], e[0], e[4]) for e in events if e[1] == "product_view" and e[4])
    products = sorted({v[3] for v in views})
    at = {p: i for i, p in enumerate(products)}
    steps = np.zeros((len(products),) * 2)
    for a, b in zip(views, views[1:]):
        if a[0] and a[0] == b[0] and a[3] != b[3]:
            steps[at[b[3]], at[a[3]]] += 1
    leaving = steps.sum(axis=0)
    n = len(products)
    move = np.where(leaving > 0, steps / np.maximum(leaving, 1), 1 / n)
    return dict(zip(products, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_walk_rank_against_dense_solution(spark):
    rng = random.Random(2)
    events = [view(i, rng.choice(["u", "v", "w", "x", None]), f"p{min(rng.randrange(30), rng.randrange(30))}", rng.randrange(20000)) for i in range(600)]
    events += [view(1000, None, "lonely", 3), view(1001, "end", "p1", 1), view(1002, "end", "last", 1), view(1003, "u", None, 5)]
    want = dense_walk(events)
    got = {r.productid: r.score for r in V.product_walk_rank(spark.createDataFrame(events, TIMED_EVENT)).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[p] / want[p] - 1) for p in want) < 1e-3


def test_forecast_beats_the_mean(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.01", "timed_events.parquet"))
    lines = C.daily_lines(events).cache()
    forecast = C.forecast_demand(C.demand_runs(lines)).cache()
    errors = C.forecast_errors(lines, forecast).first()
    assert errors.squared_error <= errors.mean_error
    assert forecast.where("run = 'live'").count() == 7 * lines.select("productid").distinct().count()
    assert forecast.where("expected_lines is null or expected_lines < 0 or isnan(expected_lines)").count() == 0


def test_a_day_is_added_without_earlier_days(spark, work_dir):
    cmap = spark.createDataFrame([("a", "c1"), ("b", "c1")], "productid string, category_name string")
    days = [[view(1, "u", "a", 1), view(2, "v", "b", 2)], [view(3, "u", "b", 1500), view(4, "w", "a", 1500), view(5, "w", "a", 1501)]]
    for events in (*days, days[1]):
        SM.store_days(SM.viewer_summaries(spark.createDataFrame(events, TIMED_EVENT), cmap), f"{work_dir}/viewers")
    rows = SM.new_viewers_per_day(spark, f"{work_dir}/viewers").orderBy("day").collect()
    assert [(r.category_name, r.new_viewers) for r in rows] == [("c1", 2), ("c1", 1)]
