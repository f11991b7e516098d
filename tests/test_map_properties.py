"""The current map equals applying map files one by one, on generated files."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.sources import category_map as M

from .compare import assert_same_rows

PRODUCTS = st.sampled_from(["p1", "p2", "p3", "P1", " p1", "p,4"])
CATEGORIES = st.sampled_from(["c1", "c2", "c10", "c9", ""])
LINES = st.one_of(
    st.just("productid,categoryid"),
    st.just(""),
    st.just(" "),
    PRODUCTS,
    st.tuples(PRODUCTS, CATEGORIES).map(lambda t: f"{t[0]},{t[1]}"),
    st.tuples(PRODUCTS, CATEGORIES).map(lambda t: f"{t[0]},{t[1]},x"),
    CATEGORIES.map(lambda c: f",{c}"),
)
FILES = st.lists(st.lists(LINES, max_size=8), min_size=1, max_size=4)


def _model(files):
    """Apply files in landing order; a product listed twice in a file takes the greatest category."""
    current, bad = {}, []
    for index, lines in enumerate(files):
        name = f"catalog/m{index}.csv"
        listed = {}
        for line_no, line in enumerate(lines, 1):
            if line in ("productid,categoryid", ""):
                continue
            fields = line.split(",")
            if len(fields) < 2 or fields[0] == "" or fields[1] == "":
                bad.append((name, line_no, line))
                continue
            product, category = fields[0], fields[1]
            listed[product] = max(listed.get(product, category), category, key=lambda c: c.encode("utf-8"))
        for product, category in listed.items():
            current[product] = (category, name)
    return [(p, c, f) for p, (c, f) in current.items()], bad


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(files=FILES)
def test_current_map_equals_sequential_upserts(spark, files):
    # Made-up map files landing one minute apart.
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (f"catalog/m{index}.csv", line_no, t0 + dt.timedelta(minutes=index), line)
        for index, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    lines = spark.createDataFrame(rows, "drop_file string, line_no int, dropped_at timestamp, line string")
    want_map, want_bad = _model(files)
    assert_same_rows(M.current_category_map(lines).collect(), want_map)
    assert_same_rows(M.map_line_quarantine(lines).collect(), want_bad)
