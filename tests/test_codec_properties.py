"""The strict codec agrees with plain-Python JSON rules on generated payloads.

Payloads are random JSON objects over the view and order field names, with
boundary integers, fractions, text, nesting and unknown fields, plus broken
variants of them. All generated payloads of one example go through Spark in
one job.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.functions import json_codec as J

from . import brute

INTS = st.one_of(
    st.integers(-5, 5),
    st.sampled_from([2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1, 2**63, -(2**63), 10**30]),
)
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)
SCALARS = st.one_of(st.none(), st.booleans(), INTS, st.floats(allow_nan=False, allow_infinity=False, width=32), TEXT)
KEYS = st.sampled_from(["event", "messageid", "userid", "properties", "context", "productid", "source",
                        "lineitems", "quantity", "orderid", "extra"])


def values(depth: int):
    if depth == 0:
        return SCALARS
    inner = values(depth - 1)
    return st.one_of(SCALARS, st.lists(inner, max_size=3), st.dictionaries(KEYS, inner, max_size=4))


OBJECTS = st.dictionaries(KEYS, values(2), max_size=6)


def _mutate(text: str, how: int) -> str:
    if how == 1:
        return text[: max(1, len(text) // 2)]
    if how == 2:
        return text + " x"
    if how == 3:
        return text + text
    if how == 4:
        return "  " + text + "\t"
    return text


PAYLOADS = st.lists(
    st.tuples(OBJECTS, st.integers(0, 6), st.booleans()).map(
        lambda t: _mutate(json.dumps(t[0], ensure_ascii=t[2]), t[1])
    ),
    min_size=40,
    max_size=80,
)


def _spark_decoded(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, line string")
    parsed = J.with_payload(df, "line")
    view = F.when(J.view_is_good(F.col("payload")), F.struct(*J.decode_view(F.col("payload"))))
    order = F.when(J.order_is_good(F.col("payload")), F.struct(*J.decode_order(F.col("payload"))))
    return {r.i: (r.view, r.order) for r in parsed.select("i", view.alias("view"), order.alias("order")).collect()}


def _as_tuple(row):
    if row is None:
        return None
    return tuple(
        [tuple(i) if i is not None else None for i in v] if isinstance(v, list) else v for v in row
    )


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(payloads=PAYLOADS)
def test_codec_matches_python_rules(spark, payloads):
    got = _spark_decoded(spark, payloads)
    for i, text in enumerate(payloads):
        view, order = got[i]
        assert _as_tuple(view) == brute.view(text), text
        want_order = brute.order(text)
        got_order = _as_tuple(order)
        if want_order is not None and want_order[3] is not None:
            want_order = want_order[:3] + ([tuple(x) if x is not None else None for x in want_order[3]],) + want_order[4:]
        assert got_order == want_order, text
