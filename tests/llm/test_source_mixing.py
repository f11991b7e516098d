from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.llm.source_mixing import mixed_documents, with_copies
from tests.llm.samples import documents, odd_texts, prose


def slow_targets(totals: dict) -> dict:
    """Share by weight, cut at three times the size and share the excess again until none is above."""
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, open_, excess = dict.fromkeys(order, 0.0), set(order), float(sum(totals.values()))
    while excess > 1e-6 and open_:
        share = excess / sum(weight[s] for s in open_)
        excess = 0.0
        for s in list(open_):
            target[s] += share * weight[s]
            if target[s] >= 3 * totals[s]:
                excess += target[s] - 3 * totals[s]
                target[s] = 3.0 * totals[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_meet_their_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", "ä", "Z", None, "tiny"][: 9 if i else 10]), int(rng.lognormvariate(5, 1))) for i in range(3000)]
    rows += [(3001, "empty", 0), (None, "a", 70), (7, "a", 70), (7, "a", 70)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = with_copies(docs).collect()
    assert len(found) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(r.source_size == size[r.source] for r in found)
    assert target == pytest.approx(slow_targets(size))
    for s in target:
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 5, s
    again = with_copies(docs.repartition(5, F.rand(3))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mix_repeats_rows_with_their_columns(spark):
    texts = odd_texts() + [prose(i, 60) for i in range(40)]
    docs = documents(spark, texts, [None if i % 5 == 0 else f"s{i % 3}" for i in range(len(texts))]).withColumn("copies", F.lit("x"))
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert counts and max(counts.values()) <= 3 and not {0, 1, 2} & counts.keys()


def test_empty_table(spark):
    assert mixed_documents(documents(spark, [])).count() == 0
