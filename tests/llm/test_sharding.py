from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm.sharding import lookup_table, with_shard
from tests.llm.samples import documents


def test_slots_are_even_and_mostly_stay():
    names = [f"s{i}" for i in range(12)]
    table = lookup_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1 and len(counts) == 12
    fewer = lookup_table(names[:-1], 1009)
    kept = table != 11
    assert (table[kept] == fewer[kept]).mean() > 0.8
    for names, slots in (([], 7), (["a"], 8), (["a"] * 8, 7)):
        with pytest.raises(ValueError):
            lookup_table(names, slots)


def test_every_row_has_its_slot_s_shard(spark):
    names = ["a", "b", "c"]
    docs = documents(spark, ["x"] * 500 + [None]).withColumn("shard", F.lit(0)).withColumn("slot", F.lit("old"))
    docs = docs.union(docs.limit(3)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = with_shard(docs, F.col("doc_id"), names, 101).collect()
    table = lookup_table(names, 101)
    assert len(rows) == 505 and all(r.shard == names[table[r.slot]] for r in rows)
    assert with_shard(documents(spark, []), F.col("doc_id"), names).count() == 0
