"""Placing documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so each owns the same number of slots, give or take one. A document's key hashes
to a slot. When a shard is added or removed, few slots change hands.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import read_table

SLOTS = 65537
SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Number of the shard that owns each slot; ``slots`` is prime and not below the number of shards."""
    if not 0 < len(shards) <= slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table needs a prime number of slots and from one shard to as many as slots")
    names = [name.encode() for name in shards]
    offset = [zlib.crc32(name) % slots for name in names]
    skip = [zlib.crc32(name, 1) % (slots - 1) + 1 for name in names]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(names)):
            while owner[offset[shard]] >= 0:
                offset[shard] = (offset[shard] + skip[shard]) % slots
            owner[offset[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(owner, np.int32)


def with_shard(docs: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (replaced if present).

    The table has ``slots`` rows whatever the data, so it is broadcast, and no
    document is shuffled. Equal keys share a shard; null is a key as well.
    """
    table = lookup_table(shards, slots)
    rows = [(slot, shards[owner]) for slot, owner in enumerate(table.tolist())]
    lookup = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    placed = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, by its id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return with_shard(docs, F.col("doc_id"), [f"shard-{i:03d}" for i in range(SHARDS)])
