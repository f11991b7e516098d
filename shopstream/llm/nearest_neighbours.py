"""Approximate nearest neighbours through learned partitions.

1. A bounded sample of vectors is linked to its nearest neighbours, and the
   graph is cut into parts of equal size that keep neighbours together.
2. A small classifier learns from a vector which parts hold its neighbours.
3. It files every vector of the table under its likeliest part and sends each
   query to several parts, where inner products rank all vectors exactly.

How many parts a query visits is read off the sample, so that it finds the
wanted share of true neighbours whatever the data are like.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

#: Distinct vectors that the partition is learned from, at most.
SAMPLE = 6144
#: Large tables have a part for every PART_ROWS vectors, within the limits that the sample sets.
PART_ROWS = 8192
PARTS = (16, 192)
LEAST_SAMPLED = 32
NEIGHBOURS = 10
#: Share of a sampled vector's true neighbours that the visited parts hold. Among all vectors
#: the nearest are nearer than in the sample, and more of them are found.
SAMPLE_RECALL = 0.93
#: Vectors and queries that one task compares.
TASK_ROWS = 16384
STEPS = 300


class Router(NamedTuple):
    """Classifier weights and the number of parts to visit."""

    weights: np.ndarray
    visits: int

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, likeliest first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """For each vector the ``count`` others with the largest inner product."""
    found = []
    vectors = vectors.astype(np.float32)
    for at in range(0, len(vectors), 256):
        near = vectors[at : at + 256] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Part of each vector; sizes stay within a tenth of each other.

    Starts from halves along main axes and moves vectors to the part that
    holds most of their neighbours, the most eager first, while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, low, count = groups.pop()
        if count == 1:
            part[rows] = low
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, left = np.argsort(centred @ axis, kind="stable"), count // 2
        cut = len(rows) * left // count
        groups += [(rows[order[:cut]], low, left), (rows[order[cut:]], low + left, count - left)]
    most, least = int(1.05 * len(vectors) / parts) + 1, int(0.95 * len(vectors) / parts)
    for _ in range(10):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if sizes[best[i]] < most and sizes[part[i]] > least:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


def learn_router(sample: np.ndarray, parts: int, wanted: int) -> Router:
    """Partition ``sample``, fit the classifier on where neighbours lie, and choose the number of visits."""
    if parts < 2 or len(sample) <= max(NEIGHBOURS, wanted) + 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    sample_unit = _unit(sample)
    graph = neighbour_graph(sample_unit, NEIGHBOURS)
    part = balanced_parts(sample_unit, graph, parts)
    goal = np.zeros((len(sample), parts))
    np.add.at(goal, (np.repeat(np.arange(len(sample)), NEIGHBOURS + 1), part[np.column_stack([np.arange(len(sample)), graph])].ravel()), 1 / (NEIGHBOURS + 1))
    inputs = np.column_stack([sample, np.ones(len(sample))])
    weights, first, second = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, STEPS + 1):
        z = inputs @ weights
        chance = np.exp(z - z.max(axis=1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - goal) / len(sample)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, parts)
    ranked = router.rank(sample)
    place = np.empty_like(ranked)
    np.put_along_axis(place, ranked, np.arange(parts)[None, :], axis=1)
    true = neighbour_graph(sample, wanted)
    visit = np.sort(np.take_along_axis(place, ranked[:, 0][true], axis=1).ravel())
    return Router(weights, int(visit[min(len(visit) - 1, int(SAMPLE_RECALL * len(visit)))]) + 1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: pa.Table, vectors: pa.Table, wanted: int) -> pa.Table:
    """The ``wanted`` best vec_ids of each query among ``vectors``; ties go to the smaller id."""
    out = {"query": [], "vec_id": [], "score": []}
    if queries.num_rows and vectors.num_rows:
        base, asked = _matrix(vectors.column("embedding")), _matrix(queries.column("embedding"))
        longest = np.linalg.norm(base, axis=1).max()
        ids, names = vectors.column("ids").to_pylist(), queries.column("query").to_pylist()
        for at in range(0, len(asked), 256):
            near = asked[at : at + 256] @ base.T
            # All that may tie with the last wanted one stay; the exact scores and the ids decide.
            last = np.partition(near, len(base) - wanted, axis=1)[:, len(base) - wanted] if wanted < len(base) else near.min(axis=1)
            slack = 1e-10 * (1 + np.linalg.norm(asked[at : at + 256], axis=1) * longest)
            for i, rows in enumerate(map(np.flatnonzero, near >= (last - slack)[:, None])):
                scores = (base[rows] * asked[at + i]).sum(axis=1).tolist()
                pairs = sorted((-s, v) for s, row in zip(scores, rows.tolist()) for v in ids[row])[:wanted]
                out["query"] += [names[at + i]] * len(pairs)
                out["vec_id"] += [v for _, v in pairs]
                out["score"] += [-s for s, _ in pairs]
    return pa.table({"query": pa.array(out["query"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best found in ``vectors`` for each of ``queries``.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own
    neighbour, whichever rows carry its id. Vectors that are null, zero or not
    finite throughout take no part, nor do rows without vec_id or vectors that
    have another length than most. Equal vectors
    are one in the index and stand for their ``k + 1`` smallest ids, which is
    all that a result can hold. Repeated rows count once.
    """
    shared_dir(vectors.sparkSession)
    usable = (
        "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where(usable).distinct() for t in (vectors, queries))
    first = F.expr("row_number() over (partition by embedding order by vec_id)")
    index = vectors.withColumn("place", first).where(F.col("place") <= k + 1)
    index = index.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    lengths = index.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length, count = lengths or (0, 0)
    index, queries = (t.where(F.size("embedding") == length) for t in (index, queries))
    parts = max(1, min(max(PARTS[0], count // PART_ROWS), PARTS[1], min(count, SAMPLE) // LEAST_SAMPLED))
    sample = index.select("embedding", F.xxhash64("embedding").alias("h")).orderBy("h").limit(SAMPLE).select("embedding").toArrow()
    router = learn_router(_matrix(sample.column(0)), parts, k) if count else Router(np.zeros((1, 1)), 1)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def route(visits: int):
        @F.arrow_udf("array<int>")
        def likeliest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(list(shared.value.rank(_matrix(batch))[:, :visits].astype(np.int32)), pa.list_(pa.int32()))

        return F.explode(likeliest(F.col("embedding"))).alias("part")

    filed = index.select("embedding", "ids", route(1)).checkpoint()
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    sent = asked.select("embedding", "query", route(router.visits)).checkpoint()
    # Both sides of a part are cut into blocks, and every block of queries meets every block of vectors.
    blocks = [t.groupBy("part").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias(n)) for t, n in ((filed, "rows"), (sent, "columns"))]
    grid = F.broadcast(blocks[0].join(blocks[1], "part"))
    own_row, own_column = F.expr("cast(pmod(xxhash64(embedding), rows) as int)"), F.expr("cast(pmod(xxhash64(embedding), columns) as int)")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    filed = filed.join(grid, "part").select("embedding", "ids", "part", own_row.alias("row"), everywhere("columns").alias("column"))
    sent = sent.join(grid, "part").select("embedding", "query", "part", everywhere("rows").alias("row"), own_column.alias("column"))
    # New column identities: both tables come from the same vectors.
    sent = sent.toDF("embedding", "query", "part", "row", "column")
    cell = ["part", "row", "column"]
    found = sent.groupBy(cell).cogroup(filed.groupBy(cell)).applyInArrow(lambda q, v: _best(q, v, k + 1), "query long, vec_id long, score double")
    order = "order by score desc, vec_id"
    found = found.withColumn("place", F.expr(f"row_number() over (partition by query {order})")).where(F.col("place") <= k + 1)
    named = queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    found = named.join(found.drop("place"), "query").where("query_id <> vec_id")
    ranked = found.withColumn("rank", F.expr(f"row_number() over (partition by query_id {order})")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by id, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
