"""Quality classifier on random-indexing word vectors.

Every word has a fixed random index vector. Its meaning vector is the sum of
the index vectors of its neighbours, counted over the whole corpus, so words
used alike end up alike. A document is the pooled vectors of its words, and a
small two-layer network turns them into a probability. A temperature fitted
on labelled rows that the network did not see makes the probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.text_columns import Words, bound_batches, find_words, text_slices
from shopstream.sources.tables import read_table

#: Words fall into this many buckets by hash, so the vectors have a fixed size for any vocabulary.
BUCKETS = 8192
DIMENSIONS = 32
REACH = 2
#: Labelled documents that the network is fitted on, at most.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60
BATCH = 128


class Model(NamedTuple):
    """Word vectors, scaling of the pooled features, two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float


def index_vectors() -> np.ndarray:
    """Sparse random signs, one row for each bucket."""
    rng = np.random.default_rng(11)
    return rng.choice(np.array([-1, 0, 1], np.float32), (BUCKETS, DIMENSIONS), p=[0.1, 0.8, 0.1])


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def word_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """Meaning vector of every bucket, from all texts of ``docs``.

    A task sums its own neighbours and sends one row a bucket, so the shuffle
    is small and the result has a fixed size.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors().astype(np.float64)
        pairs = np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets)
                bucket = _buckets(words)
                context = np.zeros((len(bucket), DIMENSIONS), np.float32)
                own = index[bucket].astype(np.float32)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                for step in range(1, min(REACH, len(bucket) - 1) + 1):
                    same = (owner[step:] == owner[:-step])[:, None]
                    context[step:] += own[:-step] * same
                    context[:-step] += own[step:] * same
                order = np.argsort(bucket, kind="stable")
                if len(order):
                    found, starts = np.unique(bucket[order], return_index=True)
                    pairs[found] += np.add.reduceat(context[order], starts, axis=0)
        used = np.flatnonzero(pairs.any(axis=1))
        yield pa.record_batch([pa.array(used)] + [pa.array(column) for column in pairs[used].T], ["bucket", *names])

    schema = "bucket long, " + ", ".join(f"{n} double" for n in names)
    sums = docs.select(text).mapInArrow(count, schema).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if sums.num_rows:
        found = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        vectors[sums.column("bucket").to_numpy()] = found
    return vectors


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pooled word vectors of each text: mean, spread, and the share of words like the one before."""
    parts = [np.zeros((0, 2 * DIMENSIONS + 3), np.float32)]
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        counts = np.diff(words.first)
        own = vectors[_buckets(words)]
        full = counts > 0
        starts = words.first[:-1][full]
        pooled = np.zeros((len(counts), 2 * DIMENSIONS + 3), np.float32)
        if len(starts):
            n = counts[full][:, None]
            mean = np.add.reduceat(own, starts, axis=0) / n
            square = np.add.reduceat(own * own, starts, axis=0) / n
            pooled[full, :DIMENSIONS] = mean
            pooled[full, DIMENSIONS : 2 * DIMENSIONS] = np.sqrt(np.maximum(square - mean * mean, 0))
            pooled[full, -3] = np.linalg.norm(mean, axis=1)
            alike = np.append(np.einsum("ij,ij->i", own[1:], own[:-1]), np.float32(0))
            pooled[full, -2] = np.add.reduceat(alike, starts) / n[:, 0]
        pooled[:, -1] = np.log1p(counts)
        parts.append(pooled)
    return np.concatenate(parts)


def _forward(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ first[:-1] + first[-1], 0)
    return hidden, hidden @ second[:-1] + second[-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, vectors: np.ndarray) -> Model:
    """Fit the network with Adam on four fifths of the rows and the temperature on the rest.

    Both labels weigh the same while the network learns. With no rows at all
    every score is 0.5.
    """
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1)]
    scaled = (x - mean) / spread
    order = rng.permutation(len(x))
    seen, held = order[len(x) // 5 :], order[: len(x) // 5]
    share = np.clip(y[seen].mean(), 0.02, 0.98) if len(seen) else 0.5
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    step = 0
    for _ in range(EPOCHS):
        shuffled = rng.permutation(seen)
        for at in range(0, len(shuffled), BATCH):
            rows = shuffled[at : at + BATCH]
            hidden, z = _forward(scaled[rows], *layers)
            error = (_sigmoid(z) - y[rows]) * weight[rows] / len(rows)
            back = np.outer(error, layers[1][:-1]) * (hidden > 0)
            slopes = [np.vstack([scaled[rows].T @ back, back.sum(axis=0)]), np.append(hidden.T @ error, error.sum())]
            step += 1
            for w, g, m in zip(layers, slopes, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8) + 1e-5 * w
    temperature = 1.0
    if len(held):
        z = _forward(scaled[held], *layers)[1]
        choices = np.geomspace(0.25, 16, 60)
        loss = [-np.log(np.where(y[held] == 1, p := _sigmoid(z / t), 1 - p) + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return Model(vectors, mean, spread, layers[0], layers[1], temperature)


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of good quality for each text."""
    x = (features(texts, model.vectors) - model.mean) / model.spread
    return _sigmoid(_forward(x, model.first, model.second)[1] / model.temperature)


def train(docs: DataFrame, labels: DataFrame, allowed: Column) -> Model:
    """Fit the classifier on ``docs`` (doc_id, text) and the rows of ``labels`` (doc_id, quality) with ``allowed``.

    Word vectors come from all documents. Of the labelled documents up to
    :data:`TRAINING_ROWS` are used, those with the smallest hash of their id.
    A doc_id with contradicting labels, a null label or a null id teaches nothing.
    """
    bound_batches(docs.sparkSession)
    vectors = word_vectors(docs, "text")
    known = labels.where("doc_id is not null and quality in (0, 1)").where(allowed)
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("doc_id", "quality")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(2), vectors)
            yield pa.record_batch({"doc_id": batch.column(0), "quality": batch.column(1), "x": pa.array(list(x), pa.list_(pa.float32()))})

    chosen = docs.join(F.broadcast(known), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    rows = chosen.mapInArrow(pool, "doc_id long, quality int, x array<float>")
    rows = rows.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    x = rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, 2 * DIMENSIONS + 3).astype(float)
    return fit(x, rows.column("quality").to_numpy().astype(float), vectors)


def with_quality_score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the double column ``into`` (replaced if present): the probability that the text is good.

    A null text is scored as an empty one. Equal texts get equal scores.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score(texts, shared.value))

    # Declared nondeterministic so that a filter on the score does not run it a second time.
    return docs.withColumn(into, rate.asNondeterministic()(F.col(text)))


def held_out() -> Column:
    """True for the third of documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    """The classifier for ``docs``, with the labels that are not held out."""
    return train(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"), ~held_out())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality_score(docs, train_on_tables(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
