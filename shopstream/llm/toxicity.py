"""Toxicity classifier that learns from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts, but nobody confirms that all others are clean.
So the texts without a confirmation count as a mixture: a known share of them is
toxic too. The risk of calling a clean text toxic is estimated as the risk on
the mixture less that share's part of it, and is never let below zero, which
keeps the classifier from learning the confirmed texts by heart.

A text is described by its word stems, that is by its words and their first
letters. Only stems that confirmed texts hold far more often than the mixture
carry weight, so long clean texts do not add up to a toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.quality_classifier import held_out
from shopstream.llm.text_columns import bound_batches, find_words, span_hash, text_slices
from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

#: Confirmed toxic texts and texts of the mixture that the classifier is fitted on, at most.
CONFIRMED_ROWS = 8_000
MIXTURE_ROWS = 20_000
#: A stem is a whole word, or its first bytes in one of these numbers.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Stems in fewer confirmed texts than this teach nothing.
LEAST_TEXTS = 3
#: Stems that carry weight, at most; the most telling ones are taken.
MOST_STEMS = 20_000
STEPS = 400
THRESHOLD = 0.7

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = 32
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    """Stems by hash in ascending order, their weights, and the score of a text without any."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float


def text_stems(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``(from, to)`` with the text number and hash of each stem, repeats included.

    Words are runs of letters; A-Z counts as a-z.
    """
    for row, to, data, offsets in text_slices(texts):
        words = find_words(_PLAIN[data], offsets)
        owner = np.repeat(np.arange(to - row), np.diff(words.first))
        owners, hashes = [owner], [words.hashes]
        for size in STEM_BYTES:
            longer = np.flatnonzero(words.ends - words.begins > size)
            begins = words.begins[longer]
            owners.append(owner[longer])
            hashes.append(span_hash(words.sums, begins, begins + size))
        yield row, to, np.concatenate(owners), np.concatenate(hashes)


class StemIndex:
    """Finds the few stems that carry weight among all stems of a text."""

    def __init__(self, stems: np.ndarray):
        self.stems = stems
        self.marks = np.zeros(1 << 20, bool)
        self.marks[stems >> np.uint64(44)] = True

    def find(self, owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of text and stem number, and how strongly the text shows the stem.

        That strength grows with the logarithm of the number of occurrences.
        """
        likely = np.flatnonzero(self.marks[hashes >> np.uint64(44)])
        if not len(likely):
            return likely, likely, np.zeros(0)
        place = np.searchsorted(self.stems, hashes[likely])
        place[place == len(self.stems)] = 0
        exact = self.stems[place] == hashes[likely]
        pairs, times = np.unique(owners[likely][exact] * len(self.stems) + place[exact], return_counts=True)
        return pairs // len(self.stems), pairs % len(self.stems), np.log2(1 + times)


def _stem_counts(texts: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """(stem, texts): in how many texts each stem occurs; ``among`` limits the stems."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = StemIndex(among) if among is not None else None
        for batch in batches:
            for _, _, owners, hashes in text_stems(batch.column(0)):
                if index:
                    found = among[index.find(owners, hashes)[1]]
                else:
                    order = np.lexsort((hashes, owners))
                    owners, hashes = owners[order], hashes[order]
                    found = hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]]
                stems, texts = np.unique(found, return_counts=True)
                yield pa.record_batch({"stem": stems.view(np.int64), "texts": texts})

    return texts.select("text").mapInArrow(count, "stem long, texts long").groupBy("stem").agg(F.sum("texts").alias("texts"))


def _columns(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    stems = table.column("stem").to_numpy().view(np.uint64)
    order = np.argsort(stems)
    return stems[order], table.column("texts").to_numpy()[order]


def telling_stems(confirmed: DataFrame, mixture: DataFrame, sizes: tuple[int, int]) -> np.ndarray:
    """Stems more frequent in confirmed texts than chance explains, by hash.

    If toxic texts used a stem like all others, it would occur in a number of
    confirmed texts that follows from the mixture. Stems above it are kept if
    the chance of as many is so small that about one of all stems is a mistake.
    """
    stems, toxic = _columns(_stem_counts(confirmed).where(F.col("texts") >= LEAST_TEXTS))
    if not len(stems):
        return stems
    known, texts = _columns(_stem_counts(mixture, stems))
    usual = np.ones(len(stems))
    usual[np.searchsorted(stems, known)] = texts
    usual *= sizes[0] / max(sizes[1], 1)
    surprise = np.where(toxic > usual, toxic * np.log(toxic / usual) - toxic + usual, 0)
    kept = np.flatnonzero(surprise > np.log(len(stems)))
    return np.sort(stems[kept[np.argsort(-surprise[kept], kind="stable")[:MOST_STEMS]]])


def fit(
    rows: np.ndarray, stems: np.ndarray, strength: np.ndarray, confirmed: np.ndarray, prior: float, width: int
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam over all rows.

    ``rows`` and ``stems`` pair each text with the stems that it holds, each with its ``strength``;
    ``confirmed`` tells confirmed texts from those of the mixture.
    """
    positive, mixed = confirmed / max(confirmed.sum(), 1), ~confirmed / max((~confirmed).sum(), 1)
    weights, moments = np.zeros(width + 1), np.zeros((2, width + 1))
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, weights[stems] * strength, len(confirmed)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        # Slopes of the risk on toxic texts and of the corrected risk on clean ones.
        missed = prior * positive * (chance - 1)
        alarms = (mixed - prior * positive) * chance
        slope = missed + alarms if (mixed - prior * positive) @ as_clean >= 0 else -alarms
        gradient = np.append(np.bincount(stems, slope[rows] * strength, width), slope.sum()) + 1e-6 * weights
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        weights -= 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, allowed: Column, prior: float | None = None) -> Model:
    """Fit the classifier on ``docs`` (doc_id, text) and the rows of ``labels`` (doc_id, toxic) with ``allowed``.

    Labelled documents are taken in the order of a hash of their id: up to
    :data:`CONFIRMED_ROWS` confirmed toxic ones, and up to :data:`MIXTURE_ROWS`
    whose marks are not read, as the mixture. ``prior`` is the share of toxic
    texts in the mixture, by default that of the labels. A doc_id with
    contradicting labels, a null label or a null id teaches nothing. Without
    confirmed texts every score is ``prior``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bound_batches(spark)
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(allowed)
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.9)
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.where("toxic = 1").limit(CONFIRMED_ROWS).select("doc_id", F.lit(True).alias("confirmed")).unionByName(
        by_hash.limit(MIXTURE_ROWS).select("doc_id", F.lit(False).alias("confirmed"))
    )
    # Bounded and read several times, unlike the documents.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "confirmed", "text").checkpoint()
    confirmed, mixture = sample.where("confirmed"), sample.where("not confirmed")
    stems = telling_stems(confirmed, mixture, (confirmed.count(), mixture.count()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = StemIndex(stems)
        for batch in batches:
            for row, to, owners, hashes in text_stems(batch.column(2)):
                found, places, strength = index.find(owners, hashes)
                bounds = pa.array(np.searchsorted(found, np.arange(to - row + 1)), pa.int32())
                yield pa.record_batch({"doc_id": batch.column(0).slice(row, to - row),
                                       "confirmed": batch.column(1).slice(row, to - row),
                                       "stems": pa.ListArray.from_arrays(bounds, pa.array(places, pa.int64())),
                                       "strength": pa.ListArray.from_arrays(bounds, pa.array(strength, pa.float64()))})

    # Sorted, so that the sums and thus the weights do not depend on how rows were dealt to tasks.
    described = sample.mapInArrow(describe, "doc_id long, confirmed boolean, stems array<long>, strength array<double>")
    table = described.toArrow().sort_by([("doc_id", "ascending"), ("confirmed", "ascending")]).combine_chunks()
    marks = table.column("confirmed").to_numpy().astype(bool)
    if not marks.any():
        return Model(stems[:0], np.zeros(0), float(np.log(prior / (1 - prior))))
    rows = np.repeat(np.arange(len(marks)), pc.list_value_length(table.column("stems")).to_numpy())
    places, strength = (pc.list_flatten(table.column(name)).to_numpy() for name in ("stems", "strength"))
    return Model(stems, *fit(rows, places, strength, marks, prior, len(stems)))


def score(texts: pa.Array, model: Model, index: StemIndex) -> np.ndarray:
    """Probability of toxicity for each text."""
    z = np.full(len(texts), model.bias)
    for row, to, owners, hashes in text_stems(texts):
        found, places, strength = index.find(owners, hashes)
        z[row:to] += np.bincount(found, model.weights[places] * strength, to - row)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the double column ``into`` (replaced if present): the probability that the text is toxic.

    A null text is scored as an empty one. Equal texts get equal scores.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = StemIndex(shared.value.stems)
        for texts in batches:
            yield pa.array(score(texts, shared.value, index))

    # Declared nondeterministic so that a filter on the score does not run it a second time.
    return docs.withColumn(into, rate.asNondeterministic()(F.col(text)))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, train(docs, read_table(spark, tables_dir, "labels"), ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
