"""Mine word groups that belong together, from fingerprints of all n-grams.

A prefix polynomial over the bytes of a text gives the fingerprint of any run of
words in constant time. Counting goes by length: a run can only be frequent if
both runs that are one word shorter are. Each round adds up the counts of
fingerprints over all texts and turns the frequent ones into a bitmap of fixed
size, which the next round looks its n-grams up in.

Fingerprints and bitmap can only let too much through. So the last round points
at one occurrence of each fingerprint in a stretch of text, compares the others
with it byte by byte, and adds up the phrases themselves. Only phrases that may
be frequent are ever written out: of the longest, those made of two frequent ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.text_columns import Words, bound_batches, find_words, mix, span_hash, text_slices
from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

#: Longest phrase in words, and how often a phrase must occur.
LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one has this percentage of its occurrences.
COVERED = 80
TOP = 2000
#: Bits of a fingerprint that are shuffled, and that find its place in a bitmap. More bits let fewer others through.
MARK_BITS = 40
BITS = 25
#: Text in which equal n-grams are counted together before they leave a task.
COUNTED_BYTES = 1 << 20
#: Spark's setting that removes the shuffle files of a query as soon as it has ended. A round needs them no longer.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A-Z as a-z; every character that ends a piece as a line feed; a tab as a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 10
_PLAIN[9] = 32


class Stretch(NamedTuple):
    """Words of some texts with one blank between those of a piece, and each word's language.

    ``joined`` tells for each word but the last whether the next one follows it in the same piece.
    """

    words: Words
    joined: np.ndarray
    language: np.ndarray


def stretches(texts: pa.Array, languages: np.ndarray) -> Iterator[Stretch]:
    """Words and pieces of all texts, about :data:`COUNTED_BYTES` at a time."""
    for row, to, data, offsets in text_slices(texts, COUNTED_BYTES):
        data = _PLAIN[data]
        blank = np.zeros(len(data) + 2, bool)
        blank[1:-1] = (data == 32) | (data == 10)
        opens = np.flatnonzero(blank[1:-1] & ~blank[:-2])
        closes = np.flatnonzero(blank[1:-1] & ~blank[2:]) + 1
        breaks = np.append(0, np.cumsum(data == 10))
        data[opens] = np.where(breaks[closes] > breaks[opens], 10, 32)
        kept = ~blank[1:-1]
        kept[opens] = True
        words = find_words(data[kept], np.append(0, np.cumsum(kept))[offsets])
        owner = np.repeat(np.arange(row, to), np.diff(words.first))
        joined = (words.data[words.ends[:-1]] == 32) & (owner[1:] == owner[:-1])
        yield Stretch(words, joined, languages[owner])


@lru_cache(maxsize=4096)
def _language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Number of each row's language, and the languages."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_pylist()


def ngrams(stretch: Stretch, keys: np.ndarray, frequent: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each run of ``width`` words that may be frequent.

    ``frequent`` holds the bitmaps of the shorter runs, and of this one if it is known.
    """
    words = stretch.words
    at = np.arange(len(words.hashes))
    for size in range(1, width + 1):
        if size > 1:
            # Both shorter runs are there, and the second starts where the first one's second word does.
            follows = np.flatnonzero((at[1:] == at[:-1] + 1) & stretch.joined[at[:-1]])
            at = at[follows]
        if size == width or size <= len(frequent):
            marks = mix(span_hash(words.sums, words.begins[at], words.ends[at + size - 1]) ^ keys[stretch.language[at]])
        if size <= len(frequent):
            place = (marks >> np.uint64(64 - BITS)).astype(np.int64)
            likely = np.flatnonzero(frequent[size - 1][place >> 3] >> (place & 7).astype(np.uint8) & 1)
            at, marks = at[likely], marks[likely]
    return at, marks


def _bitmap(counts: DataFrame) -> np.ndarray:
    """Bitmap of the fingerprints in ``counts``: at most 2**BITS / 64 rows, whatever the number of phrases."""
    place = F.shiftright("mark", MARK_BITS - BITS)
    bits = counts.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def frequent_marks(docs: DataFrame, frequent: list[np.ndarray], width: int, least: int) -> np.ndarray:
    """Bitmap of the fingerprints that runs of ``width`` words have at least ``least`` times in a language."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = _languages(batch.column(0))
            keys = np.array([_language_key(name) for name in names], np.uint64)
            for stretch in stretches(batch.column(1), languages):
                marks = ngrams(stretch, keys, shared.value, width)[1] >> np.uint64(64 - MARK_BITS)
                marks, times = np.unique(marks, return_counts=True)
                yield pa.record_batch({"mark": marks.view(np.int64), "times": times})

    counts = docs.mapInArrow(count, "mark long, times long").groupBy("mark").agg(F.sum("times").alias("times"))
    return _bitmap(counts.where(F.col("times") >= least))


def equal_text(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Whether each span has the same bytes as the span that its pointer names."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    sizes = ends - begins
    same = sizes == sizes[pointers]
    open_ = np.flatnonzero(same & (pointers != np.arange(len(pointers))))
    at = 0
    while len(open_):
        left = np.minimum(sizes[open_] - at, 8)
        differ = eights[begins[open_] + at] ^ eights[begins[pointers[open_]] + at]
        wrong = differ << (8 * (8 - left)).astype(np.uint64) != 0
        same[open_[wrong]] = False
        at += 8
        open_ = open_[~wrong & (sizes[open_] > at)]
    return same


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, width, phrase, times) of all phrases of up to ``longest`` words that a language has ``least`` times.

    ``docs`` has lang and text; a null text counts as empty and a null language
    as ``und``. Texts are cut into pieces at ``.,;:!?`` and line ends, and
    phrases stay inside a piece. The row of width 0 counts a language's words.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent: list[np.ndarray] = []
    conf = docs.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        for width in range(1, longest):
            frequent.append(frequent_marks(docs, frequent, width, least))
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def materialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = _languages(batch.column(0))
            keys = np.array([_language_key(name) for name in names], np.uint64)
            names = pa.array(names, pa.string())
            for stretch in stretches(batch.column(1), languages):
                words, bytes_ = stretch.words, stretch.words.data.tobytes()
                totals = np.bincount(stretch.language, minlength=len(names))
                yield _phrases(names, 0, [b""] * len(names), totals)
                for width in range(1, longest + 1):
                    at, marks = ngrams(stretch, keys, shared.value, width)
                    begins, ends = words.begins[at], words.ends[at + width - 1]
                    while len(marks):
                        _, pointers, group = np.unique(marks, return_index=True, return_inverse=True)
                        same = equal_text(words.data, begins, ends, pointers[group])
                        found = [bytes_[b:e] for b, e in zip(begins[pointers].tolist(), ends[pointers].tolist())]
                        lang = names.take(pa.array(stretch.language[at[pointers]]))
                        yield _phrases(lang, width, found, np.bincount(group[same], minlength=len(pointers)))
                        at, marks, begins, ends = at[~same], marks[~same], begins[~same], ends[~same]

    counted = docs.mapInArrow(materialise, "lang string, width int, phrase string, times long")
    counted = counted.groupBy("lang", "width", "phrase").agg(F.sum("times").alias("times"))
    return counted.where((F.col("times") >= least) | (F.col("width") == 0))


def _phrases(lang: pa.Array, width: int, found: list[bytes], times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": lang, "width": pa.array(np.full(len(found), width), pa.int32()),
                            "phrase": pa.array(found, pa.binary()).cast(pa.string()), "times": times})


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how exclusively their parts occur together.

    A phrase of ``a`` occurrences is cut in two where that makes it look
    weakest: parts with ``l`` and ``r`` occurrences give it the score
    ``2,000,000 * a / (l + r)``, rounded down. Phrases inside a longer one with
    nearly as many occurrences are left out. ``counts`` are those of :func:`phrase_counts`.
    """
    wide = "cast({} as decimal(20, 0))".format
    words = F.split("phrase", " ")
    phrases = counts.where("width > 1").select("lang", "phrase", "width", F.col("times").alias("a"))
    parts = counts.where("width > 0").select("lang", F.col("phrase").alias("part"), "times")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("width")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr(f"cast(2000000 as decimal(7, 0)) * {wide('a')} div ({wide('l')} + {wide('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every run of at least two words inside a longer phrase.
    spans = F.expr("""flatten(transform(sequence(2, width - 1), size ->
        transform(sequence(1, width - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    inside = phrases.where("width > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * {wide('longer')} >= {COVERED} * {wide('a')}")
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.coalesce(~covered, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("width = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    shared_dir(spark)
    # Read several times, and small against the texts: frequent phrases only.
    counts = phrase_counts(read_table(spark, tables_dir, "documents")).checkpoint()
    return collocations(counts)
