"""Quality rules: plain text statistics and compression bands.

Repetitive text compresses far better than prose of its length, and encoded or
random text far worse. Each document is compressed whole and in fixed chunks,
and a ratio outside the band for its length rejects it. That covers base64 text.
Hexadecimal text compresses as well as short or non-Latin prose and stays inside
the bands; the column ``encoded`` tells it by its long words of code characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.text_columns import Words, bound_batches, find_words, mix, span_hash, text_slices, windows
from shopstream.sources.tables import read_table

#: Compressed size over size that a text may have: from this many bytes on, at least, at most.
#: Short texts carry the compressor's fixed cost, so their bands are wide. From 400 bytes
#: on, the upper limits lie between prose and base64 text, which has 0.77 or more.
RATIO_BANDS = (
    (0, 0.0, 9.0),
    (200, 0.30, 0.92),
    (400, 0.30, 0.80),
    (800, 0.25, 0.74),
    (3200, 0.20, 0.70),
    (12800, 0.15, 0.65),
)
CHUNK_BYTES = 4096
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A word of at least this many bytes, all from the alphabets of base64 and hexadecimal text, counts as encoded.
ENCODED_BYTES = 25

RULES = pa.struct([
    ("n_words", pa.int64()),
    ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("base_failed", pa.bool_()),
    ("ratio", pa.float64()),
    ("bad_chunk_share", pa.float64()),
    ("kept", pa.bool_()),
    ("encoded", pa.bool_()),
])
RULES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, ratio double, bad_chunk_share double, kept boolean, encoded boolean"
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CODE = np.zeros(256, bool)
_CODE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each text's range."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    if not len(begins):
        return np.zeros(len(offsets) - 1, np.int64)
    owner = np.searchsorted(offsets, begins, side="right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)], offsets[owner + 1])
    full = np.searchsorted(words.begins, ends) > np.searchsorted(words.begins, begins)
    begins, ends, owner = begins[full], ends[full], owner[full]
    lines = span_hash(words.sums, begins, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    n = len(offsets) - 1
    return np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """Per text: words inside a run of ``width`` words that the text holds twice or more."""
    runs, inside = windows(words, width)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    places = np.flatnonzero(inside)
    if len(places):
        owner = np.searchsorted(words.first, places, side="right").astype(np.uint64)
        keys = runs[places] ^ mix(owner)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(places), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        hits = places[twice]
        covered[hits] += 1
        np.subtract.at(covered, hits + width, 1)
    return _per_text(np.cumsum(covered[:-1]) > 0, words.first)


def mostly_encoded(words: Words) -> np.ndarray:
    """Per text: whether encoded words hold half of its word bytes or more."""
    other = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(~_CODE[words.data], out=other[1:])
    size = words.ends - words.begins
    encoded = (size >= ENCODED_BYTES) & (other[words.ends] == other[words.begins])
    total = _per_text(size, words.first)
    return (total > 0) & (2 * _per_text(size * encoded, words.first) >= total)


def in_band(size: int, packed: int) -> bool:
    """Whether a text of ``size`` bytes may compress to ``packed`` bytes."""
    low, high = next((low, high) for least, low, high in reversed(RATIO_BANDS) if size >= least)
    return low * size <= packed <= high * size


def compression(text: bytes, squeeze: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole ratio, share of bytes in chunks outside their band, and the verdict.

    A text fails if it as a whole, or half of it or more by chunks, is outside
    the bands. An empty text has ratio 1 and passes.
    """
    if not text:
        return 1.0, 0.0, True
    packed, bad = len(squeeze.compress(text)), 0
    if len(text) > CHUNK_BYTES:
        for at in range(0, len(text), CHUNK_BYTES):
            chunk = text[at : at + CHUNK_BYTES]
            bad += 0 if in_band(len(chunk), len(squeeze.compress(chunk))) else len(chunk)
    return packed / len(text), bad / len(text), in_band(len(text), packed) and 2 * bad < len(text)


def rule_columns(texts: pa.Array) -> pa.StructArray:
    """The fields of :data:`RULES` for each text."""
    squeeze = zstandard.ZstdCompressor(level=3)
    parts = []
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        n_words = np.diff(words.first)
        lengths = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=lengths[1:])
        chars = np.zeros(len(words.begins) + 1, np.int64)
        np.cumsum(lengths[words.ends] - lengths[words.begins], out=chars[1:])
        repeats = repeated_words(words)
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        raw = data.tobytes()
        ratio, bad, fine = zip(*(compression(raw[a:b], squeeze) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())))
        columns = [n_words, chars[words.first[1:]] - chars[words.first[:-1]], _per_text(_SYMBOL[data], offsets),
                   repeated_lines(words), repeats, failed, np.array(ratio), np.array(bad), np.array(fine) & ~failed, mostly_encoded(words)]
        parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RULES)], fields=list(RULES)))
    return pa.concat_arrays(parts) if parts else pa.array([], RULES)


def with_quality_rules(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """``docs`` with the struct column ``into`` (replaced if present) that holds :data:`RULES`.

    All rows and other columns stay as they are; only the text goes to Python.
    A null text counts as empty, has no words and so fails the base rules.
    Repeated rows get equal verdicts.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf(RULES_DDL)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield rule_columns(texts)

    # Declared nondeterministic so that a filter on the verdict does not run it a second time.
    return docs.withColumn(into, judge.asNondeterministic()(F.col(text)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    return with_quality_rules(docs, into="_quality_rules").where("_quality_rules.kept").select(*docs.columns)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_quality_rules(docs).select("doc_id", "rules.*")
