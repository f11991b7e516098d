"""Words of whole texts as numpy columns.

A word is a run of characters other than ASCII white space. Texts stay in
their Arrow buffer; word borders and 64-bit hashes are found for a slice of
many texts at a time, so no Python object is made per word. Two words with
equal bytes have equal hashes, and other words differ but for the chance of a
64-bit collision.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Small enough that what is computed for a slice stays in the processor's cache.
SLICE_BYTES = 1 << 18
#: Text that Spark hands to a Python worker at a time, unless the session says otherwise.
BATCH_BYTES = 8 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones((2, 1), np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def bound_batches(spark: SparkSession) -> None:
    """Limit batches of text to :data:`BATCH_BYTES`, where the session has no limit of its own.

    Spark's default is eight times as much, which an executor holds several
    times over for each of its tasks.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def release_memory() -> None:
    """Hand freed memory back to the system.

    A Python worker lives on for other tasks, and allocators keep the most that
    it ever used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


class Words(NamedTuple):
    """Words of a slice of texts.

    ``data`` and ``offsets`` hold the texts' bytes; text ``i`` has the words
    ``first[i]`` to ``first[i + 1]``. ``sums`` lets :func:`span_hash` hash any
    run of bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _POWERS
    if _POWERS.shape[1] <= n:
        steps = np.ones((2, max(n + 1, SLICE_BYTES + 1)), np.uint64)
        steps[0, 1:] = _BASE
        steps[1, 1:] = pow(_BASE, -1, 2**64)
        _POWERS = np.multiply.accumulate(steps, axis=1)
    return _POWERS


def span_hash(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each of ``begins`` up to the same place in ``ends``."""
    return mix((sums[ends] - sums[begins]) * _powers(len(sums))[1][begins])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``(from, to)`` with their bytes and offsets; a null text counts as empty.

    A slice holds about ``limit`` bytes, or one text if that is longer.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, places, values = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        to = min(to, n)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """Words of the texts in ``data``; ``lower`` maps A-Z to a-z first.

    A word is also cut before each byte whose place is in ``cuts``.
    """
    if lower:
        data = _LOWER[data]
    size = len(data)
    word = np.zeros(size + 2, bool)
    word[1:-1] = ~_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    begins = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(size)[0][:size], out=sums[1:])
    return Words(data, offsets, begins, ends, span_hash(sums, begins, ends), np.searchsorted(begins, offsets), sums)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and whether each stays inside one text.

    Entry ``i`` is the run that starts at word ``i``; the last runs that the
    slice has no words for are left out.
    """
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    runs = np.zeros(count, np.uint64)
    for k in range(width):
        runs += words.hashes[k : k + count] * _PLACE[k]
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return mix(runs), owner[:count] == owner[width - 1 :]


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    runs, _ = windows(words, width)
    sets = []
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = stop - start
        if n >= width:
            found = np.sort(runs[start : stop - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif n:
            parts = np.append(words.hashes[start:stop] * _PLACE[:n], _PLACE[width + n])
            sets.append(mix(parts.sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
