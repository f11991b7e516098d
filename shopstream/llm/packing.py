"""Packing tokenized documents into training sequences of fixed capacity.

Documents are tokenized once into pieces no longer than a sequence. Pieces are
dealt into lanes of bounded size, and each lane is packed on its own:

1. The lane's lengths form a histogram, and every way to fill a sequence
   exactly with up to three pieces is a pattern.
2. Non-negative least squares fits how often each pattern is used, so that
   the patterns together take up the histogram.
3. The fitted counts are rounded to whole sequences, and the pieces that are
   left are packed longest first, each where it leaves the least room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm.text_columns import Words, bound_batches, find_words, release_memory, text_slices
from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Pieces that one task packs together. Each lane leaves about one sequence partly filled.
LANE_PIECES = 32768
#: The same where pieces carry their ids, which a task holds for a whole lane.
LANE_PIECES_WITH_IDS = 8192
FIT_STEPS = 10
#: Words whose ids a Python worker remembers before it starts anew.
CACHED_WORDS = 300_000
#: Words encoded in one call; the tokenizer's own results are large.
NEW_WORDS = 4096
#: Text looked up at a time; each look-up handles the whole table of words once.
ENCODED_BYTES = 1 << 20

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    The tokenizer lower-cases, and treats every stretch between blanks on its
    own, and also the letters and the punctuation inside one. So the ids of a
    text are those of its parts in a row, and each part is encoded once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words in order, and the number of each word
        self.number = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the ``hashes`` that are not known."""
        at = np.searchsorted(self.known, hashes)
        inside = at < len(self.known)
        inside[inside] = self.known[at[inside]] == hashes[inside]
        return np.flatnonzero(~inside)

    def _learn(self, words: Words, first: np.ndarray, hashes: np.ndarray) -> None:
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.begins[first].tolist(), words.ends[first].tolist())]
        found: list[list[int]] = []
        for at in range(0, len(texts), NEW_WORDS):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + NEW_WORDS], add_special_tokens=False)]
        known = np.append(self.known, hashes)
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.number = np.append(self.number, np.arange(len(self.sizes), len(known)))[order]
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64, len(found)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids."""
        for _, _, data, offsets in text_slices(texts, ENCODED_BYTES):
            special = b"<|" in data.tobytes()  # special tokens keep their case and punctuation
            letter = (data[:-1] | 32) - np.uint8(97) < 26
            cuts = None if special else np.flatnonzero(letter & _PUNCTUATION[data[1:]]) + 1
            words = find_words(data, offsets, lower=not special, cuts=cuts)
            hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self._forget()
            new = self._unknown(hashes)
            if len(new):
                self._learn(words, first[new], hashes[new])
            own = self.number[np.searchsorted(self.known, hashes)][place]
            sizes = self.sizes[own]
            ends = np.cumsum(sizes)
            starts = np.cumsum(self.sizes) - self.sizes
            ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[own] - ends + sizes, sizes)]
            borders = np.append(0, ends)[words.first].tolist()
            for a, b in zip(borders[:-1], borders[1:]):
                yield ids[a:b]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """:data:`PIECES` of the documents ``(doc_id, text)``; ``keep_ids`` adds the ids as array ``ids``.

    A document is its ids followed by :data:`END_ID`; a null text counts as
    empty. Only documents longer than ``capacity`` are cut. The tokenizer's
    definition travels with the job, so executors need no copy of the file.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, END_ID).astype("<i4")
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, piece, at, len(part), zlib.crc32(part), *([part] if keep_ids else [])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[: 5 + keep_ids])
            del rows, batch
            release_memory()

    schema = PIECES + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


@lru_cache(maxsize=2)
def _patterns(capacity: int) -> np.ndarray:
    """All ``(a, b, c)`` with ``a >= b >= c >= 0`` that add up to ``capacity``; 0 stands for no piece."""
    c, b = np.meshgrid(np.arange(capacity // 3 + 1), np.arange(capacity // 2 + 1), indexing="ij")
    a = capacity - b - c
    fits = (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]])


def fit_patterns(histogram: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns over the lengths in ``histogram`` and how often to use each, not rounded.

    Multiplicative steps lower the squared difference between the histogram
    and what the patterns take from it, and keep every count non-negative.
    Between steps the less used half of the patterns goes, until there are
    about as many as lengths; so the counts grow large enough to round.
    """
    present = histogram > 0
    present[0] = True
    patterns = _patterns(capacity)
    patterns = patterns[:, present[patterns].all(axis=0)]
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    use = np.ones(patterns.shape[1])
    while True:
        goal = wanted[patterns].sum(axis=0)
        for _ in range(FIT_STEPS):
            taken = sum(np.bincount(row, use, capacity + 1) for row in patterns)
            taken[0] = 0.0
            use *= goal / np.maximum(taken[patterns].sum(axis=0), 1e-12)
        if len(use) <= 2 * present.sum():
            return patterns, use
        kept = np.argsort(-use, kind="stable")[: len(use) // 2]
        patterns, use = patterns[:, kept], use[kept]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of ``lengths``, all from 1 to ``capacity``."""
    histogram = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable").tolist()
    stops = np.cumsum(histogram).tolist()
    left = histogram.tolist()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def place(length: int, number: int, at: int) -> None:
        left[length] -= 1
        item = order[stops[length] - left[length] - 1]
        sequence[item], offset[item] = number, at

    patterns, use = fit_patterns(histogram, capacity)
    ranked = np.argsort(-use, kind="stable")
    used = 0
    for a, b, c, times in zip(*patterns[:, ranked].tolist(), use[ranked].astype(int).tolist()):
        while times and left[a] and (not b or left[b] > (a == b)) and (not c or left[c] > (a == c) + (b == c)):
            place(a, used, 0)
            if b:
                place(b, used, a)
            if c:
                place(c, used, a + b)
            used, times = used + 1, times - 1
    # Sequences with room, by the room they have; bit r of ``rooms`` tells whether there is one with r left.
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for length in range(capacity, 0, -1):
        while left[length]:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = open_[room].pop()
                if not open_[room]:
                    rooms ^= 1 << room
            else:
                room, number, used = capacity, used, used + 1
            place(length, number, capacity - room)
            if room > length:
                open_[room - length].append(number)
                rooms |= 1 << (room - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (replaced if present), for any table with a ``length`` of 1 to ``capacity``.

    Pieces are checkpointed first, so that a lost executor cannot deal them
    anew. They are dealt evenly, whatever their ids and lengths.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    most = min(LANE_PIECES, LANE_PIECES_WITH_IDS) if "ids" in pieces.columns else LANE_PIECES
    lanes = -(-pieces.count() // most) or 1
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(table: pa.Table) -> pa.Table:
        release_memory()
        sequence, offset = pack_lengths(table.column("length").to_numpy(), capacity)
        first = table.column("_lane")[0].as_py() << 40
        return table.drop(["_lane"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("_lane", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lanes)))
    return dealt.groupBy("_lane").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Place of every token piece of ``docs``; see :func:`token_pieces` and :func:`pack_pieces`."""
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, keep_ids), capacity)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document with their place in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
