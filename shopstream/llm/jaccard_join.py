"""Near-duplicate documents by exact Jaccard similarity of word shingles.

1. Shingles that many documents share are counted, so that they can come last
   in the order from which keys are taken.
2. Each distinct shingle set gives its first shingles as keys and a bitmap of
   shingle parities. Two sets that are similar enough share a key.
3. Sets with a common key meet in a tile, sorted by size. Pairs whose sizes
   differ too much, or whose bitmaps differ in more bits than a similar pair
   can, are ruled out; the others form candidate groups.
4. The texts of candidate groups come together, and intersections of their
   sorted shingle arrays decide each link exactly.

Exact copies are one set throughout. Keys and candidate groups with too many
sets for one task are compared block against block (see :func:`_linked`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.text_columns import bound_batches, find_words, mix, shingle_sets, text_slices
from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

WIDTH = 5
PERCENT = 75
#: Bits of the smallest bitmap; a larger set has at least one bit a shingle.
BITS = 1024
#: A shingle is frequent if at least this share of documents holds it, and at least LEAST_FREQUENT do.
FREQUENT_SHARE = 1 / 1000
LEAST_FREQUENT = 100
#: Chance that keys miss a similar pair; about that of two different shingles having one hash.
MISS = 1e-9
#: Sets that one key compares in a single task. The sets under a more common key are dealt over tasks.
TILE_ROWS = 2048
#: Bits of the bitmaps that one task compares under a common key.
TILE_BITS = 1 << 24
#: Shingles whose sets one task compares exactly.
TILE_SHINGLES = 4_000_000
LEADERS = 64
#: Size of the filter that drops most texts without candidates before they are shuffled.
FILTER_BITS = 1 << 24
#: Shingles that a task counts at a time.
CHUNK_HASHES = 1_500_000


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts):
        yield from shingle_sets(find_words(data, offsets, lower=True), WIDTH)


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a whole set, as a signed 64-bit number."""
    return int(mix((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).reshape(1)).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> bytes:
    """Bit ``i`` tells whether an odd number of shingles falls on it.

    Each shingle that only one of two sets holds flips one bit at most, so the
    bits in which two bitmaps differ never outnumber those shingles.
    """
    bits = BITS
    while bits < len(shingles):
        bits *= 2
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


class _Bitmaps:
    """Bitmaps of many sets, by length.

    The two halves of a bitmap, combined by exclusive or, are the set's bitmap
    of half the length. Sets of similar size are at most one doubling apart.
    """

    def __init__(self, bitmaps: list[bytes]):
        self.length = np.array([len(b) for b in bitmaps], np.int64)
        self.row = np.zeros((2, len(bitmaps)), np.int64)
        self.table = {}
        for length in np.unique(self.length).tolist():
            own, longer = (np.flatnonzero(self.length == n) for n in (length, 2 * length))
            table = [np.frombuffer(b"".join(bitmaps[i] for i in rows.tolist()), np.uint64) for rows in (own, longer)]
            halves = table[1].reshape(-1, 2, length // 8)
            self.table[length] = np.concatenate([table[0].reshape(-1, length // 8), halves[:, 0] ^ halves[:, 1]])
            self.row[0, own] = np.arange(len(own))
            self.row[1, longer] = len(own) + np.arange(len(longer))

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bits in which sets ``a`` and ``b`` differ, pair by pair."""
        shorter = np.minimum(self.length[a], self.length[b])
        bits = np.zeros(len(a), np.int64)
        for length in np.unique(shorter).tolist():
            at = np.flatnonzero(shorter == length)
            x, y = (self.table[length][self.row[(self.length[i[at]] > length).astype(np.int64), i[at]]] for i in (a, b))
            bits[at] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        return bits


def _differences_allowed(total: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``total`` shingles together may differ in ``bits`` and still be similar."""
    return (100 + percent) * bits <= (100 - percent) * total


def key_count(n: int, n_rare: int, percent: int) -> int:
    """How many leading shingles of a set are its keys.

    Any similar set shares one of the first ``n - ceil(n * percent / 100) + 1``.
    If most shingles are rare, each of them is shared with a fixed chance at
    least, and far fewer leave a miss as unlikely as :data:`MISS`.
    """
    prefix = n - -(-n * percent // 100) + 1
    unshared = (100 - percent) * n / (percent * n_rare) if n_rare else 1.0
    return prefix if unshared >= 1 else min(prefix, math.ceil(math.log(MISS) / math.log(unshared)))


def frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Sorted hashes of the shingles that many documents hold.

    Tasks report a shingle only if it is common in some stretch of documents,
    which every frequent one is. At most ``mean set size / FREQUENT_SHARE``
    shingles can be frequent, whatever the number of documents, so the list
    fits on the driver. It orders keys and has no influence on which pairs link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, docs_held = [], 0, 0

        def report() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            common = n >= max(2, docs_held * FREQUENT_SHARE / 2)
            return pa.record_batch({"shingle": shingles[common].view(np.int64), "n": n[common]})

        for batch in batches:
            for shingles in _sets(batch.column(0)):
                held.append(shingles)
                size += len(shingles)
                docs_held += 1
                if size >= CHUNK_HASHES:
                    yield report()
                    held, size, docs_held = [], 0, 0
        if held:
            yield report()

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(LEAST_FREQUENT, docs.count() * FREQUENT_SHARE)
    found = counts.where(F.col("n") >= least).select("shingle").toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64))


def _profiles(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Per row of ``(doc_id, text)``: set size and id, and once a task for each set its keys and bitmap."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, ids, keys, bitmaps = [], [], [], []
            for shingles in _sets(batch.column(1)):
                n = len(shingles)
                own = _set_id(shingles) if n else None
                sizes.append(n)
                ids.append(own)
                if own is None or own in seen:
                    keys.append(None)
                    bitmaps.append(None)
                    continue
                seen.add(own)
                common = np.isin(shingles, known.value, assume_unique=True) if len(known.value) else np.zeros(n, bool)
                ordered = np.concatenate([shingles[~common], shingles[common]])
                keys.append(ordered[: key_count(n, n - int(common.sum()), percent)].view(np.int64))
                bitmaps.append(_bitmap(shingles))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()),
                "keys": pa.array(keys, pa.list_(pa.int64())), "bitmap": pa.array(bitmaps, pa.binary()),
            })

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, set_id long, keys array<long>, bitmap binary")


class _Groups:
    """Union-find over numbered items, with all labels at hand as an array."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(label, nearer := label[label]):
                label[:] = nearer


def _tile_edges(key: np.ndarray, ids: np.ndarray, sizes: np.ndarray, bitmaps: _Bitmaps, percent: int) -> pa.RecordBatch:
    """Candidate groups among sets sorted by key and size, as edges to one member.

    Step ``d`` compares every set with the one ``d`` places further under the
    same key. A set drops out once the next size is out of reach.
    """
    names, item = np.unique(ids, return_inverse=True)
    groups = _Groups(len(names))
    left, d = np.arange(len(key)), 1
    while True:
        left = left[left + d < len(key)]
        right = left + d
        near = (key[left] == key[right]) & (100 * sizes[left] >= percent * sizes[right])
        left, right = left[near], right[near]
        if not len(left):
            break
        open_ = groups.label[item[left]] != groups.label[item[right]]
        a, b = left[open_], right[open_]
        if len(a):
            close = _differences_allowed(sizes[a] + sizes[b], bitmaps.differing(a, b), percent)
            groups.join(item[a[close]], item[b[close]])
        d += 1
    moved = groups.label != np.arange(len(names))
    return pa.record_batch({"a": names[moved], "b": names[groups.label[moved]]})


def _candidates(profiles: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the sets that may be similar to another one."""
    sets = profiles.where("keys is not null").dropDuplicates(["set_id"])
    keys = sets.select("set_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    common = shared.where(F.col("members") > TILE_ROWS).select("key").checkpoint()
    tiled = keys.join(shared.where(F.col("members") <= TILE_ROWS), "key").select("key", "set_id", "n_shingles")
    tiled = tiled.join(sets.select("set_id", "bitmap"), "set_id").repartition("key").sortWithinPartitions("key", "n_shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: pa.Table) -> pa.RecordBatch:
            key, ids, sizes = (table.column(c).to_numpy() for c in ("key", "set_id", "n_shingles"))
            return _tile_edges(key, ids, sizes, _Bitmaps(table.column("bitmap").to_pylist()), percent)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 50_000:
                continue
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if whole:
                yield edges(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield edges(pa.Table.from_batches(held))

    near = tiled.select("key", "set_id", "n_shingles", "bitmap").mapInArrow(compare, "a long, b long")
    if not common.isEmpty():
        crowded = keys.join(common, "key").select("set_id", F.col("key").alias("place"), F.greatest("n_shingles", F.lit(BITS)).alias("weight"))
        found = _linked(crowded, TILE_BITS, lambda rows: _compare_bitmaps(sets, rows, percent))
        near = near.union(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(near)


def _edges(table: pa.Table, sizes: np.ndarray, bitmaps: _Bitmaps, percent: int, similar: Callable[[int, int], bool] | None = None) -> pa.Table:
    """Links among the sets of each ``place``, as edges to one member.

    Pairs that sizes and bitmaps allow are linked if ``similar`` says so, or all
    of them without it. Rows with equal ``known`` are linked already and are not
    compared again, nor are rows of one ``side`` other than 0.
    """
    ids, known, place, side = (table.column(c).to_numpy() for c in ("set_id", "known", "place", "side"))
    groups = _Groups(len(ids))
    order = np.argsort(known, kind="stable")
    same = known[order][1:] == known[order][:-1]
    groups.join(order[1:][same], order[:-1][same])
    order = np.lexsort([sizes, place])
    stops = np.searchsorted(place[order], place[order], side="right")
    for at, i in enumerate(order.tolist()):
        others = order[at + 1 : stops[at]]
        others = others[: np.searchsorted(percent * sizes[others], 100 * sizes[i], side="right")]
        others = others[groups.label[others] != groups.label[i]]
        if side[i]:
            others = others[side[others] != side[i]]
        if not len(others):
            continue
        bits = bitmaps.differing(np.full(len(others), i), others)
        others = others[_differences_allowed(sizes[others] + sizes[i], bits, percent)]
        if similar is None:
            groups.join(np.full(len(others), i), others)
            continue
        for j in others.tolist():
            if groups.label[i] != groups.label[j] and similar(i, j):
                groups.join(np.array([i]), np.array([j]))
    moved = groups.label != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[groups.label[moved]]})


def _exact_edges(table: pa.Table, percent: int) -> pa.Table:
    """:func:`_edges` among texts, decided by their shingles.

    Where several rows share a doc_id, texts of other sets came along; they go.
    """
    sets = [s for chunk in table.column("text").chunks for s in _sets(chunk)]
    own = [i for i, (s, wanted) in enumerate(zip(sets, table.column("set_id").to_pylist())) if len(s) and _set_id(s) == wanted]
    table, sets = table.drop(["text"]).take(own), [sets[i] for i in own]

    def similar(i: int, j: int) -> bool:
        small, large = sets[i], sets[j]
        common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
        return 100 * common >= percent * (len(small) + len(large) - common)

    return _edges(table, np.array([len(s) for s in sets]), _Bitmaps([_bitmap(s) for s in sets]), percent, similar)


def _likely_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id ``rows`` lacks.

    The filter has a bit for each hash of a doc_id in ``rows`` and never more
    than FILTER_BITS / 64 rows, so it may be broadcast. When many documents
    are candidates it lets more texts through, and the join that follows drops them.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marks = rows.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_slot")).agg(F.bit_or(bit).alias("_marks"))
    docs = docs.withColumn("_place", place).withColumn("_slot", F.expr("_place div 64"))
    found = docs.join(F.broadcast(marks), "_slot").where(F.col("_marks").bitwiseAND(bit) != 0)
    return found.drop("_slot", "_place", "_marks")


def _compare_texts(docs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Exact edges among ``rows`` of :func:`_linked` that have a doc_id, with their texts from ``docs``."""
    texts = _likely_rows(docs, rows).join(rows, "doc_id").select("tile", "place", "side", "set_id", "known", "text")
    return texts.groupBy("tile").applyInArrow(lambda table: _exact_edges(table, percent), "a long, b long")


def _compare_bitmaps(sets: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Edges among ``rows`` of :func:`_linked` whose sizes and bitmaps, from ``sets``, allow a link."""

    def compare(table: pa.Table) -> pa.Table:
        return _edges(table, table.column("n_shingles").to_numpy(), _Bitmaps(table.column("bitmap").to_pylist()), percent)

    rows = rows.join(sets.select("set_id", "n_shingles", "bitmap"), "set_id")
    return rows.select("tile", "place", "side", "set_id", "known", "n_shingles", "bitmap").groupBy("tile").applyInArrow(compare, "a long, b long")


def _linked(sets: DataFrame, limit: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of the sets that ``compare`` links, given ``sets`` (set_id, place, weight and more).

    ``compare`` returns edges among the rows of each tile that have one place.
    A place that weighs more than ``limit`` is cut into chunks. Its leaders
    visit every chunk, which joins most sets that belong together. The sets
    outside the largest part are then cut into blocks, and each block meets
    each chunk in a tile of its own. So every pair with such a set is compared,
    and no tile grows with the place.
    """
    columns = [c for c in sets.columns if c != "weight"] + ["known"]
    chunks = sets.groupBy("place").agg(F.ceil(F.sum("weight") / limit).alias("chunks"))
    sets = sets.join(chunks, "place").withColumn("known", F.col("set_id"))
    sets = sets.withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks"))).checkpoint()
    tiles = (sets.agg(F.sum("weight")).first()[0] or 0) // limit + 1
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def tiled(rows: DataFrame, side: int) -> DataFrame:
        own = F.xxhash64("place", "chunk", *(["block"] if side else []))
        tile = F.when(F.col("chunks") > 1, own).otherwise(F.pmod(F.xxhash64("place"), F.lit(tiles)))
        return rows.select(*columns, tile.alias("tile"), F.lit(side).alias("side"))

    large = sets.where("chunks > 1")
    rows = tiled(sets, 0)
    split = not large.isEmpty()
    if split:
        rank = F.expr("row_number() over (partition by place order by xxhash64(set_id, 1), set_id)")
        leaders = large.withColumn("rank", rank).where(F.col("rank") <= LEADERS)
        rows = rows.union(tiled(leaders.withColumn("chunk", every("chunks")), 0)).distinct()
    found = connected_components(compare(rows))
    if not split:
        return found
    large = large.join(found.withColumnRenamed("component", "linked"), F.col("set_id") == F.col("node"), "left")
    large = large.withColumn("known", F.coalesce("linked", "set_id")).drop("linked", "node").checkpoint()
    parts = large.groupBy("place", "known").count()
    main = parts.groupBy("place").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    rest = large.join(main, "place").where("known <> main")
    blocks = rest.groupBy("place").agg(F.ceil(F.sum("weight") / limit).alias("blocks")).checkpoint()
    visitors = rest.join(blocks, "place").withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("blocks")))
    hosts = large.join(blocks, "place").withColumn("block", every("blocks"))
    more = compare(tiled(visitors.withColumn("chunk", every("chunks")), 1).union(tiled(hosts, 2)))
    return connected_components(more.union(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when their 5-word shingle sets (A-Z lower-cased) have a
    Jaccard similarity of ``percent`` (50 to 100) per cent or more; a component
    is named by its smallest ``doc_id``. Documents without words link with nothing.
    Rows that repeat a ``doc_id`` each get their own size and the same
    component; a row without ``doc_id`` has no component.
    """
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = _profiles(docs, frequent_shingles(docs, "text"), percent).checkpoint()
    named = profiles.where("set_id is not null and doc_id is not null").groupBy("set_id", "n_shingles")
    named = named.agg(F.min("doc_id").alias("doc_id"))
    candidates = _candidates(profiles, percent)
    sets = named.join(candidates, F.col("set_id") == F.col("node")).drop("node")
    sets = sets.select("set_id", "doc_id", F.col("component").alias("place"), F.col("n_shingles").alias("weight"))
    linked = _linked(sets, TILE_SHINGLES, lambda rows: _compare_texts(docs, rows, percent))
    # Documents meet through their sets, and sets through a doc_id that several rows share.
    sets = named.join(linked, F.col("set_id") == F.col("node"), "left")
    sets = sets.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    first = sets.groupBy("component").agg(F.min("doc_id").alias("first"))
    sets = sets.join(first, "component").select("set_id", "first")
    rows = profiles.select("doc_id", "n_shingles", "set_id").join(sets, "set_id", "left")
    return _by_document(rows)


def _by_document(rows: DataFrame) -> DataFrame:
    """Final components; ``first`` is the smallest doc_id that a row's text reaches."""
    rows = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("first"))
    repeated = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b"))
    bridges = repeated.where("a <> b").select("a", "b").checkpoint()
    if bridges.isEmpty():
        return rows.withColumnRenamed("first", "component_id")
    merged = connected_components(bridges)
    rows = rows.join(merged, F.col("first") == F.col("node"), "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates.

    Of each group the document with the smallest ``doc_id`` stays. Rows that
    repeat a ``doc_id`` count as one document, of which one row stays. Rows
    without ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(docs)
    stays = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_stays")).distinct()
    named = docs.where("doc_id is not null").join(stays, F.col("doc_id") == F.col("_stays"), "left_semi")
    return named.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
