"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with an assistant turn. What matters of a turn is
one letter: its role and whether it is faulty. The letters of a conversation
form its signature, and conversations with equal endings share the nodes of one
automaton, built from the end. At each node the least cost of the remaining
turns and the edits that reach it are worked out once for every state of the
grammar, however many conversations pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.text_columns import bound_batches
from shopstream.session import shared_dir

BLANKS = " \t\n\x0b\f\r"
#: Costs of the edits; an undeleted truncated turn adds :data:`TRUNCATED`.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Equal signatures are spread over this many keys, so that a very common one is no hot key.
SPREAD = 64

# A turn's code is 4 * role + fault, with the roles system, user, assistant, other
# and the faults none, blank, duplicate, truncated.
LETTERS = np.frombuffer(b"sddSuddUaddAxddX", np.uint8)
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True
EMPTY_SHA256 = hashlib.sha256().hexdigest()

SUMMARY = "conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long"

# States of the grammar: nothing so far; after the system turn; after a whole
# exchange, where the conversation may end; after a user turn.
START, SYSTEM, EXCHANGED, ASKED = range(4)

Edits = tuple[float, str, "Edits | None"]


def _filled(turns: DataFrame) -> DataFrame:
    """The four columns of a turn, with a null role or text as one space, and a digest of the text."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role, text).withColumn("digest", F.sha2("text", 256))


def _in_order(*before: Column | str) -> list[Column | str]:
    """Turn order: by turn, nulls first; equal turns by role, then by digest of the text."""
    return [*before, F.asc_nulls_first("turn"), "role", "digest"]


def turn_codes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, code) of all turns, in order, each conversation in one partition.

    A turn is blank, else a duplicate of an earlier turn with the same role and
    text, else truncated if it does not end in ``.``, ``!`` or ``?``.
    """
    ending = F.rtrim("text", F.lit(BLANKS))
    facts = _filled(turns).select("conv_id", "turn", "role", "digest", F.right(ending, F.lit(1)).alias("last"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("last") == "", 1)
        .when(F.row_number().over(copies) > 1, 2)
        .when(~F.col("last").isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    role = F.substring("role", 1, 1)
    role = F.when(role == "s", 0).when(role == "u", 4).when(role == "a", 8).otherwise(12)
    coded = facts.select("conv_id", "turn", "role", "digest", (role + fault).alias("code"))
    return coded.repartition("conv_id").sortWithinPartitions(*_in_order("conv_id")).select("conv_id", "turn", "code")


def _starts(conversations: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Places where another conversation starts than the one before, the first row left out."""
    known = conversations.is_valid().to_numpy(zero_copy_only=False)
    ids = conversations.fill_null(0).to_numpy()
    return np.flatnonzero((ids[1:] != ids[:-1]) | (known[1:] != known[:-1])) + 1


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut where a conversation starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        starts = _starts(ids)
        cut = starts[-1] if len(starts) else 0
        if held and (cut or ids[0] != held[-1].column("conv_id")[-1]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_conversations(batches):
        first = np.append(0, _starts(table.column("conv_id")))
        code = table.column("code").to_numpy()
        start = np.zeros(len(code), bool)
        start[first] = True
        known = table.column("turn").is_valid().to_numpy()
        turn = table.column("turn").fill_null(0).to_numpy()
        fresh = known.copy()
        fresh[1:] &= start[1:] | ~known[:-1] | (turn[1:] != turn[:-1])
        bound = np.iinfo(np.int64)
        low = np.minimum.reduceat(np.where(known, turn, bound.max), first)
        high = np.maximum.reduceat(np.where(known, turn, bound.min), first)
        distinct = np.add.reduceat(fresh.astype(np.int64), first)
        broken = np.zeros(len(code), np.int64)
        broken[1:] = ~start[1:] & ~LEGAL[code[:-1] >> 2, code[1:] >> 2]
        ends = np.append(first, len(code)).astype(np.int32)
        letters = pa.py_buffer(LETTERS[code].tobytes())
        faults = [np.add.reduceat((code & 3 == fault).astype(np.int64), first) for fault in (1, 2, 3)]
        yield pa.record_batch({
            "conv_id": table.column("conv_id").take(pa.array(first)).combine_chunks(),
            "signature": pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), letters]),
            "gaps": np.where(distinct > 0, high - low + 1 - distinct, 0),
            "blank": faults[0], "duplicate": faults[1], "truncated": faults[2],
            "illegal": np.add.reduceat(broken, first),
        })


def conversation_summaries(turns: DataFrame) -> DataFrame:
    """One row for each conversation: signature, missing turn numbers, faults and illegal role changes."""
    return turn_codes(turns).mapInArrow(_summaries, SUMMARY)


def _with_inserts(edits: list[Edits]) -> list[Edits]:
    """Let a missing turn be inserted before going on, where that is cheaper or as cheap and first by letter."""
    asked = min(edits[ASKED], (INSERT + edits[EXCHANGED][0], "I", edits[EXCHANGED]), key=lambda e: e[:2])
    rest = (INSERT + asked[0], "I", asked)
    return [asked if state == ASKED else min(edits[state], rest, key=lambda e: e[:2]) for state in range(4)]


_IMPOSSIBLE: Edits = (float("inf"), "~", None)
_DONE: Edits = (0, "", None)
END = _with_inserts([_DONE, _IMPOSSIBLE, _DONE, _IMPOSSIBLE])


def node_before(letter: str, after: list[Edits]) -> list[Edits]:
    """Cheapest edits from each grammar state at a turn, given those at the node behind it.

    Two different edits never start with the same letter in one state, so the
    first letter settles all ties.
    """
    role, extra = letter.lower(), TRUNCATED * letter.isupper()
    found = []
    for state in range(4):
        options = [(DELETE + after[state][0], "D", after[state])]
        if letter != "d":
            wanted, then = ("a", after[EXCHANGED]) if state == ASKED else ("u", after[ASKED])
            edit, cost = ("K", 0) if role == wanted else ("R", REROLE)
            options.append((cost + extra + then[0], edit, then))
            if state == START and role == "s":
                options.append((extra + after[SYSTEM][0], "K", after[SYSTEM]))
        found.append(min(options, key=lambda e: e[:2]))
    return _with_inserts(found)


def _letters(edits: Edits) -> str:
    letters = []
    while edits[2] is not None:
        letters.append(edits[1])
        edits = edits[2]
    return "".join(letters)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of signatures that arrive sorted from their ends.

    ``nodes[k]`` is the node ``k`` letters before the end. The next signature
    keeps the nodes of the ending that it shares with the one before.
    """
    nodes, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column("backwards").to_pylist():
            if backwards != last:
                del nodes[len(commonprefix([backwards, last])) + 1 :]
                for letter in backwards[len(nodes) - 1 :]:
                    nodes.append(node_before(letter, nodes[-1]))
                last = backwards
            costs.append(nodes[-1][START][0])
            audits.append(_letters(nodes[-1][START]))
        yield pa.record_batch({
            "signature": batch.column("signature"), "part": batch.column("part"),
            "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string()),
        })


def with_cheapest_edits(summaries: DataFrame) -> DataFrame:
    """``summaries`` with the columns ``cost`` and ``audit`` in place of the signature.

    ``audit`` names the edits in order: Keep, Rerole, Delete, Insert. Sorting
    the distinct signatures from their ends brings equal endings together.
    """
    keyed = summaries.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).cast("int"))
    distinct = keyed.select("signature", "part").distinct().withColumn("backwards", F.reverse("signature"))
    ordered = distinct.repartitionByRange("backwards").sortWithinPartitions("backwards")
    solved = ordered.mapInArrow(_solve, "signature string, part int, cost long, audit string")
    return keyed.join(solved, ["signature", "part"]).drop("signature", "part")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from conversations that each arrive as their audit and then their turns."""
    conv, audit, at, place, asked = None, "", 0, 0, False
    out: list[tuple] = []

    def add(role: str | None, row: int | None) -> None:
        nonlocal at, place, asked
        role = role or ("assistant" if asked else "user")
        out.append((conv, place, audit[at], role, row))
        asked = role[0] == "u"
        at, place = at + 1, place + 1

    def table(texts: pa.Array) -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        *made, rows = (pa.array(column, kind) for column, kind in zip(columns, kinds))
        out.clear()
        return pa.record_batch([*made, texts.take(rows).fill_null("")], ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        convs, audits, roles = (batch.column(name).to_pylist() for name in ("conv_id", "audit", "role"))
        for row, header in enumerate(audits):
            while at < len(audit) and audit[at] == "I":
                add(None, None)
            if header is not None:
                conv, audit, at, place, asked = convs[row], header, 0, 0, False
            elif audit[at] == "D":
                at += 1
            else:
                add(roles[row] if audit[at] == "K" else None, row)
        yield table(batch.column("text"))
    while at < len(audit):
        add(None, None)
    yield table(pa.array([], pa.string()))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of all conversations after the edits of ``audits`` (conv_id, audit).

    A conversation's turns follow each other in one partition, in order. Each
    conversation's audit travels as a row ahead of its turns, so texts are
    shuffled once and a long conversation is never held as a whole.
    """
    bound_batches(turns.sparkSession)
    rows = _filled(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions(*_in_order("conv_id", F.col("audit").isNull()))
    schema = "conv_id long, place long, edit string, role string, text string"
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_apply, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running = None, None
    for batch in batches:
        done = []
        texts = batch.column("text").cast(pa.binary())
        for row, (place, role) in enumerate(zip(batch.column("place").to_pylist(), batch.column("role").to_pylist())):
            if place == 0:
                if running:
                    done.append((conv, running.hexdigest()))
                conv, running = batch.column("conv_id")[row].as_py(), hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:".encode())
            running.update(texts[row].as_buffer())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*done)) or [(), ()], (pa.int64(), pa.string()))],
                              ["conv_id", "repaired_sha256"])
    if running:
        yield pa.record_batch({"conv_id": pa.array([conv], pa.int64()), "repaired_sha256": [running.hexdigest()]})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    null role or text counts as one space, and a null conv_id is a conversation
    like others. ``conversations`` (conv_id) lists those to report on, repeats
    counting once; one without turns has zeros and an empty audit.
    """
    shared_dir(turns.sparkSession)
    bound_batches(turns.sparkSession)
    # Read three times, and small: one row without texts for each conversation.
    summaries = conversation_summaries(turns).checkpoint()
    repaired = with_cheapest_edits(summaries).checkpoint()
    digests = repaired_turns(turns, repaired).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    report = conversations.select(F.col("conv_id").alias("id")).distinct()
    for part in (repaired, digests):
        report = report.join(part, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )
