from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from shopstream.llm.conversation_repair import EMPTY_SHA256, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
ENDING = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")


def ordered(turns):
    fill = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns]
    return sorted(fill, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))


def brute_force(turns):
    """All edits of a short conversation, tried one by one."""
    rows, faults, seen = ordered(turns), [], set()
    for _, role, text in rows:
        last = ENDING.search(text)
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    inserts = [[], ["user"], ["assistant"]]
    options = []
    for (_, role, text), fault in zip(rows, faults):
        extra = 3 * (fault == "truncated")
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        options += [[(3 * len(i), "I" * len(i), [(r, "") for r in i]) for i in inserts], own]
    options.append([(3 * len(i), "I" * len(i), [(r, "") for r in i]) for i in [*inserts, ["user", "assistant"]]])
    best = None
    for chosen in itertools.product(*options):
        out = [turn for _, _, turns in chosen for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
            found = sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen), out
            best = min(best or found, found)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest()
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, best[0], best[1], digest


def test_equals_trying_all_edits(spark):
    rng = random.Random(7)
    # Made-up turns, odd ones included.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No?", "half a", "", " \n", None, "Ää! ", "x "]
    conversations = {None: [(None, "user", "Hi.")]}
    for conv in range(250):
        turns = [(rng.choice([0, 1, 2, 5, None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))]
        conversations[conv] = turns
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).withColumn("audit", F.lit("x")).withColumn("code", F.lit(1))
    listed = spark.createDataFrame([(c,) for c in [*conversations, 5, 5, 1000]], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repair_report(turns, listed).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", EMPTY_SHA256)
    assert found == {conv: brute_force(turns) for conv, turns in conversations.items()}


def test_repaired_turns_of_a_long_conversation(spark):
    # A made-up conversation that misses every third turn, beside a short one.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30000) if i % 3]
    turns = spark.createDataFrame([*rows, (2, 0, "user", "Hello?")], TURNS)
    report = repair_report(turns, turns)
    repaired = repaired_turns(turns, report.select("conv_id", "audit")).orderBy("conv_id", "place").collect()
    assert [(r.role, r.text) for r in repaired if r.conv_id == 2] == [("user", "Hello?"), ("assistant", "")]
    roles = "".join(r.role[0] for r in repaired if r.conv_id == 1)
    assert re.fullmatch("(ua)+", roles)
    kept = {r.text for r in repaired if r.text}
    assert len(kept) + report.where("conv_id = 1").first().audit.count("D") == len(rows) + 1


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none, none).count() == 0
