from __future__ import annotations

import random
import re

import pytest

from shopstream.llm import jaccard_join
from shopstream.llm.jaccard_join import keep_one_per_group, near_duplicate_groups
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_groups(texts: list[str | None]) -> list[tuple[int, int, int]]:
    """Every pair compared, components by repeated relabelling."""
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def sample_texts() -> list[str | None]:
    """Copies with few and many edits, texts around a long shared passage, and odd texts."""
    passage = prose(50, 200)
    texts = odd_texts()
    for base in range(6):
        text = prose(100 + base, 60 + 90 * base)
        texts += [edited(text, seed, edits) for seed in range(6) for edits in (0, 1 + base, 3 + 2 * base)]
    texts += [passage + " " + prose(900 + i, 20 + 6 * i) for i in range(25)]
    return texts


def result(frame) -> list[tuple]:
    return [tuple(r) for r in frame.orderBy("doc_id").collect()]


def test_groups_match_all_pairs(spark):
    texts = sample_texts()
    assert result(near_duplicate_groups(documents(spark, texts))) == slow_groups(texts)


@pytest.mark.parametrize("setting", [{"TILE_ROWS": 3}, {"TILE_ROWS": 3, "TILE_BITS": 5000, "LEADERS": 1}, {"TILE_SHINGLES": 2000, "LEADERS": 2}, {"LEAST_FREQUENT": 3, "TILE_ROWS": 5, "TILE_SHINGLES": 3000}])
def test_split_groups_give_the_same_result(spark, monkeypatch, setting):
    for name, value in setting.items():
        monkeypatch.setattr(jaccard_join, name, value)
    texts = sample_texts()
    assert result(near_duplicate_groups(documents(spark, texts))) == slow_groups(texts)


def test_texts_around_a_common_passage_are_no_candidates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 3)
    monkeypatch.setattr(jaccard_join, "TILE_BITS", 8 * jaccard_join.BITS)
    passage = prose(50, 80)
    docs = documents(spark, [passage + " " + prose(900 + i, 20 + i % 9) for i in range(60)])
    profiles = jaccard_join._profiles(docs.select("doc_id", "text"), jaccard_join.frequent_shingles(docs, "text"), 75).checkpoint()
    keys = profiles.selectExpr("explode(keys) as key").groupBy("key").count()
    assert keys.where("count > 3").count() > 0
    assert jaccard_join._candidates(profiles, 75).count() == 0


def test_large_places_meet_in_bounded_tiles(spark):
    seen = []

    def compare(rows):
        seen.append(rows.select("set_id", "tile", "side").collect())
        return spark.createDataFrame([], "a long, b long")

    sets = spark.range(400).selectExpr("id as set_id", "7L as place", "1L as weight")
    assert jaccard_join._linked(sets, 40, compare).count() == 0
    tiles = {}
    for row in seen[1]:
        tiles.setdefault(row.tile, ([], []))[row.side - 1].append(row.set_id)
    assert max(len(a) + len(b) for a, b in tiles.values()) < 160
    met = {(a, b) for visitors, hosts in tiles.values() for a in visitors for b in hosts}
    assert all((a, b) in met or (b, a) in met for a in range(400) for b in range(a))


def test_repeated_and_missing_ids(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, a), (7, a), (7, b), (9, b), (None, a), (11, c), (11, c), (12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    expected = [(5, 5), (7, 5), (7, 5), (9, 5), (None, None), (11, 11), (11, 11), (12, 12)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    kept = keep_one_per_group(docs)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [11, 12, 5, None]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
