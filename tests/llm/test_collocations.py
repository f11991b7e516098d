from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shopstream.llm import collocations as C
from tests.llm.samples import documents, odd_texts
from pyspark.sql import functions as F


def brute_force(rows, least, top=2000):
    """All n-grams as text, counted one by one."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for width in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, times in f.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        covered = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * a >= 80 * times[q := p[i : i + size]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min(
                    (2000000 * a // (times[p[:k]] + times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def mixed_rows():
    rng = random.Random(5)
    words = ["New", "york", "City", "of", "the", "ärger", "ÄRGER", "x\x00y", "l'été", "-", "日本", "a"]
    texts = list(odd_texts())
    for _ in range(500):
        made = rng.choices(words, weights=range(1, 13), k=rng.randint(0, 40))
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\t", " \t", ", ", ".", "\n", " ! "]) for w in made))
    texts += ["good  morning dear\tfriend. "] * 40 + ["good morning"] * 3
    return [(t, rng.choice(["en", "de", None, "und"])) for t in texts]


def found_in(spark, rows, least, top=2000):
    docs = documents(spark, [t for t, _ in rows]).drop("lang")
    langs = spark.createDataFrame([(i, lang) for i, (_, lang) in enumerate(rows)], "doc_id long, lang string")
    docs = docs.join(langs, "doc_id").withColumn("times", F.lit(1)).withColumn("width", F.lit("x"))
    return sorted(tuple(r) for r in C.collocations(C.phrase_counts(docs, least=least), top).collect())


def test_equals_counting_every_phrase(spark):
    rows = mixed_rows()
    assert found_in(spark, rows, 5) == brute_force(rows, 5)
    assert found_in(spark, rows, 30, 7) == brute_force(rows, 30, 7)


def test_collisions_are_told_apart(spark):
    """With fingerprints of three bits nearly all phrases collide."""
    rows = mixed_rows()[-200:]
    words = C.find_words(np.frombuffer(b"one two one three", np.uint8), np.array([0, 17]))
    assert C.equal_text(words.data, words.begins, words.ends, np.array([0, 0, 0, 0])).tolist() == [True, False, True, False]
    stretch = next(C.stretches(C.pa.array([t for t, _ in rows]), np.zeros(len(rows), np.int64)))
    at, marks = C.ngrams(stretch, np.zeros(1, np.uint64), [], 2)
    few = marks & np.uint64(7)
    begins, ends = stretch.words.begins[at], stretch.words.ends[at + 1]
    _, pointers, group = np.unique(few, return_index=True, return_inverse=True)
    same = C.equal_text(stretch.words.data, begins, ends, pointers[group])
    text = stretch.words.data.tobytes()
    spans = [text[b:e] for b, e in zip(begins, ends)]
    assert same.tolist() == [span == spans[p] for span, p in zip(spans, pointers[group])]


def test_large_sums_stay_exact(spark):
    """Made-up counts whose products pass 64 bits."""
    a = 3 * 10**17 + 1
    counts = spark.createDataFrame(
        [("en", 0, "", 4 * 10**18), ("en", 1, "p", a + 5), ("en", 1, "q", 10**18), ("en", 2, "p q", a)],
        "lang string, width int, phrase string, times long")
    row = C.collocations(counts).first()
    assert tuple(row) == ("en", 1, "p q", a, a + 5, 10**18, 4 * 10**18, 2000000 * a // (a + 5 + 10**18))


def test_no_texts(spark):
    assert found_in(spark, [], 30) == []
