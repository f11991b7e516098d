from __future__ import annotations

import base64
import random
import re

import numpy as np
import zstandard
from pyspark.sql import functions as F

from shopstream.llm.quality_rules import RATIO_BANDS, keep_good_documents, mostly_encoded, with_quality_rules
from shopstream.llm.text_columns import find_words
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_rules(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    spans = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, s in enumerate(spans) if spans.count(s) > 1 for k in range(8)} if len(words) < 2000 else set()
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
            n < 20 or 100 * len(repeated) > 30 * n)


def test_statistics_match_a_plain_count(spark):
    texts = odd_texts()
    rows = with_quality_rules(documents(spark, texts)).orderBy("doc_id").select("rules.*").collect()
    assert [tuple(r)[:6] for r in rows] == [slow_rules(t) for t in texts]
    assert not any(r.kept for r in rows if r.base_failed)


def test_compression_bands_reject_repetitive_and_encoded_text(spark):
    # The encoded text is random bytes made up for the test.
    noise = base64.b85encode(random.Random(7).randbytes(6000)).decode()
    encoded = " ".join(noise[i : i + 60] for i in range(0, len(noise), 60))
    cycle = " ".join(f"item {i % 7} of {i % 3} and {i}" for i in range(900))
    texts = [prose(1, 400), prose(2, 5000), encoded, cycle, prose(3, 900) + " " + " ".join([encoded] * 3)]
    rows = with_quality_rules(documents(spark, texts)).orderBy("doc_id").select("rules.*").collect()
    assert [r.kept for r in rows] == [True, True, False, False, False]
    assert not rows[2].base_failed


def test_base64_is_rejected_and_hex_is_told(spark):
    # The encoded texts are random bytes made up for the test.
    texts, hexadecimal = [], []
    for size in (700, 1000, 1500, 2000, 3000, 5000, 10_000, 20_000, 40_000):
        noise = random.Random(size).randbytes(size)
        for code, into in ((base64.b64encode(noise).decode()[:size], texts), (noise.hex()[:size], hexadecimal)):
            into += ["\n".join(code[i : i + width] for i in range(0, size, width)) for width in (32, 60, 76)]
    links = "\n".join(f"https://www.example.com/{w}/{i}.html {w}" for i, w in enumerate(prose(4, 60).split()))
    texts += [prose(1, 150), prose(2, 3000), prose(3, 200) + " " + texts[0][:300]]
    rows = with_quality_rules(documents(spark, texts + hexadecimal)).orderBy("doc_id").select("rules.*").collect()
    assert [r.kept for r in rows[: len(texts)]] == [False] * (len(texts) - 3) + [True] * 3
    assert [r.encoded for r in rows] == [True] * (len(texts) - 3) + [False] * 3 + [True] * len(hexadecimal)
    data = np.frombuffer(links.encode(), np.uint8)
    assert not mostly_encoded(find_words(data, np.array([0, len(data)]))).any()


def test_verdict_against_plain_compression(spark):
    """The verdict is that of the base rules and the bands alone, also for lists of paths and names."""
    names = [w for w in prose(8, 3000).split() if len(w) > 3]
    texts = odd_texts() + ["\n".join("/".join(names[i : i + 6]) for i in range(0, 900, 6)), " ".join("_".join(names[i : i + 5]) for i in range(0, 900, 5))]
    texts += [prose(i, 40 * i) for i in range(1, 12)]
    squeeze = zstandard.ZstdCompressor(level=3)

    def outside(piece: bytes) -> bool:
        low, high = [(low, high) for least, low, high in RATIO_BANDS if len(piece) >= least][-1]
        return not low <= len(squeeze.compress(piece)) / len(piece) <= high

    want = []
    for text in texts:
        raw = (text or "").encode()
        chunks = [raw[i : i + 4096] for i in range(0, len(raw), 4096)] if len(raw) > 4096 else []
        want.append(not slow_rules(text)[5] and not outside(raw) and 2 * sum(len(c) for c in chunks if outside(c)) < len(raw))
    rows = with_quality_rules(documents(spark, texts)).orderBy("doc_id").select("rules.kept").collect()
    assert [r.kept for r in rows] == want and want[-13:-11] == [True, True]


def test_kept_documents_keep_their_columns(spark):
    docs = documents(spark, [None, prose(1, 100), prose(1, 100)]).withColumn("rules", F.lit(1)).withColumn("kept", F.lit("x"))
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.rules, r.kept) for r in kept.orderBy("doc_id").collect()] == [(1, 1, "x"), (2, 1, "x")]


def test_empty_table(spark):
    assert with_quality_rules(documents(spark, [])).count() == 0
