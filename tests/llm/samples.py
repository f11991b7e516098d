"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tas vo shi pul der an go wek zu fir".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose of ``words`` words in short lines."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if rng.random() < 0.05 else " ") for w in made).strip()


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repetitive, non-ASCII and long texts."""
    base = prose(1, 300)
    return [
        None, "", " \n\t ", "one", "one two three four", "ÄRGER über ÄRGER\n\nüber ÄRGER", "same line here\n" * 60,
        "# a $ b & c < d > e | f % g * h\n" * 2, base, base, base.upper(), base.replace(" ", "\t \n"), prose(2, 12000),
        "x" * 5000, prose(3, 19), prose(4, 20), "\x00 null byte " + prose(5, 40),
    ]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """``texts`` as documents numbered from 0."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)
