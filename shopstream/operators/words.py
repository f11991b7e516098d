"""Word counts over document text.

Two tokenizers: ``space`` splits lines (at \\n, \\r\\n or \\r) at single spaces
only, ``whitespace`` splits at runs of space, tab, \\n, \\r and form feed.
Empty tokens are dropped, case and punctuation are kept. Tokens are exploded
per document and counted with a partially aggregated group-by, so frequent
words are pre-counted in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.ranking import with_global_rank

# Token separators of each mode, as Java regular expressions.
SEPARATORS = {
    "space": r"[ \r\n]+",
    "whitespace": r"[ \t\n\r\f]+",
}


def tokenize(texts: DataFrame, mode: str = "whitespace", column: str = "text") -> DataFrame:
    """One row per token (column ``word``) of every text; null text gives none."""
    if mode not in SEPARATORS:
        raise ValueError(f"unknown mode {mode!r}; use one of {sorted(SEPARATORS)}")
    words = texts.select(F.explode(F.split(F.col(column), SEPARATORS[mode])).alias("word"))
    return words.where(F.col("word") != "")


def word_count(texts: DataFrame, mode: str = "whitespace", column: str = "text") -> DataFrame:
    """(word, count) over all texts."""
    return tokenize(texts, mode, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def words_by_count(counts: DataFrame) -> DataFrame:
    """All counts with their 1-based rank by count ascending, then word."""
    return with_global_rank(counts, [F.col("count").asc(), F.col("word").asc()])
