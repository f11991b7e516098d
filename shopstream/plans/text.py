"""Word-count jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import words as W
from shopstream.session import scratch_dir
from shopstream.sources.tables import read_table
from shopstream.sources.text import declare_tsv_table, write_tsv

WORD_COUNT_DDL = "word STRING, `count` INT"


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of text lines split at single spaces."""
    return W.word_count(read_table(spark, tables_dir, "documents"), "space")


def word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of text split at runs of white space."""
    return W.word_count(read_table(spark, tables_dir, "documents"), "whitespace")


def word_count_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str = "word_counts"
) -> DataFrame:
    """Store word counts as tab-separated files, declare a SQL table over them
    and list every count in ascending order with its rank.

    ``out_dir`` receives the part files; by default a new folder under the
    shared folder.
    """
    counts = W.word_count(read_table(spark, tables_dir, "documents"), "whitespace")
    target = out_dir or scratch_dir(spark, "word-counts")
    write_tsv(counts.selectExpr("word", "CAST(`count` AS INT) AS `count`"), target)
    declare_tsv_table(spark, table, WORD_COUNT_DDL, target)
    stored = spark.sql(f"SELECT word, `count` FROM {table} ORDER BY `count`, word")
    return W.words_by_count(stored).select("word", "count", "rank")
