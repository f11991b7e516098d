"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with the columns of ``docs``; the last returns their token pieces with
places in training sequences. :func:`run` writes every stage's result as
Parquet, so a later stage never repeats an earlier one and a lost executor
costs only its own tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import jaccard_join, packing, quality_classifier, quality_rules, source_mixing
from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside their compression band."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on these documents' labels, scores below 0.5."""
    model = quality_classifier.train_on_tables(spark, docs, tables_dir)
    return quality_classifier.with_quality_score(docs, model, into="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jaccard_join.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target shares."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and place every piece, with its token ids, in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer(), keep_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
