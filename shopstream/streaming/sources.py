"""Streaming sources: parsed tables, dropped files and topics.

Files are picked up in landing (modification time) order and each file is
read once; the checkpoint records which files were consumed, so a restarted
query neither rereads nor skips any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream.schemas import TOPIC_RECORD
from shopstream.session import read_in_few_tasks
from shopstream.sources.drops import LINE_SEPARATOR, raw_lines
from shopstream.sources.topics import require_kafka

# Files stay eligible however long ago they landed.
MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_drop_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Dropped text files under ``path`` (a folder or glob) as a stream of raw lines.

    Rows carry their file and split (see ``sources.drops.raw_lines``); a
    micro-batch always holds whole files, and ``sources.drops.number_lines``
    numbers them inside the batch.
    """
    read_in_few_tasks(spark)
    reader = spark.readStream.format("text").option("lineSep", LINE_SEPARATOR).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_lines(reader.load(path))


def stream_topic(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    """A topic from its earliest record as a stream.

    ``fmt="kafka"`` subscribes to the topic named ``source`` (broker options
    pass through); ``fmt="parquet"`` reads the file-backed stand-in folder.
    """
    if fmt == "kafka":
        require_kafka(spark)
        return (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
    return stream_parquet(spark, source, TOPIC_RECORD, max_files_per_trigger)
