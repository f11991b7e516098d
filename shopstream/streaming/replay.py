"""Rebuild lost topics from the archive of consumed drop files.

Topics hold events for a while and may be lost with their host; the archive
holds every consumed file. A rebuild publishes the good lines of archived files
again, each file once, and the file-watching streams carry on with new files.
Products then stand where they would stand without the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.naming import MAP_FILE_PREFIX, ORDER_FILE_PREFIX, VIEW_FILE_PREFIX
from shopstream.operators.reports import product_scorecard
from shopstream.session import read_in_few_tasks
from shopstream.sources import category_map as M
from shopstream.sources import drops as D
from shopstream.sources import topics as TP
from shopstream.streaming import feeds as SF
from shopstream.streaming import sinks as S

RECORD = "drop_file string, line_no int, timestamp timestamp, key binary, value binary"
FILE_PREFIXES = {TP.VIEWS_TOPIC: VIEW_FILE_PREFIX, TP.ORDERS_TOPIC: ORDER_FILE_PREFIX, TP.MAP_TOPIC: MAP_FILE_PREFIX}


def archived_lines(spark: SparkSession, archive_dir: str, prefix: str) -> DataFrame:
    """Numbered lines of the archived files whose name starts with ``prefix``.

    They carry the name under which the file was dropped, and its landing time,
    which a move within one file system keeps.
    """
    read_in_few_tasks(spark)
    text = spark.read.text(archive_dir, lineSep=D.LINE_SEPARATOR, recursiveFileLookup=True, pathGlobFilter=f"{prefix}*")
    # An archived file lies in a folder that has its old name.
    return D.number_lines(D.raw_lines(text), lambda path: D.drop_file_label(F.regexp_replace(path, "/[^/]*$", "")))


def _committed(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete batches under ``path``."""
    folders = [f"{path}/{name}" for name in S.child_names(spark, path) if name.startswith(f"{S.BATCH}=")]
    return [folder for folder in folders if S.path_exists(spark, f"{folder}/_SUCCESS")]


def topic_records(spark: SparkSession, work_dir: str, topic: str) -> DataFrame:
    """All records of a topic in ``work_dir``: those published again, then those of its stream."""
    folders = _committed(spark, _replayed(work_dir, topic)) + _committed(spark, f"{work_dir}/topics/{topic}")
    records = spark.read.schema(RECORD).parquet(*folders) if folders else spark.createDataFrame([], RECORD)
    return records.withColumn("topic", F.lit(topic))


def _replayed(work_dir: str, topic: str) -> str:
    return f"{work_dir}/replayed/{topic}"


def rebuild_topics(spark: SparkSession, archive_dir: str, work_dir: str) -> None:
    """Publish the good lines of all archived files that the topics in ``work_dir`` lack.

    Run it before the streams start again, with a ``work_dir`` that has lost its
    topics or a new one. A file counts as published if a topic has a record of
    it, so running this again adds nothing, and a run that was stopped half-way
    is finished by the next.
    """
    if not S.path_exists(spark, archive_dir):
        return
    for topic, prefix in FILE_PREFIXES.items():
        lines = archived_lines(spark, archive_dir, prefix)
        present = topic_records(spark, work_dir, topic).select("drop_file").distinct()
        records = SF.topic_records_of(lines, topic).join(present, "drop_file", "left_anti")
        target = _replayed(work_dir, topic)
        S.write_batch(records, target, len(_committed(spark, target)))


def product_standing(spark: SparkSession, work_dir: str) -> DataFrame:
    """(productid, category_name, view_count, quantity) of every product that the topics know.

    Map entries apply in the order in which their files landed.
    """
    views, orders, entries = (
        topic_records(spark, work_dir, topic).withColumns({"partition": F.lit(0), "offset": F.col("line_no")})
        for topic in (TP.VIEWS_TOPIC, TP.ORDERS_TOPIC, TP.MAP_TOPIC)
    )
    current_map = M.merge_entries(entries.select(
        F.col("key").cast("string").alias("productid"),
        F.col("value").cast("string").alias("categoryid"),
        F.col("timestamp").alias("dropped_at"),
        "drop_file",
    ))
    scores = product_scorecard(TP.as_views(TP.decode_views(views)), TP.decode_orders(orders), current_map)
    return scores.select("productid", "category_name", "view_count", "quantity")
