"""Streaming jobs over the topics table and the timed events.

The ``topic_records`` table is a file-backed topic: the jobs read it as a
stream from its first record, decode it with the strict codec, and keep their
own checkpoint and output under ``work_dir`` (by default a new folder under
the shared folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import scratch_dir
from shopstream.sources import topics as TP
from shopstream.sources.tables import table_glob
from shopstream.streaming import days as DS
from shopstream.streaming import queries as Q
from shopstream.streaming import sinks as S
from shopstream.streaming.sources import stream_topic


def run_topic_view_pairs(spark: SparkSession, topic_source: str, work_dir: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stream the views topic into the view-pairs topic folder: one record per
    decoded view, keyed by product, with the source position. Returns the
    pairs as (partition, offset, productid, userid)."""
    records = stream_topic(spark, topic_source, fmt, **options)
    pairs = TP.decode_views(records).select("partition", "offset", "productid", "userid")
    out = f"{work_dir}/view_pairs"
    records = Q.pairs_as_records(pairs, "partition", "offset")
    Q.run(records, f"{work_dir}/_checkpoints/topic_view_pairs", path=out)
    return Q.records_as_pairs(Q.read_sink(spark, out, records.schema), "partition", "offset").select(
        "partition", "offset", "productid", "userid"
    )


def run_topic_product_totals(
    spark: SparkSession, topic_source: str, work_dir: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Stream the orders topic into running product totals.

    Each micro-batch appends (product, total as decimal text) records to the
    totals changelog; the result is the changelog's latest total per product.
    """
    records = stream_topic(spark, topic_source, fmt, **options)
    orders = TP.decode_orders(records)
    out = f"{work_dir}/product_totals"
    totals = Q.product_totals(orders)
    Q.run(totals, f"{work_dir}/_checkpoints/topic_product_totals",
          sink=S.BatchFolderSink(out, Q.totals_as_records), output_mode="update")
    latest = S.latest_state(spark, out, ["key"], Q.totals_as_records(totals).schema)
    return latest.select(
        F.col("key").cast("string").alias("productid"), F.col("value").cast("string").cast("bigint").alias("quantity")
    )


def topic_view_pairs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """View pairs streamed from the topics table."""
    work = work_dir or scratch_dir(spark, "topic-view-pairs")
    return run_topic_view_pairs(spark, table_glob(tables_dir, "topic_records"), work)


def topic_product_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running product totals streamed from the topics table."""
    work = work_dir or scratch_dir(spark, "topic-product-totals")
    return run_topic_product_totals(spark, table_glob(tables_dir, "topic_records"), work)


def hourly_product_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Viewers and units per product and hour, streamed from the topics table."""
    return DS.run_hourly_activity(spark, table_glob(tables_dir, "topic_records"), work_dir or scratch_dir(spark, "hourly-activity"))


def abandoned_views(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Views without a purchase within a day, streamed from the timed events."""
    return DS.run_abandoned_views(spark, table_glob(tables_dir, "timed_events"), work_dir or scratch_dir(spark, "abandoned-views"))
