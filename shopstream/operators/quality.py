"""Feed-quality reports: late files, re-sent events and the source mix.

Files can land long after the time stamped in their name, after files written
later; events can be sent again in later files. These reports size both, and
break views down by the client that sent them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stamp in a drop file name: <prefix>_yyyyMMdd_HHmmss.<extension>
NAME_STAMP = r"_(\d{8}_\d{6})\.[^./]+$"
NAME_STAMP_FORMAT = "yyyyMMdd_HHmmss"
LATE_AFTER_SECONDS = 3600


def written_at(drop_file) -> F.Column:
    """Time stamped in a drop file's name, read as UTC whatever the session
    time zone; null when the name has no valid stamp."""
    stamp = F.regexp_extract(drop_file, NAME_STAMP, 1)
    utc = F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit(NAME_STAMP_FORMAT + "Z"))
    return F.when(stamp != "", utc)


def _files(df: DataFrame, record_type: str) -> DataFrame:
    return df.groupBy("drop_file").agg(
        F.min("dropped_at").alias("dropped_at"), F.count(F.lit(1)).alias("rows")
    ).withColumn("record_type", F.lit(record_type))


def late_drop_files(views: DataFrame, orders: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """View and order files that landed more than ``late_after_seconds`` after
    the time in their name, with their delay and row count."""
    files = _files(views, "view").unionByName(_files(orders, "order"))
    timed = files.withColumn("written_at", written_at(F.col("drop_file"))).withColumn(
        "delay_seconds", F.unix_timestamp("dropped_at") - F.unix_timestamp("written_at")
    )
    return timed.where(F.col("delay_seconds") > late_after_seconds).select(
        "drop_file", "record_type", "written_at", "dropped_at", "delay_seconds", "rows"
    )


def _copies(df: DataFrame, record_type: str) -> DataFrame:
    """Per message id seen in more than one file: copies, files, first and last landing.

    Rows are first reduced per (message id, file), so the per-message step
    counts files without a distinct aggregate.
    """
    per_file = (
        df.where(F.col("messageid").isNotNull())
        .groupBy("messageid", "drop_file")
        .agg(F.count(F.lit(1)).alias("n"), F.min("dropped_at").alias("first"), F.max("dropped_at").alias("last"))
    )
    return (
        per_file.groupBy("messageid")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("first").alias("first_dropped_at"),
            F.max("last").alias("last_dropped_at"),
        )
        .where(F.col("files") > 1)
        .withColumn("record_type", F.lit(record_type))
    )


def resent_events(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Message ids that arrived in more than one drop file, per record type."""
    both = _copies(views, "view").unionByName(_copies(orders, "order"))
    return both.select("record_type", "messageid", "copies", "files", "first_dropped_at", "last_dropped_at")


def view_source_mix(views: DataFrame) -> DataFrame:
    """Views and distinct (non-null) viewers per product and client source."""
    keyed = views.select(
        F.col("properties.productid").alias("productid"), F.col("context.source").alias("source"), "userid"
    )
    per_user = keyed.groupBy("productid", "source", "userid").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("productid", "source").agg(
        F.sum("n").alias("views"), F.count("userid").alias("viewers")
    )
