"""Dropped view and order files: selection, validation, quarantine and audit.

A drop file is a JSON-lines file landed in an inbox folder; its name tells the
record type (``product-views_<stamp>.json`` or ``orders_<stamp>.json``). Rows
here are raw lines with their file, line number and landing time, either read
from files (``read_drop_files``) or already held in a table.

Each non-blank line is either a good record, decoded with the declared schema,
or bad and set aside in the quarantine with its file and line number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions import json_codec as J
from shopstream.functions.naming import (
    ORDER_FILE_PREFIX,
    VIEW_FILE_PREFIX,
    archive_name,
    base_name,
)
from shopstream.session import read_in_few_tasks

VIEW = "view"
ORDER = "order"


def record_type(drop_file: Column) -> Column:
    """``view`` or ``order`` from the file's last path segment, else null."""
    name = base_name(drop_file)
    return F.when(name.startswith(VIEW_FILE_PREFIX), F.lit(VIEW)).when(
        name.startswith(ORDER_FILE_PREFIX), F.lit(ORDER)
    )


def classify_lines(drop_lines: DataFrame) -> DataFrame:
    """Tag each line of a view or order file as good, bad or blank.

    Lines of other files are left out. Adds ``record_type``, ``status``
    (``good``, ``bad`` or ``blank``) and ``payload``, the parsed object of a
    good line.
    """
    kind = record_type(F.col("drop_file"))
    good = F.when(
        F.col("record_type") == VIEW, J.view_is_good(F.col("payload"))
    ).otherwise(J.order_is_good(F.col("payload")))
    tagged = (
        drop_lines.withColumn("record_type", kind)
        .where(F.col("record_type").isNotNull())
        .withColumn("blank", F.coalesce(J.is_blank(F.col("line")), F.lit(True)))
        .withColumn("_text", F.when(~F.col("blank"), F.col("line")))
    )
    parsed = J.with_payload(tagged, "_text").drop("_text")
    return parsed.withColumn(
        "status",
        F.when(F.col("blank"), F.lit("blank")).when(good, F.lit("good")).otherwise(F.lit("bad")),
    )


def good_views(classified: DataFrame, *keep: str) -> DataFrame:
    """Decoded good view lines of classified lines, with lineage and archive
    name; ``keep`` columns of the lines are carried along."""
    good = (F.col("record_type") == VIEW) & (F.col("status") == "good")
    return J.select_where(
        classified,
        good,
        "drop_file",
        "line_no",
        *J.decode_view(F.col("payload")),
        archive_name(VIEW_FILE_PREFIX, F.col("dropped_at"), ".json").alias("archived_as"),
        *keep,
    )


def good_orders(classified: DataFrame, *keep: str) -> DataFrame:
    """Decoded good order lines of classified lines, with lineage and archive
    name; ``keep`` columns of the lines are carried along."""
    good = (F.col("record_type") == ORDER) & (F.col("status") == "good")
    return J.select_where(
        classified,
        good,
        "drop_file",
        "line_no",
        *J.decode_order(F.col("payload")),
        archive_name(ORDER_FILE_PREFIX, F.col("dropped_at"), ".json").alias("archived_as"),
        *keep,
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """Classified lines that are neither good nor blank."""
    return J.select_where(classified, F.col("status") == "bad", "drop_file", "line_no", "record_type", "line")


def ingest_views(drop_lines: DataFrame) -> DataFrame:
    """Good view records of view files with lineage and archive name."""
    return good_views(classify_lines(drop_lines.where(record_type(F.col("drop_file")) == VIEW)))


def ingest_orders(drop_lines: DataFrame) -> DataFrame:
    """Good order records of order files with lineage and archive name."""
    return good_orders(classify_lines(drop_lines.where(record_type(F.col("drop_file")) == ORDER)))


def quarantine(drop_lines: DataFrame) -> DataFrame:
    """Lines of view and order files that are neither good nor blank."""
    return bad_lines(classify_lines(drop_lines))


def audit_classified(classified: DataFrame) -> DataFrame:
    """Per file of classified lines: good, bad and blank line counts, landing
    time (the earliest if lines disagree) and archive name."""
    counts = classified.groupBy("drop_file", "record_type").agg(
        F.min("dropped_at").alias("dropped_at"),
        F.count(F.when(F.col("status") == "good", 1)).alias("good_lines"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
    )
    prefix = F.when(F.col("record_type") == VIEW, F.lit(VIEW_FILE_PREFIX)).otherwise(
        F.lit(ORDER_FILE_PREFIX)
    )
    return counts.select(
        "drop_file",
        "record_type",
        "dropped_at",
        "good_lines",
        "bad_lines",
        "blank_lines",
        archive_name(prefix, F.col("dropped_at"), ".json").alias("archived_as"),
    )


def audit(drop_lines: DataFrame) -> DataFrame:
    """Per view or order file: good, bad and blank line counts and landing time."""
    return audit_classified(classify_lines(drop_lines))


def drop_file_label(path: Column) -> Column:
    """``<folder>/<file name>``: the last two segments of a file path, which Spark gives URL-encoded."""
    return F.url_decode(F.replace(F.substring_index(path, "/", -2), F.lit("+"), F.lit("%2B")))


# Text files are split at "\n" only, so a stray carriage return stays inside
# its line as in the file.
LINE_SEPARATOR = "\n"


def raw_lines(text_rows: DataFrame) -> DataFrame:
    """Lines of a text-file read with their file, split and landing time.

    The landing time of a file is its modification time in the file system.
    ``_split`` is where the line's file split starts.
    """
    return text_rows.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("dropped_at"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, label: Callable[[Column], Column] = drop_file_label) -> DataFrame:
    """Exact 1-based line numbers for lines read from splittable text files.

    Within a file split, lines are read in order, so an increasing id taken
    right after the scan orders them. Each split's first id and line count,
    and a running sum of the counts of the file's earlier splits, give every
    line its number. Only the per-split counts (one row per split) are
    aggregated and windowed; the lines are never gathered per file. ``label``
    names a file by its path.
    """
    rows = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_count"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    # One small row per file split. Spark broadcasts it while it is small, which
    # keeps the lines where they were read; with very many files it does not.
    numbered = rows.join(offsets.select("_path", "_split", "_before", "_first"), ["_path", "_split"])
    return numbered.select(
        label(F.col("_path")).alias("drop_file"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "dropped_at",
        "line",
    )


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of dropped text files as numbered lines with lineage.

    Files are read as splittable text, so a large file spreads over many
    tasks; line numbers are exact (see ``number_lines``).
    """
    read_in_few_tasks(spark)
    return number_lines(raw_lines(spark.read.text(path, lineSep=LINE_SEPARATOR)))


PERMISSIVE = "permissive"
FAILFAST = "failfast"


def _checked(lines: DataFrame, mode: str) -> DataFrame:
    """Classified lines; with ``failfast``, the first bad line raises an error."""
    if mode not in (PERMISSIVE, FAILFAST):
        raise ValueError(f"unknown mode {mode!r}; use {PERMISSIVE!r} or {FAILFAST!r}")
    classified = classify_lines(lines)
    if mode == FAILFAST:
        first_bad = bad_lines(classified).limit(1).collect()
        if first_bad:
            row = first_bad[0]
            raise ValueError(f"bad {row.record_type} line {row.line_no} in {row.drop_file}: {row.line[:200]!r}")
    return classified


def read_views(spark: SparkSession, path: str, mode: str = PERMISSIVE) -> DataFrame:
    """Good view records of JSON-lines view files under ``path`` (folder or glob).

    ``permissive`` leaves bad lines out (see ``quarantine``); ``failfast``
    raises on the first bad line instead.
    """
    return good_views(_checked(read_drop_files(spark, path), mode))


def read_orders(spark: SparkSession, path: str, mode: str = PERMISSIVE) -> DataFrame:
    """Good order records of JSON-lines order files under ``path`` (folder or glob).

    ``permissive`` leaves bad lines out (see ``quarantine``); ``failfast``
    raises on the first bad line instead.
    """
    return good_orders(_checked(read_drop_files(spark, path), mode))
