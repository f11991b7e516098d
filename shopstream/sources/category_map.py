"""Product-to-category map files: parsing, current map, history and quarantine.

Map files are CSV text with a ``productid,categoryid`` header. They are applied
in landing order (``dropped_at``, ties by ``drop_file``); a later file
overrides the categories of the products it lists and never deletes others.
Fields are split on commas with no quoting rules and kept exactly as written.

Applying the files one after another equals a single aggregation that keeps,
per product, the entry with the greatest ``(dropped_at, drop_file, categoryid)``,
which is how the current map is computed in batch: one shuffle, partially
aggregated, with no per-file loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.sources.drops import read_drop_files

# The header line every map file starts with.
HEADER = "productid,categoryid"


def classify_map_lines(map_lines: DataFrame) -> DataFrame:
    """Tag map lines as ``header``, ``empty``, ``bad`` or ``good`` and split fields."""
    fields = F.split(F.col("line"), ",", -1)
    first = F.element_at(fields, 1)
    second = F.when(F.size(fields) >= 2, F.element_at(fields, 2))
    status = (
        F.when(F.col("line") == HEADER, F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when((F.size(fields) < 2) | (first == "") | (second == ""), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    return map_lines.select(
        "drop_file",
        "line_no",
        "dropped_at",
        "line",
        status.alias("status"),
        first.alias("productid"),
        second.alias("categoryid"),
    )


def good_map_lines(map_lines: DataFrame) -> DataFrame:
    """Good lines as (drop_file, line_no, dropped_at, productid, categoryid)."""
    return (
        classify_map_lines(map_lines)
        .where(F.col("status") == "good")
        .select("drop_file", "line_no", "dropped_at", "productid", "categoryid")
    )


def map_line_quarantine(map_lines: DataFrame) -> DataFrame:
    """Lines that cannot give a product and a category."""
    return (
        classify_map_lines(map_lines)
        .where(F.col("status") == "bad")
        .select("drop_file", "line_no", "line")
    )


def file_entries(map_lines: DataFrame) -> DataFrame:
    """One entry per (file, product): a product listed twice in a file takes
    the greatest category."""
    return (
        good_map_lines(map_lines)
        .groupBy("drop_file", "productid")
        .agg(F.max("dropped_at").alias("dropped_at"), F.max("categoryid").alias("categoryid"))
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Reduce (productid, categoryid, dropped_at, drop_file) entries to the
    latest per product: the map after applying them in landing order."""
    latest = entries.groupBy("productid").agg(
        F.max(F.struct("dropped_at", "drop_file", "categoryid")).alias("latest")
    )
    return latest.select(
        "productid",
        F.col("latest.categoryid").alias("categoryid"),
        F.col("latest.drop_file").alias("drop_file"),
    )


def current_category_map(map_lines: DataFrame) -> DataFrame:
    """The current map: (productid, categoryid, drop_file that set it)."""
    return merge_entries(good_map_lines(map_lines))


def category_lookup(current_map: DataFrame) -> DataFrame:
    """(productid, category_name) for joining activity to categories."""
    return current_map.select("productid", F.col("categoryid").alias("category_name"))


def category_map_history(map_lines: DataFrame) -> DataFrame:
    """Per file, the products it moved to another category or mapped first.

    A product's entries are few (one per map file that lists it), so the
    window over a product is small whatever the size of the catalog.
    """
    entries = file_entries(map_lines)
    order = Window.partitionBy("productid").orderBy("dropped_at", "drop_file")
    with_prev = entries.withColumn("previous_category", F.lag("categoryid").over(order))
    changed = with_prev.where(
        F.col("previous_category").isNull() | (F.col("previous_category") != F.col("categoryid"))
    )
    return changed.select("drop_file", "productid", "dropped_at", "previous_category", "categoryid")


def category_sizes(current_map: DataFrame) -> DataFrame:
    """Number of products currently mapped to each category."""
    return current_map.groupBy(F.col("categoryid").alias("category_name")).agg(
        F.count(F.lit(1)).alias("product_count")
    )


def read_category_map(spark, path: str) -> DataFrame:
    """The current map from map CSV files under ``path`` (folder or glob),
    applied in landing order with every file's header skipped."""
    return current_category_map(read_drop_files(spark, path))
