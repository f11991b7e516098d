"""Rankings: top n overall, top n per group, and a global position.

Top n overall is a sort plus limit, which Spark runs as a per-task top n
merged on one task (``TakeOrderedAndProject``): only n rows per task move.
The rank column is then numbered over those n rows. Top n per group is a
``row_number`` filter, which Spark pre-limits per task before the shuffle
(``WindowGroupLimit``). A global position over all rows avoids a window
without partitioning (which would put every row in one task): rows are range
partitioned and sorted, and each partition's offset comes from the sizes of
the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import shared_dir


def top_n(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with a 1-based ``rank``; all rows when n is None."""
    if n is None:
        return with_global_rank(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: str, order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first n rows of every group in ``order``, with their 1-based rank."""
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order`` over the whole frame.

    The order must be total (ties broken) for positions to be repeatable.
    The sorted rows are checkpointed so that the two passes below see the
    same partitioning.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded side, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ranked = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_offset") + within + 1
    )
    return ranked.drop("_part", "_row_id", "_offset")


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Whole frame sorted by ``measure`` descending, ties by ``key`` (range-partitioned sort)."""
    return df.orderBy(*desc_measure_then_id(measure, key))


def desc_measure_then_id(measure: str, key: str) -> list[Column]:
    """Measure descending, ties by key ascending in binary order, nulls first."""
    return [F.col(measure).desc(), F.col(key).asc_nulls_first()]
