"""Reports from small stored summaries, one per day, that can be merged.

A day's events are read once, for its summary. Weeks, and everything about
earlier days, come from stored summaries. Each day has its own folder, so a day
is added or replaced without touching others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.visits import ORDER, VIEW

#: Users that a sketch holds exactly, as a power of two; beyond, it keeps as many of their hashes.
VIEWER_LG_K = 16
#: Size of a quantile sketch: ranks are within about 0.3 %.
SIZE_K = 1000


def _day() -> Column:
    return F.to_date("event_time").alias("day")


def store_days(summaries: DataFrame, path: str) -> None:
    """Write the summaries of some days, replacing earlier ones of the same days."""
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def viewer_summaries(events: DataFrame, category_map: DataFrame) -> DataFrame:
    """(category_name, day, viewers): a sketch of the users who viewed the category that day.

    ``category_map`` has productid and category_name.
    """
    views = events.where((F.col("event") == VIEW) & F.col("userid").isNotNull()).select("productid", "userid", _day())
    return views.join(category_map, "productid").groupBy("category_name", "day").agg(
        F.theta_sketch_agg("userid", VIEWER_LG_K).alias("viewers")
    )


def new_viewers_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Per category and day, the estimated number of users who had not viewed the category before.

    Takes the stored summaries of :func:`viewer_summaries`: a day's viewers less
    those of all days before it.
    """
    stored = spark.read.parquet(path)
    before = Window.partitionBy("category_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    seen = stored.withColumn("earlier", F.theta_union_agg("viewers", VIEWER_LG_K).over(before))
    first = F.row_number().over(Window.partitionBy("category_name").orderBy("day")) == 1
    fresh = F.when(F.col("first"), F.col("viewers")).otherwise(F.theta_difference("viewers", "earlier"))
    return seen.withColumn("first", first).select("category_name", "day", F.theta_sketch_estimate(fresh).cast("long").alias("new_viewers"))


def size_summaries(events: DataFrame) -> DataFrame:
    """(day, order_count, sizes): number of orders with items, and a sketch of their units."""
    size = F.aggregate("lineitems", F.lit(0).cast("long"), lambda total, i: total + F.coalesce(i["quantity"].cast("long"), F.lit(0)))
    orders = events.where((F.col("event") == ORDER) & (F.size("lineitems") > 0)).select(_day(), size.alias("size"))
    return orders.groupBy("day").agg(F.count(F.lit(1)).alias("order_count"), F.kll_sketch_agg_bigint("size", SIZE_K).alias("sizes"))


def basket_size_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Median and upper percentiles of order size per day and week, from the stored summaries of :func:`size_summaries`."""
    stored = spark.read.parquet(path)
    days = stored.select(F.lit("day").alias("period"), F.col("day").alias("period_start"), "order_count", "sizes")
    week = F.to_date(F.date_trunc("week", "day"))
    weeks = stored.groupBy(F.lit("week").alias("period"), week.alias("period_start")).agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_bigint("sizes", SIZE_K).alias("sizes")
    )
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return days.unionByName(weeks).select(
        "period", "period_start", "order_count",
        *(F.kll_sketch_get_quantile_bigint("sizes", F.lit(rank)).alias(name) for name, rank in ranks.items()),
    )
