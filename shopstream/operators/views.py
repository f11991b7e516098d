"""Product-view operators: view pairs and distinct viewers.

Distinct counts are computed as a distinct over (productid, userid) followed by
a count per product. Both steps aggregate partially before shuffling: the
first shuffle is keyed by the pair, so a product holding a large share of all
views still spreads over many tasks, and the second moves one partial count
per product and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size of the HyperLogLog estimates: 2^14 buckets, about 0.8% relative
# standard error, so 5% is over six standard errors.
HLL_LG_K = 14


def view_pairs(views: DataFrame) -> DataFrame:
    """(productid, userid) of every view; repeats and nulls stay."""
    return views.select(F.col("properties.productid").alias("productid"), F.col("userid"))


def distinct_view_pairs(views: DataFrame) -> DataFrame:
    """One row per distinct (productid, userid); null equals null here."""
    return view_pairs(views).distinct()


def viewers_from_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct viewers per product from (productid, userid) pairs.

    A null user counts as one more viewer; a null product is its own row.
    """
    return (
        pairs.select("productid", "userid")
        .distinct()
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def viewers_per_product(views: DataFrame) -> DataFrame:
    """Exact distinct viewers of every product over all history."""
    return viewers_from_pairs(view_pairs(views))


def approx_viewers_per_product(views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct viewers per product from HyperLogLog sketches.

    One partially aggregated shuffle keyed by product, with no distinct
    step; a null user adds one viewer as in the exact count. Small counts
    are exact because the sketch keeps a list of values until it fills.
    """
    pairs = view_pairs(views)
    return pairs.groupBy("productid").agg(
        (
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)), F.lit(0))
            + F.max(F.when(F.col("userid").isNull(), 1).otherwise(0))
        )
        .cast("bigint")
        .alias("approx_view_count")
    )


def viewer_sketches(views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per product, a HyperLogLog sketch of its non-null viewers.

    Sketches merge, so per-category estimates can be built from per-product
    sketches without joining or shuffling individual views.
    """
    return (
        view_pairs(views)
        .where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(F.hll_sketch_agg("userid", lg_k).alias("sketch"))
    )
