"""Reports over views, orders and the current category map.

Top-n reports take the top n first and label them afterwards: a product
missing from the map leaves a gap rather than letting the next one in. The
top-n side is at most n rows, so it is broadcast; every other join is left to
Spark, which broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.naming import ratio, utc_wall_time
from shopstream.operators import orders as O
from shopstream.operators import views as V
from shopstream.operators.ranking import desc_measure_then_id, top_n, top_n_per_group
from shopstream.sources.category_map import category_lookup

DEFAULT_N = 10
#: Longer rankings are joined the way Spark chooses by their size.
BROADCAST_ROWS = 10_000


def _bounded(top: DataFrame, n: int | None) -> DataFrame:
    """Mark a top-n frame for broadcast only when a small n bounds its size."""
    return F.broadcast(top) if n is not None and n <= BROADCAST_ROWS else top


def label_top(top: DataFrame, current_map: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Inner-join a top-n frame to the map's category names.

    The top-n side is broadcast when n bounds it; without a limit the join
    is left to Spark's size-checked choice.
    """
    return _bounded(top, n).join(category_lookup(current_map), "productid")


def top_viewed(viewers: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Top n products by distinct viewers, labelled; unmapped ones leave gaps."""
    top = top_n(viewers, desc_measure_then_id("view_count", "productid"), n)
    return label_top(top, current_map, n).select("productid", "category_name", "view_count", "rank")


def top_viewed_report(views: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n most viewed products overall with their category."""
    return top_viewed(V.viewers_per_product(views), current_map, n)


def text_order_key(quantity: str = "quantity"):
    """Ranking key that orders totals by their decimal text, so 9 outranks 100."""
    return F.col(quantity).cast("string")


def rank_totals(totals: DataFrame, n: int | None, order: str = "numeric") -> DataFrame:
    """Top n totals, numerically or by decimal text, ties by product id."""
    if order == "numeric":
        return top_n(totals, desc_measure_then_id("quantity", "productid"), n)
    if order == "text":
        keyed = totals.withColumn("_text", text_order_key())
        return top_n(keyed, desc_measure_then_id("_text", "productid"), n).drop("_text")
    raise ValueError(f"unknown order {order!r}; use 'numeric' or 'text'")


def top_bought(totals: DataFrame, current_map: DataFrame, n: int = DEFAULT_N, order: str = "numeric") -> DataFrame:
    """Top n products by units bought, labelled; unmapped ones leave gaps."""
    top = rank_totals(totals, n, order)
    return label_top(top, current_map, n).select("productid", "category_name", "quantity", "rank")


def top_bought_report(
    orders: DataFrame, current_map: DataFrame, n: int = DEFAULT_N, order: str = "numeric"
) -> DataFrame:
    """The n best-selling products overall with their category."""
    return top_bought(O.product_totals(orders), current_map, n, order)


def conversion(top_totals: DataFrame, viewers: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Units per distinct viewer for ranked totals that were also viewed."""
    joined = _bounded(top_totals, n).join(viewers, "productid")
    return joined.select(
        "productid",
        "view_count",
        F.col("quantity").alias("order_count"),
        ratio("quantity", "view_count").alias("conversion_rate"),
        "rank",
    )


def product_conversion_report(views: DataFrame, orders: DataFrame, n: int | None = DEFAULT_N) -> DataFrame:
    """Conversion of the n best-selling products that were also viewed.

    Only views of those n products are counted: the views are semi-joined to
    the bounded top-n list before the distinct count.
    """
    top = rank_totals(O.product_totals(orders), n)
    if n is None:
        return conversion(top, V.viewers_per_product(views), n)
    top_ids = _bounded(top.select("productid"), n)
    pairs = V.view_pairs(views).join(top_ids, "productid", "left_semi")
    return conversion(top, V.viewers_from_pairs(pairs), n)


def product_conversion_all(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion of every product that was both viewed and bought."""
    viewers = V.viewers_per_product(views).where(F.col("productid").isNotNull())
    totals = O.product_totals(orders)
    return viewers.join(totals, "productid").select(
        "productid",
        "view_count",
        F.col("quantity").alias("order_count"),
        ratio("quantity", "view_count").alias("conversion_rate"),
    )


def top_viewed_per_category(views: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """In each category, the n products with most distinct viewers."""
    labelled = V.viewers_per_product(views).join(category_lookup(current_map), "productid")
    ranked = top_n_per_group(labelled, "category_name", desc_measure_then_id("view_count", "productid"), n)
    return ranked.select("category_name", "productid", "view_count", "rank")


def top_bought_per_category(orders: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """In each category, the n products bought by most distinct users."""
    labelled = O.buyers_per_product(orders).join(category_lookup(current_map), "productid")
    ranked = top_n_per_group(labelled, "category_name", desc_measure_then_id("buyer_count", "productid"), n)
    return ranked.select("category_name", "productid", "buyer_count", "rank")


def category_conversion_report(views: DataFrame, orders: DataFrame, current_map: DataFrame) -> DataFrame:
    """Per category: summed distinct viewers, summed units and their ratio."""
    lookup = category_lookup(current_map)
    viewers = V.viewers_per_product(views)
    totals = O.product_totals(orders)
    joined = lookup.join(viewers, "productid", "left").join(totals, "productid", "left")
    sums = joined.groupBy("category_name").agg(
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("view_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("order_count"),
    )
    return sums.select("category_name", "view_count", "order_count", ratio("order_count", "view_count").alias("conversion_rate"))


def basket_units_by_category(orders: DataFrame, current_map: DataFrame) -> DataFrame:
    """Units and distinct buyers of every category of the map, from merged baskets."""
    entries = O.basket_lines(O.merged_baskets(orders), "userid")
    return category_lookup(current_map).join(entries, "productid", "left").groupBy("category_name").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.count_distinct("userid").alias("buyer_count")
    )


def _top_categories(pairs: DataFrame, current_map: DataFrame, n: int) -> DataFrame:
    """Rank categories by distinct users from (productid, userid) pairs.

    Pairs are made distinct before the join and (category, user) pairs
    again after it, so the count itself only moves partial counts.
    """
    distinct_pairs = pairs.select("productid", "userid").distinct()
    labelled = distinct_pairs.join(category_lookup(current_map), "productid")
    users = labelled.groupBy("category_name").agg(F.count_distinct("userid").alias("user_count"))
    return top_n(users, desc_measure_then_id("user_count", "category_name"), n).select(
        "category_name", "user_count", "rank"
    )


def top_categories_by_buyers(orders: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n categories bought from by most distinct users."""
    return _top_categories(O.valid_lines(orders), current_map, n)


def top_categories_by_viewers(views: DataFrame, current_map: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """The n categories viewed by most distinct users (null users not counted)."""
    return _top_categories(V.view_pairs(views), current_map, n)


def approx_category_viewers(views: DataFrame, current_map: DataFrame, lg_k: int = V.HLL_LG_K) -> DataFrame:
    """Estimated distinct viewers per category.

    Per-product sketches are joined to the map and merged per category: the
    join and the second shuffle move one sketch per product, never raw views.
    """
    sketches = V.viewer_sketches(views, lg_k).join(category_lookup(current_map), "productid")
    merged = sketches.groupBy("category_name").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "category_name",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("approx_user_count"),
    )


def product_scorecard(views: DataFrame, orders: DataFrame, current_map: DataFrame) -> DataFrame:
    """One row per known product: category, viewers, buyers, units and conversion.

    The per-product inputs (map, viewers, buyers with units) are stacked and
    reduced by product in one aggregation instead of full outer joins; buyers
    and units come from one pass over the orders.
    """
    null_str, null_long = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    mapped = category_lookup(current_map).select(
        "productid", "category_name", null_long.alias("view_count"), null_long.alias("buyer_count"),
        null_long.alias("quantity"))
    viewed = V.viewers_per_product(views).select(
        "productid", null_str.alias("category_name"), "view_count", null_long.alias("buyer_count"),
        null_long.alias("quantity"))
    bought = O.product_activity(orders).select(
        "productid", null_str.alias("category_name"), null_long.alias("view_count"), "buyer_count", "quantity")
    stacked = mapped.unionByName(viewed).unionByName(bought)
    reduced = stacked.where(F.col("productid").isNotNull()).groupBy("productid").agg(
        F.max("category_name").alias("category_name"),
        F.coalesce(F.max("view_count"), F.lit(0)).alias("view_count"),
        F.coalesce(F.max("buyer_count"), F.lit(0)).alias("buyer_count"),
        F.coalesce(F.max("quantity"), F.lit(0)).alias("quantity"),
    )
    return reduced.withColumn("conversion_rate", ratio("quantity", "view_count"))


def unmapped_products(views: DataFrame, orders: DataFrame, current_map: DataFrame) -> DataFrame:
    """Viewed or bought products missing from the map, with the activity they carry."""
    zero = F.lit(0).cast("bigint")
    viewed = (
        V.view_pairs(views)
        .where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("view_rows"))
        .select("productid", "view_rows", zero.alias("order_lines"), zero.alias("quantity"))
    )
    bought = (
        O.valid_lines(orders)
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"))
        .select("productid", zero.alias("view_rows"), "order_lines", "quantity")
    )
    activity = viewed.unionByName(bought).groupBy("productid").agg(
        F.sum("view_rows").alias("view_rows"),
        F.sum("order_lines").alias("order_lines"),
        F.sum("quantity").alias("quantity"),
    )
    return activity.join(current_map.select("productid"), "productid", "left_anti")


def viewer_buyer_overlap(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: distinct viewers, distinct buyers, and users who both
    viewed and bought it, with the share of viewers who bought.

    Viewing and buying are flagged per (product, user) in one stacked
    aggregation, then counted per product; no join of the two feeds.
    """
    viewed = V.view_pairs(views).where(F.col("productid").isNotNull() & F.col("userid").isNotNull()).select(
        "productid", "userid", F.lit(1).alias("viewed"), F.lit(0).alias("bought")
    )
    bought = O.valid_lines(orders).select("productid", "userid", F.lit(0).alias("viewed"), F.lit(1).alias("bought"))
    per_user = viewed.unionByName(bought).groupBy("productid", "userid").agg(
        F.max("viewed").alias("viewed"), F.max("bought").alias("bought")
    )
    counts = per_user.groupBy("productid").agg(
        F.sum("viewed").cast("bigint").alias("viewers"),
        F.sum("bought").cast("bigint").alias("buyers"),
        F.sum(F.col("viewed") * F.col("bought")).cast("bigint").alias("viewers_who_bought"),
    )
    return counts.withColumn("share_of_viewers", ratio("viewers_who_bought", "viewers"))


def landing_day(ts: str = "dropped_at"):
    """Calendar day in UTC of a landing time."""
    return F.to_date(utc_wall_time(F.col(ts)))


def daily_category_activity(views: DataFrame, orders: DataFrame, current_map: DataFrame) -> DataFrame:
    """Per UTC landing day and category: view rows, distinct viewers, units
    bought and distinct buyers of the category's mapped products.

    Views and order lines are first reduced per (day, product, user), so
    repeat activity is collapsed before the join to the map; the distinct
    user counts then come from a (day, category, user) step.
    """
    lookup = category_lookup(current_map)
    zero = F.lit(0).cast("bigint")
    viewed = (
        views.select(landing_day().alias("day"), F.col("properties.productid").alias("productid"), "userid")
        .groupBy("day", "productid", "userid")
        .agg(F.count(F.lit(1)).alias("views"))
        .select("day", "productid", "userid", "views", zero.alias("units"), F.lit(True).alias("is_view"))
    )
    bought = (
        O.valid_lines(orders.withColumn("day", landing_day()), "day")
        .groupBy("day", "productid", "userid")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
        .select("day", "productid", "userid", zero.alias("views"), "units", F.lit(False).alias("is_view"))
    )
    per_user = (
        viewed.unionByName(bought)
        .join(lookup, "productid")
        .groupBy("day", "category_name", "userid", "is_view")
        .agg(F.sum("views").alias("views"), F.sum("units").alias("units"))
    )
    return per_user.groupBy("day", "category_name").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.when(F.col("is_view"), F.col("userid"))).alias("viewers"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.when(~F.col("is_view"), F.col("userid"))).alias("buyers"),
    )
