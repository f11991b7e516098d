"""How reports depend on the map: what single map files changed, and sales by
the category that a product had when it was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators import orders as O
from shopstream.operators import views as V
from shopstream.operators.ranking import desc_measure_then_id, top_n
from shopstream.sources.category_map import category_lookup, good_map_lines, merge_entries


def without_latest_file(map_lines: DataFrame) -> DataFrame:
    """Per product: its category, the file that set it, and the category that
    it would have without that file (null if no other file lists it).

    A product has one entry per map file at most, so its window stays small.
    """
    per_file = good_map_lines(map_lines).groupBy("productid", "drop_file").agg(
        F.max(F.struct("dropped_at", "drop_file", "categoryid")).alias("entry")
    )
    newest_first = Window.partitionBy("productid").orderBy(F.desc("entry"))
    ranked = per_file.select(
        "productid",
        "drop_file",
        F.col("entry.categoryid").alias("category_name"),
        F.lead("entry.categoryid").over(newest_first).alias("category_without"),
        F.row_number().over(newest_first).alias("_age"),
    )
    return ranked.where("_age = 1").drop("_age")


def map_move_impact(views: DataFrame, orders: DataFrame, map_lines: DataFrame, n: int = 10) -> DataFrame:
    """Rows of the top viewed and top bought reports that a map file changed.

    Only the file that set a product's current category can matter to it.
    """
    viewed = top_n(V.viewers_per_product(views), desc_measure_then_id("view_count", "productid"), n)
    bought = top_n(O.product_totals(orders), desc_measure_then_id("quantity", "productid"), n)
    reported = viewed.select(F.lit("top_viewed").alias("report"), "productid", "rank").unionByName(
        bought.select(F.lit("top_bought").alias("report"), "productid", "rank")
    )
    changed = without_latest_file(map_lines).where(~F.col("category_name").eqNullSafe(F.col("category_without")))
    return reported.join(changed, "productid").select(
        "drop_file", "report", "productid", "rank", "category_name", "category_without"
    )


def restated_category_sales(orders: DataFrame, map_lines: DataFrame) -> DataFrame:
    """Lines and units per category at the time of sale and category of today.

    Lines are summed per product and landing time first, so a very popular
    product brings one row per order file. Each takes the last category that
    landed up to then, from one pass over both in order of time.
    """
    sold = O.valid_lines(orders, "dropped_at").groupBy("productid", "dropped_at").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )
    landed = good_map_lines(map_lines).groupBy("productid", "dropped_at").agg(
        F.max(F.struct("drop_file", "categoryid")).alias("entry")
    )
    stacked = sold.unionByName(landed.select("productid", "dropped_at", "entry.categoryid"), allowMissingColumns=True)
    # Rows of equal time are in one another's frame, so a map file counts from its very landing on.
    until_then = Window.partitionBy("productid").orderBy("dropped_at")
    dated = stacked.withColumn("sold_category", F.last("categoryid", ignorenulls=True).over(until_then)).where(
        "order_lines is not null"
    )
    today = category_lookup(merge_entries(good_map_lines(map_lines))).withColumnRenamed("category_name", "current_category")
    return dated.join(today, "productid", "left").groupBy("sold_category", "current_category").agg(
        F.sum("order_lines").alias("order_lines"), F.sum("quantity").alias("quantity")
    )
