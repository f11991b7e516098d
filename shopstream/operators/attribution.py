"""Which view led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_attribution(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Every bought line with the buyer's last view of the product up to then.

    Takes decoded topic records. Views and lines of a (user, product) pair are
    read in time order with a running maximum of (time, source), so a line
    never meets more than one view. Equal times count as earlier. Lines without
    a user or product match nothing; their position spreads them over tasks.
    """
    lines = orders.select(
        "partition", "offset", "timestamp", "userid", F.posexplode("lineitems").alias("pos", "item")
    ).select(
        "partition",
        "offset",
        (F.col("pos") + 1).alias("line_pos"),
        "timestamp",
        "userid",
        F.col("item.productid").alias("productid"),
        F.col("item.quantity").alias("quantity"),
    )
    incomplete = F.col("userid").isNull() | F.col("productid").isNull()
    lines = lines.withColumn("_apart", F.when(incomplete, F.struct("partition", "offset", "line_pos")))
    seen = views.where(~incomplete).groupBy("userid", "productid", "timestamp").agg(F.max("source").alias("source"))
    seen = seen.select("userid", "productid", "timestamp", F.struct("timestamp", "source").alias("_view"))
    so_far = (
        Window.partitionBy("userid", "productid", "_apart")
        .orderBy("timestamp")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = lines.unionByName(seen, allowMissingColumns=True).withColumn("_last", F.max("_view").over(so_far))
    return matched.where("line_pos is not null").select(
        "partition", "offset", "line_pos", "userid", "productid", "quantity",
        F.col("_last.timestamp").alias("viewed_at"), F.col("_last.source").alias("source"),
    )
