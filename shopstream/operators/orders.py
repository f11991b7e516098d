"""Order operators: line items, product totals, buyers and baskets.

Order lines are one row per element of ``lineitems``. Valid lines have a
user and a product; a missing quantity counts 0, and sums are 64-bit so that
totals never wrap. Every grouping here pre-aggregates before its shuffle, so
one very active user or one very popular product does not put its raw rows
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json_codec import encode_json
from shopstream.functions.naming import decimal_text
from shopstream.schemas import BASKET_AS_TEXT, ITEM_AS_TEXT


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line item with buyer, order number and 1-based position.

    Null or empty ``lineitems`` give no row; nulls inside are kept.
    """
    exploded = orders.select(
        "orderid",
        "messageid",
        "userid",
        F.posexplode("lineitems").alias("pos", "item"),
    )
    return exploded.select(
        "orderid",
        "messageid",
        "userid",
        (F.col("pos") + 1).cast("int").alias("line_pos"),
        F.col("item.productid").alias("productid"),
        F.col("item.quantity").alias("quantity"),
    )


def orders_by_user(orders: DataFrame) -> DataFrame:
    """(userid, lineitems): orders keyed by their buyer."""
    return orders.select("userid", "lineitems")


def basket_lines(baskets: DataFrame, *keep: str) -> DataFrame:
    """(productid, quantity) of every basket entry; ``keep`` names basket columns to carry along."""
    return baskets.select(*keep, F.inline("itemList"))


def valid_lines(orders: DataFrame, *keep: str) -> DataFrame:
    """(userid, productid, quantity) of lines with a user and a product.

    A null quantity counts 0. Quantity keeps its 32-bit type; sums widen.
    ``keep`` columns of the order are carried onto each of its lines.
    """
    items = orders.select("userid", *keep, F.explode("lineitems").alias("item"))
    return items.select(
        "userid",
        F.col("item.productid").alias("productid"),
        F.coalesce(F.col("item.quantity"), F.lit(0)).alias("quantity"),
        *keep,
    ).where(F.col("userid").isNotNull() & F.col("productid").isNotNull())


def totals_from_lines(lines: DataFrame) -> DataFrame:
    """64-bit units per product from valid lines."""
    return lines.groupBy("productid").agg(F.sum(F.col("quantity").cast("bigint")).alias("quantity"))


def product_totals(orders: DataFrame) -> DataFrame:
    """Units bought per product over all users and all history."""
    return totals_from_lines(valid_lines(orders))


def buyers_per_product(orders: DataFrame) -> DataFrame:
    """Distinct buyers of every product; quantity does not matter."""
    return (
        valid_lines(orders)
        .select("productid", "userid")
        .distinct()
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("buyer_count"))
    )


def user_product_units(orders: DataFrame) -> DataFrame:
    """(userid, productid, lines, quantity): each user's units per product."""
    return valid_lines(orders).groupBy("userid", "productid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
    )


def product_activity(orders: DataFrame) -> DataFrame:
    """(productid, buyer_count, quantity) in one pass over the order lines.

    Lines are first reduced per (user, product); the per-product step then
    counts buyers and sums units from those partial rows.
    """
    return user_product_units(orders).groupBy("productid").agg(
        F.count(F.lit(1)).alias("buyer_count"), F.sum("quantity").alias("quantity")
    )


def user_baskets(orders: DataFrame) -> DataFrame:
    """Every item a user bought, one entry per line, sorted by product then quantity.

    Identical (product, quantity) lines are first counted, so the collect and
    the sort work on distinct entries; the counted entries are expanded back
    into repeated entries at the end.
    """
    counted = valid_lines(orders).groupBy("userid", "productid", "quantity").agg(
        F.count(F.lit(1)).alias("n")
    )
    collected = counted.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("productid", "quantity", "n"))).alias("entries")
    )
    expanded = F.flatten(
        F.transform(
            "entries",
            lambda e: F.array_repeat(
                F.struct(e["productid"].alias("productid"), e["quantity"].alias("quantity")),
                e["n"].cast("int"),
            ),
        )
    )
    return collected.select("userid", expanded.alias("itemList"))


def merged_baskets(orders: DataFrame) -> DataFrame:
    """Each user's basket with one entry per product, units summed, sorted by product."""
    per_product = user_product_units(orders)
    return per_product.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("productid", "quantity"))).alias("itemList")
    )


def basket_sizes(orders: DataFrame) -> DataFrame:
    """Lines, distinct products and units of every user's basket."""
    per_product = user_product_units(orders)
    return per_product.groupBy("userid").agg(
        F.sum("lines").alias("item_count"),
        F.count(F.lit(1)).alias("product_count"),
        F.sum("quantity").alias("units"),
    )


def basket_payloads(baskets: DataFrame) -> DataFrame:
    """(userid, payload): each basket as published JSON text ``{"itemList": [...]}``."""
    return baskets.select("userid", F.to_json(F.struct("itemList")).alias("payload"))


def basket_arrays(payloads: DataFrame) -> DataFrame:
    """Parse basket payloads into parallel text arrays of products and quantities."""
    parsed = payloads.select("userid", F.from_json("payload", BASKET_AS_TEXT).alias("basket"))
    return parsed.select(
        "userid",
        F.col("basket.itemList.productid").alias("productids"),
        F.col("basket.itemList.quantity").alias("quantities"),
    )


def item_payloads(orders: DataFrame) -> DataFrame:
    """Item payloads: every order line as ``{"productid":..,"quantity":..}`` (null
    fields omitted), plus every product total as the bare decimal text of its
    quantity, as the totals topic holds them."""
    lines = order_lines(orders).select(F.to_json(F.struct("productid", "quantity")).alias("payload"))
    totals = product_totals(orders).select(decimal_text("quantity").alias("payload"))
    return lines.unionByName(totals)


def item_fields(payloads: DataFrame) -> DataFrame:
    """Parse item payloads as objects of two text fields; non-objects give nulls."""
    parsed = payloads.select(F.from_json("payload", ITEM_AS_TEXT).alias("item"))
    return parsed.select(
        F.col("item.productid").alias("productid"), F.col("item.quantity").alias("quantity")
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """(key, value) records of orders: null key, JSON value without null fields."""
    return orders.select(
        F.lit(None).cast("binary").alias("key"),
        encode_json("event", "messageid", "userid", "lineitems", "orderid").alias("value"),
    )
