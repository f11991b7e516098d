"""Record schemas of the activity feed.

Schemas are always declared, never inferred: views, orders, baskets and map
rows have a fixed shape, and reading them with an explicit schema keeps scans
cheap and makes malformed input visible instead of silently widening types.
"""

from pyspark.sql import types as T

ITEM = T.StructType(
    [
        T.StructField("productid", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

LINE_ITEMS = T.ArrayType(ITEM)

VIEW = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("messageid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("productid", T.StringType())])),
        T.StructField("context", T.StructType([T.StructField("source", T.StringType())])),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("messageid", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("lineitems", LINE_ITEMS),
        T.StructField("orderid", T.LongType()),
    ]
)

# Parsed tables carry the lineage of the drop file they came from.
LINEAGE = [
    T.StructField("drop_file", T.StringType()),
    T.StructField("dropped_at", T.TimestampType()),
]

PARSED_VIEW = T.StructType(VIEW.fields + LINEAGE)
PARSED_ORDER = T.StructType(ORDER.fields + LINEAGE)

# A record of a message topic, as Spark's Kafka source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The same payload read back with both item fields as text.
BASKET_AS_TEXT = T.StructType(
    [
        T.StructField(
            "itemList",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("productid", T.StringType()),
                        T.StructField("quantity", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

ITEM_AS_TEXT = "productid STRING, quantity STRING"

# Ingested tables: decoded records with file lineage and archive name.
INGESTED_VIEW = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("messageid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("productid", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("archived_as", T.StringType()),
        T.StructField("dropped_at", T.TimestampType()),
    ]
)

INGESTED_ORDER = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("messageid", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("lineitems", LINE_ITEMS),
        T.StructField("orderid", T.LongType()),
        T.StructField("archived_as", T.StringType()),
        T.StructField("dropped_at", T.TimestampType()),
    ]
)
