"""Message topics: decoding, publishing and reduction to latest values.

A topic record has ``topic, partition, offset, key, value, timestamp`` as
Spark's Kafka source returns it. The same functions work on a bounded scan
(``spark.read.format("kafka")``), on a stream, and on the file-backed stand-in
used where no broker is available: a folder of Parquet files with the same
columns.

Event payloads are decoded with the strict codec; records with a null or
undecodable value go to the quarantine. The map topic is keyed by product and
reduced to the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import json_codec as J

VIEWS_TOPIC = "product-views"
ORDERS_TOPIC = "orders"
MAP_TOPIC = "product-category-map"


def decode_key_value(records: DataFrame, key_as: str = "key", value_as: str = "value") -> DataFrame:
    """Keep key and value as UTF-8 text under new names."""
    return records.select(
        F.col("key").cast("string").alias(key_as), F.col("value").cast("string").alias(value_as)
    )


def records_of(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic."""
    return records.where(F.col("topic") == topic)


def _with_payload(records: DataFrame) -> DataFrame:
    return J.with_payload(records.withColumn("value_text", F.col("value").cast("string")), "value_text")


def decode_views(records: DataFrame) -> DataFrame:
    """Good view records with their topic position."""
    decoded = _with_payload(records_of(records, VIEWS_TOPIC))
    return J.select_where(
        decoded, J.view_is_good(F.col("payload")), "partition", "offset", "timestamp", *J.decode_view(F.col("payload"))
    )


def decode_orders(records: DataFrame) -> DataFrame:
    """Good order records with their topic position."""
    decoded = _with_payload(records_of(records, ORDERS_TOPIC))
    return J.select_where(
        decoded, J.order_is_good(F.col("payload")), "partition", "offset", "timestamp", *J.decode_order(F.col("payload"))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """View and order records whose value is missing or cannot be decoded."""
    events = records.where(F.col("topic").isin(VIEWS_TOPIC, ORDERS_TOPIC))
    decoded = _with_payload(events)
    good = F.when(F.col("topic") == VIEWS_TOPIC, J.view_is_good(F.col("payload"))).otherwise(
        J.order_is_good(F.col("payload"))
    )
    return J.select_where(decoded, ~good, "topic", "partition", "offset", "value_text")


def as_views(decoded: DataFrame) -> DataFrame:
    """Decoded view records in the shape of parsed views (nested product and source)."""
    return decoded.select(
        "event",
        "messageid",
        "userid",
        F.when(F.col("productid").isNotNull(), F.struct("productid")).alias("properties"),
        F.when(F.col("source").isNotNull(), F.struct("source")).alias("context"),
    )


def unquote(text):
    """Drop one pair of enclosing double quotes from text of two or more characters."""
    return F.regexp_replace(text, r'(?s)^"(.*)"\z', "$1")


def category_map_from_topic(records: DataFrame) -> DataFrame:
    """Current category of each product from the republished map topic.

    The latest record per key wins: the greatest offset when all of a key's
    records lie in one partition, else the greatest (timestamp, partition,
    offset). A null winning value deletes the product. One aggregation
    computes both candidates, so no per-key window or sort is needed.
    """
    keyed = records_of(records, MAP_TOPIC).where(F.col("key").isNotNull())
    keyed = keyed.select(
        F.col("key").cast("string").alias("productid"),
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value_text"),
    ).withColumn("categoryid", unquote(F.col("value_text")))
    latest = keyed.groupBy("productid").agg(
        F.min("partition").alias("_pmin"),
        F.max("partition").alias("_pmax"),
        F.max(F.struct("offset", "categoryid")).alias("_by_offset"),
        F.max(F.struct("timestamp", "partition", "offset", "categoryid")).alias("_by_time"),
    )
    single = F.col("_pmin") == F.col("_pmax")
    chosen = latest.select(
        "productid",
        F.when(single, F.col("_by_offset.categoryid")).otherwise(F.col("_by_time.categoryid")).alias("categoryid"),
        F.when(single, F.col("_by_offset.offset")).otherwise(F.col("_by_time.offset")).alias("offset"),
    )
    return chosen.where(F.col("categoryid").isNotNull())


def encode_views(views: DataFrame) -> DataFrame:
    """(key, value) records of views: null key, JSON value without null fields."""
    return views.select(
        F.lit(None).cast("binary").alias("key"),
        J.encode_json("event", "messageid", "userid", "properties", "context").alias("value"),
    )


def encode_map(entries: DataFrame, *leading: str) -> DataFrame:
    """(key, value) records of map entries: product key, plain-text category
    value; ``leading`` columns are kept in front."""
    return entries.select(
        *leading,
        F.col("productid").cast("binary").alias("key"),
        F.col("categoryid").cast("binary").alias("value"),
    )


def latest_per_key(log: DataFrame, key: str = "key", position: str = "offset", value: str = "value") -> DataFrame:
    """Reduce a changelog to its latest value per key (greatest position)."""
    latest = log.groupBy(key).agg(F.max_by(F.col(value), F.col(position)).alias(value))
    return latest


KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def kafka_available(spark: SparkSession) -> bool:
    """Whether Spark's Kafka connector is on the session's class path."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(KAFKA_PROVIDER)
        return True
    except Exception:
        return False


def require_kafka(spark: SparkSession) -> None:
    """Fail early, with a clear message, when the Kafka connector is missing."""
    if not kafka_available(spark):
        raise RuntimeError(
            "Spark's Kafka connector is not on the class path; start the session with the "
            "spark-sql-kafka-0-10 package matching the Spark version, or use the file-backed topics."
        )


def write_topic(records: DataFrame, target: str, fmt: str = "parquet", mode: str = "append", **options) -> None:
    """Publish (key, value[, ...]) records.

    ``fmt="kafka"`` writes to the topic named ``target`` through Spark's Kafka
    sink (options such as ``kafka.bootstrap.servers`` pass through);
    ``fmt="parquet"`` appends to the file-backed stand-in folder ``target``.
    """
    if fmt == "kafka":
        require_kafka(records.sparkSession)
        records.write.format("kafka").option("topic", target).options(**options).save()
    else:
        records.write.mode(mode).format(fmt).options(**options).save(target)


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a whole topic as a bounded table (``fmt="kafka"``: ``source`` is the topic)."""
    if fmt == "kafka":
        require_kafka(spark)
        return (
            spark.read.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
    return spark.read.format(fmt).options(**options).load(source)
