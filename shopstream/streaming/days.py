"""Streams whose results for past days can still change, without running state.

Micro-batches file their rows by day. A batch reads back only the days that it
touches, merges them with what it brought, and emits the results that changed.
So a late record corrects an old result however old it is, nothing is kept in
memory for days long past, and a batch that runs again replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.visits import ORDER, VIEW
from shopstream.sources import topics as TP
from shopstream.streaming import sinks as S
from shopstream.streaming.queries import run
from shopstream.streaming.sources import stream_parquet, stream_topic

DAY = "day"
TIMED_EVENT = """seq bigint, event string, event_time timestamp, userid string, productid string, source string,
    lineitems array<struct<productid: string, quantity: int>>"""
REPORT = "seq bigint, userid string, productid string, source string, viewed_at timestamp, abandoned boolean"
OPEN_FOR = dt.timedelta(hours=24)


class DayStore:
    """Rows of all micro-batches under ``<path>/day=<date>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def put(self, rows: DataFrame, time: str, batch_id: int) -> None:
        """File the rows of a batch by the day of their column ``time``."""
        filed = rows.withColumn(DAY, F.to_date(time)).withColumn(S.BATCH, F.lit(batch_id))
        writer = filed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY, S.BATCH).parquet(self.path)

    def read(self, days: Iterable[dt.date], upto: int) -> DataFrame:
        """Rows of the given days from the batches up to ``upto``."""
        folders = [f"{self.path}/{DAY}={day}" for day in sorted(set(days))]
        folders = [folder for folder in folders if S.path_exists(self.spark, folder)]
        schema = f"{self.schema}, {DAY} date, {S.BATCH} int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).where(F.col(S.BATCH) <= upto)


def _days(rows: DataFrame, time: str) -> set[dt.date]:
    """The days that a batch touches."""
    return {row[0] for row in rows.select(F.to_date(time)).distinct().collect()}


def hour_parts(records: DataFrame) -> DataFrame:
    """Mergeable part results of topic records: each hour's viewers and units per product."""
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    views = TP.decode_views(records).select(hour, "productid", "userid").distinct()
    lines = TP.decode_orders(records).where("userid is not null").select(hour, F.explode("lineitems").alias("item"))
    units = lines.groupBy("hour", F.col("item.productid").alias("productid")).agg(
        F.sum(F.coalesce(F.col("item.quantity").cast("bigint"), F.lit(0))).alias("quantity")
    )
    parts = views.withColumns({"viewed": F.lit(True), "quantity": F.lit(0).cast("bigint")}).unionByName(
        units.withColumns({"viewed": F.lit(False), "userid": F.lit(None).cast("string")})
    )
    return parts.where("productid is not null")


def merge_hours(parts: DataFrame) -> DataFrame:
    """(hour, productid, view_count, quantity) from part results; a null user counts as one viewer."""
    users = parts.groupBy("hour", "productid", "userid", "viewed").agg(F.sum("quantity").alias("quantity"))
    return users.groupBy("hour", "productid").agg(F.count(F.when(F.col("viewed"), 1)).alias("view_count"), F.sum("quantity").alias("quantity"))


class HourlyActivitySink:
    """``foreachBatch`` function that emits every hour and product that a batch changed to ``path``."""

    def __init__(self, path: str, parts_path: str):
        self.path, self.parts_path = path, parts_path

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        store = DayStore(records.sparkSession, self.parts_path, "hour timestamp, productid string, userid string, viewed boolean, quantity bigint")
        store.put(hour_parts(records), "hour", batch_id)
        stored = store.read(_days(records, "timestamp"), batch_id)
        changed = stored.where(F.col(S.BATCH) == batch_id).select("hour", "productid").distinct()
        S.write_batch(merge_hours(stored.join(changed, ["hour", "productid"], "left_semi")), self.path, batch_id)


def run_hourly_activity(
    spark: SparkSession, topic_source: str, work_dir: str, fmt: str = "parquet", max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    """Stream topic records into viewers and units per product and hour; returns the current hours.

    Run it again with the same ``work_dir`` to go on with new records.
    """
    out = f"{work_dir}/hourly_activity"
    run(stream_topic(spark, topic_source, fmt, max_files_per_trigger, **options), f"{work_dir}/_checkpoints/hourly_activity",
        sink=HourlyActivitySink(out, f"{work_dir}/hourly_parts"))
    return S.latest_state(spark, out, ["hour", "productid"], "hour timestamp, productid string, view_count bigint, quantity bigint")


def next_order(views: DataFrame, orders: DataFrame) -> DataFrame:
    """``views`` with ``next_order``: when the user next ordered the product, at ``viewed_at`` or later.

    Both are read in time order with a running minimum, so a view never meets more than one order.
    """
    following = Window.partitionBy("userid", "productid").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = views.withColumn("at", F.col("viewed_at")).unionByName(
        orders.select("userid", "productid", F.col("ordered_at").alias("at"), "ordered_at"), allowMissingColumns=True
    )
    return both.withColumn("next_order", F.min("ordered_at").over(following)).where("seq is not null").drop("at", "ordered_at")


def _converted() -> Column:
    return F.coalesce(F.col("next_order") <= F.col("viewed_at") + F.lit(OPEN_FOR), F.lit(False))


class AbandonedViewsSink:
    """``foreachBatch`` function that reports views without a purchase within a day to ``path``.

    A view is reported once its day is over, and withdrawn if a late order
    converts it. The newest event seen so far tells the time.
    """

    def __init__(self, path: str, work_dir: str):
        self.path, self.work_dir = path, work_dir

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        known = events.where("userid is not null")
        views = known.where((F.col("event") == VIEW) & F.col("productid").isNotNull()).select(
            "seq", "userid", "productid", "source", F.col("event_time").alias("viewed_at"))
        orders = known.where(F.col("event") == ORDER).select("userid", F.explode("lineitems.productid").alias("productid"),
                                                             F.col("event_time").alias("ordered_at")).where("productid is not null").distinct()
        newest = events.agg(F.max("event_time")).first()[0]
        before = self._clock(spark, batch_id - 1)
        now = max((time for time in (newest, before) if time is not None), default=None)
        clock = spark.createDataFrame([(now,)], "now timestamp")
        clock.coalesce(1).write.mode("overwrite").parquet(S.batch_folder(f"{self.work_dir}/clock", batch_id))
        if newest is None:
            return

        view_store = DayStore(spark, f"{self.work_dir}/views", "seq bigint, userid string, productid string, source string, viewed_at timestamp")
        order_store = DayStore(spark, f"{self.work_dir}/orders", "userid string, productid string, ordered_at timestamp")
        reports = DayStore(spark, self.path, REPORT)
        view_store.put(views, "viewed_at", batch_id)
        order_store.put(orders, "ordered_at", batch_id)

        # Views whose day ended since the last batch, and those that came after theirs had.
        viewed, ordered = _days(views, "viewed_at"), _days(orders, "ordered_at")
        over = now - OPEN_FOR
        was_over = before - OPEN_FOR if before else None
        first = was_over.date() if was_over else min(viewed, default=over.date())
        days = viewed | {first + dt.timedelta(days=i) for i in range((over.date() - first).days + 1)}
        fresh = F.lit(True) if was_over is None else (F.col("viewed_at") > F.lit(was_over)) | (F.col(S.BATCH) == batch_id)
        ended = view_store.read(days, batch_id).where((F.col("viewed_at") <= F.lit(over)) & fresh).drop(DAY, S.BATCH)
        bought = order_store.read(days | {day + dt.timedelta(days=1) for day in days}, batch_id).drop(DAY, S.BATCH)
        abandoned = next_order(ended, bought).where(~_converted()).withColumn("abandoned", F.lit(True))

        # Reported views that an order of this batch converts after all.
        reported = reports.read(ordered | {day - dt.timedelta(days=1) for day in ordered}, batch_id - 1).where("abandoned")
        withdrawn = next_order(reported.drop("abandoned", DAY, S.BATCH), orders).where(_converted()).withColumn("abandoned", F.lit(False))
        reports.put(abandoned.unionByName(withdrawn).drop("next_order"), "viewed_at", batch_id)

    def _clock(self, spark: SparkSession, batch_id: int) -> dt.datetime | None:
        folder = S.batch_folder(f"{self.work_dir}/clock", batch_id)
        return spark.read.parquet(folder).first()[0] if S.path_exists(spark, f"{folder}/_SUCCESS") else None


def run_abandoned_views(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream timed events into reports of abandoned views; returns those that stand.

    Run it again with the same ``work_dir`` to go on with new events.
    """
    out = f"{work_dir}/abandoned_views"
    run(stream_parquet(spark, source, spark.createDataFrame([], TIMED_EVENT).schema, max_files_per_trigger),
        f"{work_dir}/_checkpoints/abandoned_views", sink=AbandonedViewsSink(out, f"{work_dir}/abandoned_parts"))
    log = S.read_batches(spark, out, REPORT).drop(DAY)
    return S.latest_rows(log, ["seq"]).where("abandoned").drop("abandoned")
