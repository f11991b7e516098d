"""Streams that correct past days, and the recovery of quarantined orders."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import result_sql
from shopstream.sources import topics as TP
from shopstream.streaming import days as DS

from .compare import assert_same_rows, duckdb_rows


def test_hours_are_corrected_by_late_records(spark, data_root, work_dir):
    """Records in three portions that overlap in time, with a restart after each."""
    records = spark.read.parquet(os.path.join(data_root, "sf0.01", "topic_records.parquet"))
    for portion in range(3):
        records.where(F.expr(f"pmod(offset, 3) = {portion}")).write.parquet(f"{work_dir}/source/{portion}.parquet")
        got = DS.run_hourly_activity(spark, f"{work_dir}/source/*.parquet", work_dir)
    views = TP.decode_views(records).where("productid is not null").select(F.date_trunc("hour", "timestamp").alias("hour"), "productid", "userid")
    lines = TP.decode_orders(records).where("userid is not null").select(F.date_trunc("hour", "timestamp").alias("hour"), F.inline("lineitems"))
    viewed = views.groupBy("hour", "productid").agg((F.countDistinct("userid") + F.max(F.col("userid").isNull().cast("int"))).alias("v"))
    sold = lines.where("productid is not null").groupBy("hour", "productid").agg(F.sum(F.coalesce(F.col("quantity").cast("long"), F.lit(0))).alias("q"))
    want = viewed.join(sold, ["hour", "productid"], "full").select("hour", "productid", F.coalesce("v", F.lit(0)), F.coalesce("q", F.lit(0)))
    assert_same_rows(got.collect(), want.collect())


@pytest.mark.parametrize("order", ["seq", "pmod(seq * 7919, 1000003)"])
def test_abandoned_views_in_portions(spark, data_root, work_dir, order):
    """The result does not depend on the split: in order of arrival, and with everything late."""
    folder = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{folder}/timed_events.parquet").withColumn("_at", F.expr(f"ntile(4) over (order by {order})"))
    for portion in range(1, 5):
        events.where(f"_at = {portion}").drop("_at").write.parquet(f"{work_dir}/source/{portion}.parquet")
        got = DS.run_abandoned_views(spark, f"{work_dir}/source/*.parquet", work_dir)
    assert_same_rows(got.collect(), duckdb_rows(folder, result_sql("abandoned_views")))
