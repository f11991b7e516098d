"""Recover quarantined order lines whose only fault is a number in quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import json_codec as J
from shopstream.streaming import sinks as S

KEY = ["drop_file", "line_no"]


def recover_lines(quarantined: DataFrame, files: DataFrame) -> DataFrame:
    """Orders from quarantined order lines that are good once quoted numbers count as numbers.

    ``files`` (drop_file, dropped_at, archived_as) gives their landing time and archive name.
    """
    parsed = J.with_payload(quarantined.where("record_type = 'order'"), "line")
    orders = J.select_where(parsed, J.unquoted_order_is_good(F.col("payload")), *KEY, *J.decode_unquoted_order(F.col("payload")))
    return orders.join(files.select("drop_file", "archived_as", "dropped_at"), "drop_file")


def _recovered_batch(batch_id: int) -> int:
    """Number under which the orders table holds what was recovered from a batch: -1, -2 and so on."""
    return -1 - batch_id


def recover_quarantined_orders(spark: SparkSession, work_dir: str) -> int:
    """Append recovered orders to the orders table of the file ingest in ``work_dir``.

    Each quarantined batch is taken once, also if this runs again or was
    stopped half-way. Returns the number of batches taken.
    """
    quarantine, orders, audit = (f"{work_dir}/{name}" for name in ("quarantine/orders", "orders", "audit/orders"))
    taken = 0
    for name in S.child_names(spark, quarantine):
        if not name.startswith(f"{S.BATCH}="):
            continue
        batch_id = int(name.split("=", 1)[1])
        target = S.batch_folder(orders, _recovered_batch(batch_id))
        # The audit is written last, so a batch that has one is complete.
        if S.path_exists(spark, f"{target}/_SUCCESS") or not S.path_exists(spark, f"{S.batch_folder(audit, batch_id)}/_SUCCESS"):
            continue
        recovered = recover_lines(*(spark.read.parquet(S.batch_folder(path, batch_id)) for path in (quarantine, audit)))
        S.write_batch(recovered, orders, _recovered_batch(batch_id))
        taken += 1
    return taken


def recovered_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rows of the orders table that were recovered from the quarantine."""
    return spark.read.parquet(f"{work_dir}/orders").where(F.col(S.BATCH) < 0).drop(S.BATCH)


def quarantined_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """Order lines that are still in quarantine: all that were set aside and not recovered."""
    set_aside = spark.read.parquet(f"{work_dir}/quarantine/orders").drop(S.BATCH)
    return set_aside.join(recovered_orders(spark, work_dir).select(*KEY), KEY, "left_anti")
