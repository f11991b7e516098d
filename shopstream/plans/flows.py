"""Whole flows: from dropped files or topics to the three reports.

The three reports are the top viewed products, the top bought products and
the conversion of the best sellers. They are computed over one snapshot of
their inputs; the shared per-product aggregates (viewers, totals) are
computed once and reused by all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import json_codec as J
from shopstream.operators import orders as O
from shopstream.schemas import INGESTED_ORDER, INGESTED_VIEW
from shopstream.operators import reports as R
from shopstream.operators import views as V
from shopstream.sources import topics as TP
from shopstream.sources.reports import write_report_csv
from shopstream.session import read_in_few_tasks, scratch_dir, shared_dir
from shopstream.sources.tables import read_table
from shopstream.sources.text import declare_table
from shopstream.streaming import feeds as SF
from shopstream.streaming import queries as Q
from shopstream.streaming import sinks as S
from shopstream.streaming.sources import stream_parquet

REPORT_COLUMNS = ["report", "rank", "productid", "category_name", "view_count", "quantity", "conversion_rate"]

def three_reports(viewers: DataFrame, totals: DataFrame, current_map: DataFrame, n: int = R.DEFAULT_N):
    """(top_viewed, top_bought, conversion) from per-product viewers and totals."""
    top_viewed = R.top_viewed(viewers, current_map, n)
    ranked = R.rank_totals(totals, n)
    top_bought = R.label_top(ranked, current_map, n).select("productid", "category_name", "quantity", "rank")
    conversion = R.conversion(ranked, viewers, n)
    return top_viewed, top_bought, conversion


def report_table(top_viewed: DataFrame, top_bought: DataFrame, conversion: DataFrame) -> DataFrame:
    """The three reports in one table; columns a report lacks are null."""
    null_str, null_long, null_dbl = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    viewed = top_viewed.select(F.lit("top_viewed").alias("report"), "rank", "productid", "category_name",
                               "view_count", null_long.alias("quantity"), null_dbl.alias("conversion_rate"))
    bought = top_bought.select(F.lit("top_bought").alias("report"), "rank", "productid", "category_name",
                               null_long.alias("view_count"), "quantity", null_dbl.alias("conversion_rate"))
    conv = conversion.select(F.lit("conversion").alias("report"), "rank", "productid", null_str.alias("category_name"),
                             "view_count", F.col("order_count").alias("quantity"), "conversion_rate")
    return viewed.unionByName(bought).unionByName(conv).select(REPORT_COLUMNS)


def write_reports(out_dir: str, top_viewed: DataFrame, top_bought: DataFrame, conversion: DataFrame) -> None:
    """Each report as one headerless CSV file in its own folder."""
    write_report_csv(top_viewed, f"{out_dir}/top_viewed")
    write_report_csv(top_bought, f"{out_dir}/top_bought")
    write_report_csv(conversion.select("productid", "view_count", "order_count", "conversion_rate"),
                     f"{out_dir}/conversion")


def _publish_reports(viewers: DataFrame, totals: DataFrame, current_map: DataFrame, n: int, out_dir: str) -> DataFrame:
    """Write the three reports and return them as one table, releasing the cached inputs."""
    shared_dir(viewers.sparkSession)
    try:
        reports = three_reports(viewers, totals, current_map, n)
        write_reports(out_dir, *reports)
        return report_table(*reports).checkpoint()
    finally:
        for cached in (viewers, totals, current_map):
            cached.unpersist()


def run_report_flow(
    spark: SparkSession,
    drop_root: str,
    work_dir: str,
    out_dir: str | None = None,
    n: int = R.DEFAULT_N,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
    map_files_per_trigger: int | None = None,
) -> DataFrame:
    """Dropped files to the three reports.

    1. Ingest view, order and map files as streams with quarantine.
    2. Stream the ingested views into view pairs and the ingested orders
       into running product totals, each with its checkpoint.
    3. Compute the three reports over one snapshot of pairs, totals and map,
       write each as one CSV file under ``out_dir`` (by default
       ``<work_dir>/reports``), and return them as one table.
    Running it again after more files land continues every stream from its
    checkpoint.
    """
    SF.store_drop_files(spark, drop_root, work_dir, max_files_per_trigger, archive_dir, map_files_per_trigger)
    # An inbox without files leaves its table folder unwritten; the streams
    # reading the tables need the folders to exist.
    views = stream_parquet(spark, S.ensure_folder(spark, f"{work_dir}/views"), INGESTED_VIEW)
    orders = stream_parquet(spark, S.ensure_folder(spark, f"{work_dir}/orders"), INGESTED_ORDER)
    pair_records = Q.pairs_as_records(views, "drop_file")
    totals_stream = Q.product_totals(orders)
    Q.finish(
        Q.run(pair_records, f"{work_dir}/_checkpoints/view_pairs", path=f"{work_dir}/view_pairs", wait=False),
        Q.run(totals_stream, f"{work_dir}/_checkpoints/product_totals",
              sink=S.BatchFolderSink(f"{work_dir}/product_totals"), output_mode="update", wait=False),
    )

    pairs = Q.records_as_pairs(Q.read_sink(spark, f"{work_dir}/view_pairs", pair_records.schema))
    viewers = V.viewers_from_pairs(pairs).persist()
    totals = S.latest_state(spark, f"{work_dir}/product_totals", ["productid"], totals_stream.schema).persist()
    current_map = SF.read_current_map(spark, work_dir).persist()
    return _publish_reports(viewers, totals, current_map, n, out_dir or f"{work_dir}/reports")


def topic_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = R.DEFAULT_N) -> DataFrame:
    """The three reports from one bounded scan of the three topics.

    Views and orders are the decodable records (retries count again) and
    the map is the map topic reduced to its latest value per product. Each
    report is written as one CSV file under ``out_dir`` (by default a new
    folder under the shared folder).
    """
    out_dir = out_dir or scratch_dir(spark, "topic-reports")
    records = read_table(spark, tables_dir, "topic_records")
    views = TP.as_views(TP.decode_views(records))
    orders = TP.decode_orders(records)
    # Per-product aggregates are bounded by the catalog, not by the events:
    # cached once, each serves two of the three reports without decoding the
    # topics again.
    viewers = V.viewers_per_product(views).persist()
    totals = O.product_totals(orders).persist()
    current_map = TP.category_map_from_topic(records).persist()
    return _publish_reports(viewers, totals, current_map, n, out_dir)


def orders_json_table(spark: SparkSession, orders_dir: str, table: str = "orders_json") -> DataFrame:
    """Declare a SQL table over a folder of order JSON-lines files and query it.

    ``<table>_lines`` is a catalog table of the raw lines; ``table`` is a view
    on it with the order columns, holding the good records only. Spark's own
    JSON source takes numbers for text and text after an object, so the view
    decodes with the strict codec.
    """
    read_in_few_tasks(spark)
    lines = declare_table(spark, f"{table}_lines", "line STRING", "text", orders_dir, {"lineSep": "\n"})
    parsed = J.with_payload(spark.table(lines), "line")
    orders = J.select_where(parsed, J.order_is_good(F.col("payload")), *J.decode_order(F.col("payload")))
    orders.createOrReplaceTempView(table)
    return spark.sql(f"SELECT messageid, event, userid, lineitems, orderid FROM {table}")
