"""Streaming transformations and the jobs that run them to completion.

Stateless steps (view pairs) run in append mode. Running aggregates (user
baskets, product totals, distinct viewers) run in update mode: every
micro-batch emits the keys whose value changed, and their state lives in the
state store, checkpointed with the source positions. The baskets and the
product totals are two independent aggregates over order lines, so each line
is added to each total exactly once, whatever the micro-batch split.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import orders as O
from shopstream.operators import views as V
from shopstream.schemas import PARSED_ORDER, PARSED_VIEW
from shopstream.sources.topics import require_kafka
from shopstream.streaming import sinks as S
from shopstream.streaming.archive import ArchiveListener, archive_consumed
from shopstream.streaming.sources import stream_parquet

DEFAULT_INTERVAL = "60 seconds"


def view_pairs(views: DataFrame) -> DataFrame:
    """(productid, userid, drop_file) per view; no state."""
    return views.select(
        F.col("properties.productid").alias("productid"), F.col("userid"), F.col("drop_file")
    )


def pairs_as_records(pairs: DataFrame, *extra: str) -> DataFrame:
    """View pairs as topic records keyed by product: key = product id, value =
    user id, both UTF-8 (null stays null); ``extra`` columns are kept."""
    return pairs.select(
        F.col("productid").cast("binary").alias("key"), F.col("userid").cast("binary").alias("value"), *extra
    )


def records_as_pairs(records: DataFrame, *extra: str) -> DataFrame:
    """(productid, userid) decoded from view-pair records."""
    return records.select(
        F.col("key").cast("string").alias("productid"), F.col("value").cast("string").alias("userid"), *extra
    )


def user_baskets(orders: DataFrame) -> DataFrame:
    """Running units per (user, product)."""
    return O.valid_lines(orders).groupBy("userid", "productid").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )


def product_totals(orders: DataFrame) -> DataFrame:
    """Running units per product."""
    return O.totals_from_lines(O.valid_lines(orders))


def distinct_viewers(views: DataFrame) -> DataFrame:
    """Running distinct viewers per product; seen pairs are kept in state."""
    pairs = V.view_pairs(views).dropDuplicates(["productid", "userid"])
    return pairs.groupBy("productid").agg(F.count(F.lit(1)).alias("view_count"))


WRITER = ".writer"


def _refuse_foreign_batches(spark: SparkSession, folder: str | None, checkpoint: str) -> None:
    """Stop a query from writing where another one has committed batches.

    Batches are numbered from 0 by each checkpoint, and a sink skips numbers
    that it finds committed; the new query's rows would be lost. So the output
    folder and the checkpoint that writes to it share a mark beside them, made on
    the first run. A checkpoint with another mark or without history is refused.
    """
    if not folder:
        return
    marks, own = (set(S.child_names(spark, f"{path.rstrip('/')}{WRITER}")) for path in (folder, checkpoint))
    new = not S.path_exists(spark, f"{checkpoint}/metadata")
    batches = S.child_names(spark, f"{folder}/_spark_metadata") + [n for n in S.child_names(spark, folder) if "=" in n]
    if batches and (new or marks and not marks & own):
        raise ValueError(f"{folder} holds batches of another query; use its checkpoint or a new folder")
    if not marks & own:
        mark = min(own, default=uuid.uuid4().hex)
        for path in (folder, checkpoint):
            S.ensure_folder(spark, f"{path.rstrip('/')}{WRITER}/{mark}")


def run(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    path: str | None = None,
    fmt: str = "parquet",
    continuous: bool = False,
    interval: str = DEFAULT_INTERVAL,
    name: str | None = None,
    wait: bool = True,
    options: dict[str, str] | None = None,
    archive_dir: str | None = None,
):
    """Start a streaming query with its own checkpoint.

    By default it processes everything available and stops (``availableNow``);
    with ``wait=False`` it returns at once, for ``finish`` to wait on together
    with other queries. With ``continuous=True`` it polls every ``interval``
    and the running query is returned. ``sink`` is a ``foreachBatch`` function; without it the rows
    go to Spark's file sink at ``path``, which commits each batch exactly once,
    or with ``fmt="kafka"`` to the topic named ``path`` (key and value
    columns). ``options`` go to the writer, such as ``kafka.bootstrap.servers``.
    With ``archive_dir``, the files of a file stream move there once their batch
    is committed; after ``wait=False``, call ``archive_consumed`` yourself.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    writer = writer.options(**(options or {}))
    if sink is not None:
        _refuse_foreign_batches(stream.sparkSession, getattr(sink, "path", None), checkpoint)
        writer = writer.foreachBatch(sink)
    elif fmt == "kafka":
        require_kafka(stream.sparkSession)
        writer = writer.format("kafka").option("topic", path)
    else:
        _refuse_foreign_batches(stream.sparkSession, path, checkpoint)
        writer = writer.format(fmt).option("path", path)
    spark = stream.sparkSession
    query = writer.start()
    if continuous and archive_dir:
        spark.streams.addListener(ArchiveListener(spark, str(query.id), checkpoint, archive_dir))
    if continuous or not wait:
        return query
    finish(query)
    if archive_dir:
        archive_consumed(spark, checkpoint, archive_dir)
    return query


def finish(*queries):
    """Wait until every query has processed its available input; raise the
    first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return list(queries)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file sink; empty when it has written nothing yet."""
    if not S.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _folders(work_dir: str, name: str) -> tuple[str, str]:
    root = work_dir.rstrip("/")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def run_view_pairs(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream parsed views into the view-pairs topic folder (records keyed by
    product); returns all pairs published so far."""
    out, checkpoint = _folders(work_dir, "view_pairs")
    stream = stream_parquet(spark, source, PARSED_VIEW, max_files_per_trigger)
    records = pairs_as_records(view_pairs(stream), "drop_file")
    run(records, checkpoint, path=out)
    return records_as_pairs(read_sink(spark, out, records.schema), "drop_file")


def _run_changelog(
    spark: SparkSession,
    stream: DataFrame,
    work_dir: str,
    name: str,
    keys: list[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    out, checkpoint = _folders(work_dir, name)
    schema = (transform(stream) if transform else stream).schema
    run(stream, checkpoint, sink=S.BatchFolderSink(out, transform), output_mode="update")
    return S.latest_state(spark, out, keys, schema)


def run_user_baskets(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream parsed orders into per-(user, product) units; returns the final state."""
    stream = stream_parquet(spark, source, PARSED_ORDER, max_files_per_trigger)
    return _run_changelog(spark, user_baskets(stream), work_dir, "user_baskets", ["userid", "productid"])


def run_product_totals(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream parsed orders into per-product units; returns the final state.

    Run it again with the same ``work_dir`` after new files land and it
    continues from its checkpoint: no line is counted twice or missed.
    """
    stream = stream_parquet(spark, source, PARSED_ORDER, max_files_per_trigger)
    return _run_changelog(spark, product_totals(stream), work_dir, "product_totals", ["productid"])


def totals_as_records(totals: DataFrame) -> DataFrame:
    """Totals as topic records: product key, decimal-text total value."""
    return totals.select(
        F.col("productid").cast("binary").alias("key"),
        F.col("quantity").cast("string").cast("binary").alias("value"),
    )


def run_publish_totals(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Publish running product totals as a keyed changelog of decimal text.

    Every micro-batch appends one record per changed product to the totals
    topic folder; the result is that changelog read back, latest per key.
    """
    stream = stream_parquet(spark, source, PARSED_ORDER, max_files_per_trigger)
    return _run_changelog(spark, product_totals(stream), work_dir, "totals_topic", ["key"], totals_as_records)


def run_distinct_viewers(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream parsed views into distinct viewers per product; returns the final state."""
    stream = stream_parquet(spark, source, PARSED_VIEW, max_files_per_trigger)
    return _run_changelog(spark, distinct_viewers(stream), work_dir, "distinct_viewers", ["productid"])
