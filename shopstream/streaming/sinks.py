"""Idempotent micro-batch sinks and readers of their output.

Every micro-batch is written to its own folder ``<path>/batch_id=<n>``. A
batch whose folder is already committed (it holds ``_SUCCESS``) is skipped,
so a batch replayed after a failure leaves no duplicate. Changelogs keep
every batch; readers reduce them to the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath))


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) if it does not exist; returns it."""
    hpath, fs = file_system(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
    return path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    hpath, fs = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder unless it is already committed."""
    target = batch_folder(path, batch_id)
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.write.mode("overwrite").format(fmt).save(target)


class BatchFolderSink:
    """``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None, fmt: str = "parquet"):
        self.path = path
        self.transform = transform
        self.fmt = fmt

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df) if self.transform else df
        write_batch(out, self.path, batch_id, self.fmt)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All committed batches of a sink folder, with their ``batch_id``.

    When no batch has been written yet (an empty input) and ``schema`` (the
    rows' schema, without ``batch_id``) is given, the result is empty.
    """
    if schema is not None and not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH, F.lit(None).cast("int"))
    return spark.read.parquet(path)


def latest_rows(log: DataFrame, keys: list[str], order: str = BATCH) -> DataFrame:
    """Reduce a changelog to the row with the greatest ``order`` per key."""
    values = [c for c in log.columns if c not in keys and c != order]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current state of a streaming aggregate, read from its checkpoint.

    Uses Spark's state data source: one row per key with its aggregation
    buffer, flattened into key and value columns. Its size follows the
    state, not the number of batches a changelog has accumulated.
    """
    state = spark.read.format("statestore").load(checkpoint)
    keys = [f"key.{f.name}" for f in state.schema["key"].dataType.fields]
    values = [f"value.{f.name}" for f in state.schema["value"].dataType.fields]
    return state.select(*keys, *values)


SNAPSHOTS = ".snapshots"
UPTO = "upto"


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}{SNAPSHOTS}"


def latest_changelog_snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Newest committed compaction of a changelog: (folder, last batch it covers)."""
    root = _snapshot_root(path)
    numbers = sorted(
        (int(c.split("=", 1)[1]) for c in child_names(spark, root) if c.startswith(f"{UPTO}=")), reverse=True
    )
    for number in numbers:
        folder = f"{root}/{UPTO}={number}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder, number
    return None


def latest_state(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Latest row per key of a changelog folder.

    Starts from the newest compaction (see ``compact_changelog``) and reads
    only the batches written after it, so the cost follows the state plus
    recent batches rather than the whole history.
    """
    log = read_batches(spark, path, schema)
    snapshot = latest_changelog_snapshot(spark, path)
    if snapshot is None:
        return latest_rows(log, keys)
    folder, upto = snapshot
    recent = log.where(F.col(BATCH) > upto)
    base = spark.read.parquet(folder).withColumn(BATCH, F.lit(upto).cast(recent.schema[BATCH].dataType))
    return latest_rows(base.unionByName(recent), keys)


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Write the current latest row per key as a compaction of the changelog.

    The compaction lands in ``<path>.snapshots/upto=<last batch>``; nothing
    is deleted, and readers use the newest compaction plus later batches.
    Returns the last batch covered, or None when there are no batches yet.
    """
    if not path_exists(spark, path):
        return None
    last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    target = f"{_snapshot_root(path)}/{UPTO}={last}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        latest_state(spark, path, keys).write.mode("overwrite").parquet(target)
    return last
