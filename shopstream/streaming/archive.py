"""Move consumed drop files out of the inbox, each under its stamped archive name.

A file leaves the inbox only once the micro-batch that read it is committed.
Which files those are comes from the stream's own checkpoint: the last
committed batch names the source position it reached, and the file source's
log lists the files up to there, files without lines included. Moving is safe
to repeat, so a run that was stopped half-way is finished by the next one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from shopstream.functions.naming import archive_name, base_name
from shopstream.session import read_in_few_tasks
from shopstream.sources.drops import LINE_SEPARATOR, drop_file_label
from shopstream.streaming import sinks as S

DONE = "archived"


def stamped_name(drop_file: Column, landed: Column) -> Column:
    """``orders_20260301_000000.json`` becomes ``orders_<landing time>.json``."""
    name = base_name(drop_file)
    return archive_name(F.regexp_extract(name, "^[^_.]*_", 0), landed, F.regexp_extract(name, r"\.[^.]*$", 0))


def _last_number(names: list[str]) -> int:
    return max((int(name) for name in names if name.isdigit()), default=-1)


def archive_consumed(spark: SparkSession, checkpoint: str, archive_dir: str) -> int:
    """Move the files of all committed batches of a file stream to the archive.

    A file lands at ``<archive_dir>/<its folder>/<its old name>/<stamped name>``:
    the old name keeps files apart that landed in the same second. A file that
    was written anew since it was read stays in the inbox: its content is not stored.
    Returns how many files were moved.
    """
    committed = _last_number(S.child_names(spark, f"{checkpoint}/commits"))
    if committed < 0:
        return 0
    position = spark.read.schema("logOffset long").json(f"{checkpoint}/offsets/{committed}")
    reached = position.agg(F.max("logOffset")).first()[0]
    done = _last_number(S.child_names(spark, f"{checkpoint}/{DONE}"))
    if reached is None or reached <= done:
        return 0
    log = spark.read.schema("path string, timestamp long, batchId long").json(f"{checkpoint}/sources/0")
    drop_file = drop_file_label(F.col("path"))
    files = log.where(F.col("batchId").between(done + 1, reached)).distinct().select(
        "path", "timestamp", F.concat_ws("/", drop_file, stamped_name(drop_file, F.timestamp_millis("timestamp"))).alias("target")
    )
    archive_path, fs = S.file_system(spark, archive_dir)
    mounted = F.col("path").startswith("file:") if fs.getScheme() == "file" else F.lit(False)
    move = _mover(archive_path.toUri().getPath())
    moved = files.where(mounted).mapInArrow(move, "moved long").agg(F.sum("moved")).first()[0] or 0
    for file in files.where(~mounted).toLocalIterator():
        moved += _move(spark, file.path, file.timestamp, f"{archive_dir}/{file.target}")
    marker, fs = S.file_system(spark, f"{checkpoint}/{DONE}/{reached}")
    fs.create(marker, True).close()
    return moved


def _mover(archive_dir: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Move files of a mounted file system, where every task can rename them.

    As with ``_move``, a file stays that has left the inbox or was written anew.
    """

    def move(batches):
        for batch in batches:
            moved = 0
            for file in batch.to_pylist():
                source, target = unquote(urlsplit(file["path"]).path), f"{archive_dir}/{file['target']}"
                try:
                    if os.stat(source).st_mtime_ns // 1_000_000 != file["timestamp"]:
                        continue
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    # A checksum that Hadoop keeps beside a file goes first: it must not meet a later file of that name.
                    checksum, name = os.path.split(source)
                    if os.path.exists(f"{checksum}/.{name}.crc"):
                        os.rename(f"{checksum}/.{name}.crc", "{}/.{}.crc".format(*os.path.split(target)))
                    os.rename(source, target)
                except FileNotFoundError:
                    continue
                moved += 1
            yield pa.RecordBatch.from_pydict({"moved": [moved]})

    return move


def _move(spark: SparkSession, encoded: str, landed_ms: int, target: str) -> bool:
    """Move one file unless it has left the inbox or was written anew."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(encoded))
    target_path, fs = S.file_system(spark, target)
    if not fs.exists(source) or fs.getFileStatus(source).getModificationTime() != landed_ms:
        return False
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source, target_path):
        raise OSError(f"could not move {encoded} to {target}")
    return True


class ArchiveListener(StreamingQueryListener):
    """Archives the files of a running query after each of its batches."""

    def __init__(self, spark: SparkSession, query_id: str, checkpoint: str, archive_dir: str):
        self.spark = spark
        self.query_id = query_id
        self.checkpoint = checkpoint
        self.archive_dir = archive_dir

    def _archive(self, event) -> None:
        if str(event.id) == self.query_id:
            archive_consumed(self.spark, self.checkpoint, self.archive_dir)

    def onQueryStarted(self, event) -> None:
        """Nothing is committed yet."""

    def onQueryProgress(self, event) -> None:
        if str(event.progress.id) == self.query_id:
            archive_consumed(self.spark, self.checkpoint, self.archive_dir)

    def onQueryIdle(self, event) -> None:
        self._archive(event)

    def onQueryTerminated(self, event) -> None:
        self._archive(event)


def read_archived(spark: SparkSession, archive_dir: str) -> DataFrame:
    """(drop_file, archived_as, archive_path, line_count) of every archived file
    with a line, as read back from the archive."""
    read_in_few_tasks(spark)
    lines = spark.read.text(archive_dir, lineSep=LINE_SEPARATOR, recursiveFileLookup=True)
    counts = lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("line_count"))
    decoded = counts.select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("archive_path"), "line_count")
    parts = F.split("archive_path", "/")
    return decoded.select(
        F.concat_ws("/", F.element_at(parts, -3), F.element_at(parts, -2)).alias("drop_file"),
        F.element_at(parts, -1).alias("archived_as"),
        "archive_path",
        "line_count",
    )
