"""Session construction and shared folders.

All jobs expect a session whose time zone is UTC: archive names and landing
times are rendered in UTC. Lineage is cut with ``checkpoint()`` into the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Sketches are small: a task keeps those of this many groups in memory before
    # it sorts its rows instead, which costs more than counting exactly.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000",
    # State of streaming aggregates can grow with the catalog and users;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "shopstream", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"


def read_in_few_tasks(spark: SparkSession) -> None:
    """Let a few tasks list and read many small files.

    Spark starts a task for each listed path, up to 10,000, and counts the opening
    of a file like 4 MB of reading, so a task reads a handful of files, however small.
    Starting so many tasks takes far longer than their work. What the session has
    set itself is kept.
    """
    if spark.conf.get(LISTING_TASKS, "10000") == "10000":
        spark.conf.set(LISTING_TASKS, str(4 * max(8, spark.sparkContext.defaultParallelism)))
    if spark.conf.get(OPEN_COST, None) is None:
        spark.conf.set(OPEN_COST, str(64 * 1024))


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor
    can reach. Only when it is unset (a local session, as in tests) a private
    folder is made once per application under the system temporary directory.
    The folder also becomes the session's checkpoint directory if it has none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_SHARED:
            _LOCAL_SHARED[app] = tempfile.mkdtemp(prefix="shopstream-")
        path = _LOCAL_SHARED[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:") or "://" not in base:
        local = base[len("file:"):] if base.startswith("file:") else base
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    # A distributed file system: a unique child path; writers create it.
    import uuid

    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
