"""Reading the feed's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Only the columns a job selects are read (column pruning happens in the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly the table ``name``.

    A streaming file source needs a folder or a glob; a table stored as one
    file is addressed by a glob whose last character is a one-letter class.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
