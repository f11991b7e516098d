"""Text lines, tab-separated count files and SQL tables over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Options that make tab-separated text round-trip any token exactly: quote
# with '"' and escape a quote by doubling it, keep surrounding white space.
TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line (column ``value``)."""
    return spark.read.text(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as tab-separated part files."""
    df.write.mode(mode).options(**TSV_OPTIONS).csv(path)


def _options_sql(options: dict[str, str]) -> str:
    def quote(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{quote(k)} {quote(v)}" for k, v in options.items())


def _location_sql(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, name: str, ddl: str, fmt: str, path: str, options: dict[str, str]) -> str:
    """Declare (or re-declare) an external catalog table over files.

    Dropping an external table removes only its catalog entry, never files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING {fmt} "
        f"OPTIONS ({_options_sql(options)}) LOCATION {_location_sql(path)}"
    )
    return name


def declare_tsv_table(spark: SparkSession, name: str, ddl: str, path: str) -> str:
    """Declare a SQL table over tab-separated files."""
    return declare_table(spark, name, ddl, "csv", path, TSV_OPTIONS)
