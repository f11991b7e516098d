"""End-to-end jobs: each takes a session and a folder of tables and returns
its result as a DataFrame (nothing is collected to the driver).

``result_sql(name)`` returns the SQL text that states a job's result over
the same tables, where one exists; tests compare the job against it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """SQL (DuckDB dialect, tables as views by name) stating a job's result."""
    path = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def result_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
