"""DuckDB SQL that states, independently of Spark, what several jobs return.

Each `NAME.sql` reads the tables as views named after them (conn_records,
conn_partial) and returns the same rows as the job of the same name; the test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of `NAME.sql`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
