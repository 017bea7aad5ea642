"""DuckDB statements stating, independently of Spark, what queries return.

Each file is named after the query it describes and reads the input tables
as views under their own names. The statements live beside the code of
their queries: ``operators/sql``, ``plans/sql`` and ``streaming/sql``.
Tests run them next to the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("entityflow.operators.sql", "entityflow.plans.sql", "entityflow.streaming.sql")


def _files():
    for package in PACKAGES:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                yield path


def reference_sql(name: str) -> str | None:
    """The statement for query ``name``, or None when the query has none."""
    for path in _files():
        if path.name == f"{name}.sql":
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _files())
