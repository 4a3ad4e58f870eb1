"""DuckDB statements that state what each query returns.

Each ``<query>.sql`` file beside the plan modules computes the query's result, with its default
parameters, over the input tables registered as views under their own names. They are written
independently of the Spark plans, so the test suite can compare the two on real tables.
"""

from __future__ import annotations

from importlib import resources


def spec_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files(__package__)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def spec_sql(name: str) -> str:
    """The SQL statement of query ``name``."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
