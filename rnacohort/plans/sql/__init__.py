"""DuckDB SQL stating what each query with a fully specified result returns.

One file per query, named after it.  The tables are referenced by their
input names (``gene_counts``, ``donors``, ...), so the SQL runs over views of
the same Parquet files the Spark jobs read; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
