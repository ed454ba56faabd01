"""Helpers that compare a Spark job's result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("gene_counts", "specimen_meta", "assay_meta", "qc_metrics", "donors", "true_ages", "apoe_calls",
          "sample_exclusions", "gene_annotation", "gene_panel", "de_results", "artifacts")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-row copy)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    return ("s", v)


def normalized(rows, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(columns))
                   for r in rows), key=repr)


def compare(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    """``(equal, message)`` comparing the Spark result with the SQL result as multisets."""
    cols, expected = duckdb_rows(base_dir, sql)
    if sorted(spark_df.columns) != sorted(cols):
        return False, f"columns differ: spark={spark_df.columns} sql={cols}"
    got = normalized(spark_df.select(*cols).collect(), cols)
    want = normalized(expected, cols)
    if got == want:
        return True, f"{len(got)} rows equal"
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"spark {len(got)} rows vs sql {len(want)}; extra {extra}; missing {missing}"
