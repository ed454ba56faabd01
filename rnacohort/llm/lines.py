"""Removal of boilerplate lines that many sites share.

Each distinct line keeps a HyperLogLog sketch of the sites it occurs on.
Sketches merge by aggregation, so a line on every page of the corpus costs one
small row per task, not one row per page. Only lines whose estimate lies too
close to the threshold for the sketch to decide get an exact distinct count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

MIN_SITES = 5
#: Shorter lines ("Yes.", "}") recur by chance: they also need so many occurrences for each site that a line must be on.
MIN_CHARS, SHORT_REPEATS = 16, 2
SKETCH_LOG2 = 12
#: Estimates within so many standard errors of the threshold are counted exactly.
SURE_ERRORS = 4
#: Up to so many shared lines (one hash each) are sent to every task; more are joined by shuffle.
BROADCAST_LINES = 500_000


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def line_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
               min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc, text_key, pos, line, short, site)`` for every line that is not empty; ``line`` is a hash.

    White space around a line does not count. Lines under ``min_chars`` are ``short``. ``text_key`` tells rows apart that share an id.
    """
    lines = docs.select(F.col(id_col).alias("doc"), _text_key(F.col(text_col)).alias("text_key"),
                        F.col(site_col).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("pos", "content"))
    content = F.btrim("content", F.lit(" \t\r"))
    return lines.where(content != "").select(
        "doc", "text_key", "pos", F.xxhash64(content).alias("line"), (F.length(content) < min_chars).alias("short"), "site")


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_log2: int = SKETCH_LOG2) -> DataFrame:
    """``(line)`` for the lines found on at least ``min_sites`` distinct sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(sketch_log2))).alias("sites"))
    margin = max(1.0, SURE_ERRORS * 1.04 / math.sqrt(2 ** sketch_log2) * min_sites)
    known = materialize(lines.sparkSession, spread.where(F.col("sites") >= min_sites - margin), "line_spread")
    near = known.where(F.col("sites") <= min_sites + margin).select("line")
    if near.count() <= BROADCAST_LINES:
        near = F.broadcast(near)
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return known.where(F.col("sites") > min_sites + margin).select("line").unionByName(exact.select("line"))


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(t: str | None, positions) -> str | None:
        if t is None or positions is None:
            return None
        drop = set(positions)
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in drop)

    return pd.Series([cut(t, g) for t, g in zip(text, gone, strict=True)], dtype=object)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source", min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites share, and a column ``lines_removed``.

    The first occurrence of each line, by id and position, stays, so no content
    leaves the corpus altogether. Lines under ``min_chars`` go only if they occur
    ``SHORT_REPEATS`` times ``min_sites`` or more often. Every row stays: a text made of boilerplate
    becomes empty, a null text stays null. Rows without a site add nothing to a
    line's spread but lose shared lines too. Equal rows are treated equally.
    """
    lines = materialize(spark, line_table(docs, id_col, text_col, site_col, min_chars), "lines")
    at = F.struct("doc", "text_key", "pos")
    shared = materialize(spark, shared_lines(lines, min_sites), "shared_lines")
    few = shared.count() <= BROADCAST_LINES
    small = F.broadcast if few else lambda table: table
    hits = lines.join(small(shared), "line")
    first = hits.groupBy("line").agg(F.min(at).alias("first"), F.bool_or("short").alias("brief"), F.count("*").alias("found")).where(
        ~F.col("brief") | (F.col("found") >= SHORT_REPEATS * min_sites))
    gone = (hits.join(small(first), "line").where(at != F.col("first")).groupBy("doc", "text_key")
            .agg(F.collect_set("pos").alias("gone")).withColumnRenamed("text_key", "gone_key"))
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["doc"]) & (_text_key(docs[text_col]) == gone["gone_key"]), "left")
    cut = _without_lines(F.when(gone["gone"].isNotNull(), docs[text_col]), gone["gone"])
    return joined.select(
        *[F.when(gone["gone"].isNull(), docs[c]).otherwise(cut).alias(c) if c == text_col else docs[c]
          for c in docs.columns if c != "lines_removed"],
        F.when(gone["gone"].isNull(), 0).otherwise(F.size(gone["gone"])).alias("lines_removed"))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of a table folder with cross-site boilerplate lines removed."""
    return remove_shared_lines(spark, spark.read.parquet(table_path(tables, "documents")))
