"""Removal of low-quality documents, judged by their text and by their site.

A logistic model reads the text. Its verdicts, summed by site and by section of
a site, show how much junk each holds; sparse sections are shrunk towards their
site and sparse sites towards the whole corpus, by as much as the spread between
groups warrants (empirical Bayes). A document's final odds are those of its text,
moved by its section's rate against the corpus rate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

#: Labelled documents the text model is fitted on, at most.
MAX_LABELLED = 200_000
#: Documents at least this likely to be junk are rejected.
REJECT_AT = 0.5
#: Bounds of the pseudo-count that a group's parent is worth.
_PRIOR_DOCS = (1.0, 1e6)
_SYMBOLS = np.frombuffer(b"#$%&*|~<>{}[]\\^_=+@", np.uint8)
_STOPS = np.frombuffer(b".,;:!?", np.uint8)


def text_features(text: str | None) -> list[float]:
    """Shape of a text: its length, character classes, word forms and repetition. All 0 for null and blank texts."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * 14
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    letters = upper + lower + counts[128:].sum() / 2
    lines = [x for x in raw.split(b"\n") if x.strip()]
    distinct = len(set(words))
    n = len(words)
    return [
        float(np.log1p(n)), float(upper / max(1, upper + lower)), float(digits / len(raw)),
        float(np.sqrt(counts[_SYMBOLS].sum() / n)), float(np.sqrt(counts[33] / n)), float(counts[_STOPS].sum() / n),
        float(np.sqrt(counts[124] / n)), float(letters / len(raw)), len(raw) / n / 10.0,
        distinct / n, float(np.log1p(n) - np.log1p(distinct)), len(set(lines)) / len(lines),
        min(5.0, len(lines) / n * 10), float(n < 5),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts], dtype=object)


def fit_text_model(judged: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[float], float]:
    """Weights and intercept of junk against good from ``(id, features, junk)``.

    With labels of one kind only, or none, nothing can be learned and all weights are 0.
    """
    sample = judged.orderBy(F.xxhash64("id"), "junk").limit(max_labelled)
    kinds = sample.select("junk").distinct().count()
    if kinds < 2:
        return [0.0] * 14, 0.0
    model = LogisticRegression(featuresCol="vector", labelCol="junk", regParam=1e-3).fit(
        sample.select(array_to_vector("features").alias("vector"), F.col("junk").cast("double")))
    return model.coefficients.toArray().tolist(), float(model.intercept)


def _log_odds(rate: Column) -> Column:
    safe = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _prior_docs(groups: DataFrame) -> float:
    """How many documents a parent's rate is worth, from the spread of ``junk / docs`` around ``parent``."""
    spread = F.col("docs") * (F.col("junk") / F.col("docs") - F.col("parent")) ** 2 / (F.col("parent") * (1 - F.col("parent")))
    row = groups.agg(F.sum(spread).alias("s"), F.count("*").alias("n"), F.sum(F.col("docs") - 1).alias("more")).first()
    shared = ((row["s"] or 0.0) - row["n"]) / row["more"] if row["more"] else 0.0
    return float(np.clip(1 / shared - 1 if shared > 0 else np.inf, *_PRIOR_DOCS))


def section_shifts(verdicts: DataFrame) -> DataFrame:
    """``(site, section, shift)``: log-odds that a section adds to its documents' own evidence.

    ``verdicts`` holds ``site, section, p`` for every document.
    """
    spark = verdicts.sparkSession
    sections = materialize(spark, verdicts.groupBy("site", "section").agg(
        F.sum("p").alias("junk"), F.count("p").alias("docs")).where("docs > 0"), "sections")
    total = sections.agg(F.sum("junk").alias("junk"), F.sum("docs").alias("docs")).first()
    rate = min(max((total["junk"] or 0.0) / (total["docs"] or 1), 1e-6), 1 - 1e-6)
    sites = sections.groupBy("site").agg(F.sum("junk").alias("junk"), F.sum("docs").alias("docs")).withColumn("parent", F.lit(rate))
    weight = _prior_docs(sites)
    sites = sites.select(F.col("site").alias("of_site"), ((F.col("junk") + weight * rate) / (F.col("docs") + weight)).alias("site_rate"))
    inside = sections.join(sites, sections["site"].eqNullSafe(sites["of_site"])).withColumn(
        "parent", F.least(F.greatest("site_rate", F.lit(1e-6)), F.lit(1 - 1e-6)))
    weight = _prior_docs(inside)
    section_rate = (F.col("junk") + weight * F.col("parent")) / (F.col("docs") + weight)
    return inside.select("site", "section", (_log_odds(section_rate) - _log_odds(F.lit(rate))).alias("shift"))


def judge_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """``docs`` with ``junk_probability``.

    ``labels`` gives 1 for good and 0 for junk documents by ``id_col``; other
    values are ignored. Documents without a site or section form a group of
    their own. Null and blank texts are judged by their group and the model's
    intercept. Every row stays, repeated ones too; without labels of both kinds
    every text gets even odds.
    """
    known = labels.select(F.col(id_col).alias("id"), (1 - F.col(label_col)).alias("junk")).where("junk in (0, 1)").distinct()
    shapes = materialize(spark, docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"),
        _features(F.col(text_col)).alias("features")), "text_features")
    weights, intercept = fit_text_model(shapes.join(known, "id"))

    def text_odds(features: Column) -> Column:
        products = F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(intercept), lambda a, b: a + b)

    shifts = materialize(spark, section_shifts(
        shapes.select("site", "section", (1 / (1 + F.exp(-text_odds(F.col("features"))))).alias("p"))), "section_shifts")
    same = docs[site_col].eqNullSafe(shifts["site"]) & docs[section_col].eqNullSafe(shifts["section"])
    odds = text_odds(_features(docs[text_col])) + F.coalesce(shifts["shift"], F.lit(0.0))
    return docs.join(shifts, same, "left").select(
        *[docs[c] for c in docs.columns if c != "junk_probability"], (1 / (1 + F.exp(-odds))).alias("junk_probability"))


def good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a table folder that are not junk, with their junk probability."""
    return judge_quality(spark, spark.read.parquet(table_path(tables, "documents")),
                         spark.read.parquet(table_path(tables, "labels"))).where(F.col("junk_probability") < REJECT_AT)
