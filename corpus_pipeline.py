"""From raw documents to packed training sequences.

``run`` filters a folder's documents by quality, removes boilerplate lines, near
copies and benchmark passages, and packs what is left. Each stage's result is
written to the shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.llm.decontaminate import drop_leaks
from rnacohort.llm.lines import remove_shared_lines
from rnacohort.llm.packing import pack_documents
from rnacohort.llm.quality import REJECT_AT, judge_quality
from rnacohort.llm.simhash import drop_near_copies
from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not junk."""
    judged = judge_quality(spark, docs, spark.read.parquet(table_path(tables, "labels")))
    return judged.where(F.col("junk_probability") < REJECT_AT).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that many sites share; ``n_chars`` follows the text."""
    cleaned = remove_shared_lines(spark, docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(spark, docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_leaks(spark, docs, spark.read.parquet(table_path(tables, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of one length."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality", good_quality),
    ("lines", own_lines),
    ("near copies", distinct_texts),
    ("benchmarks", unseen_by_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
