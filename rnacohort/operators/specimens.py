"""Specimen-level tables: biospecimens, assays and QC metrics, cleaned once.

These tables hold one row per specimen (or specimen and run), thousands of
times fewer rows than the count matrix, so joining them to the matrix is a
broadcast candidate that adaptive execution picks from measured sizes.
De-duplication uses ``dropDuplicates`` on the declared key where the input
promises that rows equal on that key are copies, which is cheaper than a
whole-row distinct and gives the same result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.functions.codes import tissue_code
from rnacohort.functions.columns import parse_bool_text, square

RNASEQ = "rnaSeq"

# Metric families the QC table carries, as prefixes of its raw column names.
QC_FAMILIES = ("AlignmentSummaryMetrics_", "RnaSeqMetrics_")

# The four QC covariates every cohort table ends with (names after normalisation).
QC4 = ("AlignmentSummaryMetrics_PCT_PF_READS_ALIGNED", "RnaSeqMetrics_PCT_INTRONIC_BASES",
       "RnaSeqMetrics_PCT_INTERGENIC_BASES", "RnaSeqMetrics_PCT_CODING_BASES")

READS_ALIGNED = "AlignmentSummaryMetrics__PF_READS_ALIGNED"


def cer_to_cbe(c: Column | str) -> Column:
    """Repair MAYO cerebellum IDs: every ``_CER`` becomes ``_CBE``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit("_CER"), F.lit("_CBE"))


def rnaseq_specimens(specimens: DataFrame) -> DataFrame:
    """RNA-seq rows of the biospecimen table, exact copies once, with ``tissue_code``."""
    rna = specimens.where(F.col("assay") == RNASEQ).dropDuplicates(["specimen_id"])
    return rna.withColumn("tissue_code", tissue_code("tissue"))


def exclusion_flag_kept(study: str = "study", exclude: str = "exclude") -> Column:
    """Each cohort's reading of the exclusion flag.

    ROSMAP keeps a missing flag, MSBB keeps an explicit false, MAYO keeps all.
    """
    s, e = F.col(study), F.col(exclude)
    return (F.when(s == "ROSMAP", e.isNull())
            .when(s == "MSBB", F.coalesce(e == F.lit(False), F.lit(False)))
            .when(s == "MAYO", F.lit(True))
            .otherwise(F.lit(False)))


def clean_assays(assays: DataFrame) -> DataFrame:
    """One row per specimen: stranded flag parsed, ``rin2`` added."""
    a = assays.dropDuplicates(["specimen_id"])
    return a.withColumns({"is_stranded": parse_bool_text("is_stranded"), "rin2": square("rin")})


def normalized_name(name: str) -> str:
    """Standard metric column name: ``sample`` -> ``specimenID``, ``__`` -> ``_``."""
    return "specimenID" if name == "sample" else name.replace("__", "_")


def normalize_qc(qc: DataFrame) -> DataFrame:
    """QC metrics under standard names, one row per (specimen, run); rejects name clashes."""
    deduped = qc.dropDuplicates(["sample", "run_id"])
    names = [normalized_name(c) for c in deduped.columns]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"normalised QC column names clash: {names}")
    return deduped.toDF(*names)


def family_columns(df: DataFrame, families: Sequence[str] = QC_FAMILIES) -> list[str]:
    """Columns whose name starts with one of the metric family prefixes."""
    return [c for c in df.columns if any(c.startswith(p) for p in families)]


def best_qc_per_specimen(qc: DataFrame, key: str = "sample") -> DataFrame:
    """One QC row per specimen: the run with the most aligned reads, then the smallest run_id.

    A window over the specimen key touches only QC rows (one per run), never
    matrix rows, so a heavy pooled specimen costs a few hundred rows here.
    """
    reads = [c for c in qc.columns if c.endswith("PF_READS_ALIGNED")][0]
    w = Window.partitionBy(key).orderBy(F.col(reads).desc_nulls_last(), F.col("run_id").asc_nulls_last())
    return qc.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, all_null, all_zero, constant)`` for each column in one aggregation.

    ``all_zero`` requires every value to be 0 and none missing (numbers only);
    ``constant`` means exactly one distinct non-missing value (``min = max``).
    All statistics come from a single pass with map-side partial aggregation,
    so the cost is one scan regardless of the number of columns.
    """
    cols = list(cols if cols is not None else df.columns)
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.min(F.col(c)).alias(f"lo{i}"),
                 F.max(F.col(c)).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        n, lo, hi = F.col(f"n{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        if c in numeric:
            zero = (n == F.col("_rows")) & (n > 0) & (lo == 0) & (hi == 0)
        else:
            zero = F.lit(False)
        rows.append(F.struct(F.lit(c).alias("column_name"), (n == 0).alias("all_null"),
                             F.coalesce(zero, F.lit(False)).alias("all_zero"),
                             F.coalesce((n > 0) & (lo == hi), F.lit(False)).alias("constant")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def prune_columns(df: DataFrame, protect: Sequence[str] = (), cols: Sequence[str] | None = None) -> DataFrame:
    """Drop every column flagged by ``profile_columns`` except the protected ones.

    The profile is one row per column, so collecting it is bounded by the
    schema width, never by the data.
    """
    profile = profile_columns(df, cols).collect()
    flagged = [r.column_name for r in profile
               if (r.all_null or r.all_zero or r.constant) and r.column_name not in protect]
    return df.drop(*flagged)


def strip_regex(tokens: Sequence[str]) -> str:
    return "|".join(re.escape(t) for t in tokens)
