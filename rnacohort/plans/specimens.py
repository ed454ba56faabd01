"""Specimen, assay and QC jobs: cleaning, coverage checks and per-cohort summaries.

These jobs read only the small specimen-level tables, except where a key set
of the count matrix is needed; that set is a ``distinct`` over one column,
which Spark reduces on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.functions import codes
from rnacohort.functions.columns import interaction_key, strip_tokens
from rnacohort.operators import specimens as sp
from rnacohort.operators.records import best_per_group, key_coverage, sorted_levels
from rnacohort.plans.donors import latest_donors
from rnacohort.sources.tables import Tables


def clean_specimen_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """RNA-seq specimens with a tissue code and each cohort's exclusion-flag verdict."""
    s = sp.rnaseq_specimens(Tables(spark, base_dir).specimen_meta)
    return s.select("specimen_id", "individual_id", "study", "tissue", "tissue_code",
                    "brodmann_area", "exclude", "exclude_reason",
                    sp.exclusion_flag_kept().alias("kept"))


def clean_assay_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assay records once per specimen, stranded flag parsed and squared RIN added."""
    a = sp.clean_assays(Tables(spark, base_dir).assay_meta)
    return a.select("specimen_id", "rin", "rin2", "library_batch", "sequencing_batch", "flowcell",
                    "library_prep", "read_length", "is_stranded", "total_reads", "sequenced_at")


def normalize_qc_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """QC metrics under standard column names, one row per specimen and run."""
    q = sp.normalize_qc(Tables(spark, base_dir).qc_metrics)
    rest = [c for c in q.columns if c not in ("specimenID", "run_id")]
    return q.select("specimenID", "run_id", *rest)


def profile_qc_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags for metric columns that are all missing, all zero or constant."""
    q = Tables(spark, base_dir).qc_metrics
    cols = [c for c in q.columns if c not in ("sample", "run_id")]
    return sp.profile_columns(q, cols)


def prune_qc_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """QC metrics (normalised names) without uninformative columns.

    Keys and the four QC covariates every cohort table needs are protected,
    because on a small input pruning could otherwise remove a required column.
    """
    q = sp.normalize_qc(Tables(spark, base_dir).qc_metrics)
    metrics = [c for c in q.columns if c not in ("specimenID", "run_id")]
    return sp.prune_columns(q, protect=("specimenID", "run_id", *sp.QC4), cols=metrics)


def specimen_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many specimen keys of each table the biospecimen table describes."""
    t = Tables(spark, base_dir)
    ref = t.specimen_meta
    sources = [("gene_counts", t.gene_counts, "specimen_id"), ("assay_meta", t.assay_meta, "specimen_id"),
               ("qc_metrics", t.qc_metrics, "sample"), ("sample_exclusions", t.sample_exclusions, "specimen_id")]
    parts = [key_coverage(df, ref, key, "specimen_id").select(F.lit(name).alias("source"), "*")
             for name, df, key in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counted_specimens(counts: DataFrame) -> DataFrame:
    """Distinct specimen IDs of the count deliveries."""
    return counts.select("specimen_id").distinct()


def orphan_specimen_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """RNA-seq specimens with counts but no known donor, by exclusion reason."""
    t = Tables(spark, base_dir)
    rna = (t.specimen_meta.where(F.col("assay") == sp.RNASEQ)
           .select("specimen_id", "individual_id", "exclude_reason")
           .join(counted_specimens(t.gene_counts), "specimen_id", "left_semi"))
    donors = t.donors.select("individual_id").distinct()
    orphans = rna.join(donors, "individual_id", "left_anti")
    total = rna.select(F.count_distinct("specimen_id")).scalar()
    return (orphans.groupBy("exclude_reason")
            .agg(F.count_distinct("specimen_id").alias("orphans"))
            .withColumn("total_rnaseq", total.cast("long")))


def tissue_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tissue label frequencies among RNA-seq specimens, per cohort."""
    s = Tables(spark, base_dir).specimen_meta
    rows = (s.where((F.col("assay") == sp.RNASEQ) & F.col("tissue").isNotNull())
            .select("specimen_id", "study", "tissue").distinct())
    return rows.groupBy("study", "tissue").agg(F.count("*").alias("specimens"))


def tissue_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct tissue codes per cohort (drive per-tissue outputs)."""
    s = sp.rnaseq_specimens(Tables(spark, base_dir).specimen_meta)
    return sorted_levels(s, "tissue_code", by=["study"]).select("study", "tissue_code", "position")


def rin_passing_specimens(spark: SparkSession, base_dir: str, minimum: float = 5.0) -> DataFrame:
    """RNA-seq specimens whose RIN is at least ``minimum`` (inclusive; NULL fails)."""
    t = Tables(spark, base_dir)
    s = sp.rnaseq_specimens(t.specimen_meta).select("specimen_id", "study")
    a = t.assay_meta.dropDuplicates(["specimen_id"]).select("specimen_id", "rin")
    return s.join(a, "specimen_id").where(F.col("rin") >= F.lit(minimum))


# Literal prefixes removed from ROSMAP batch labels.
CONTRIBUTION_PREFIX = ("data contribution batch ",)
SEQUENCING_PREFIXES = ("NYGC", "RISK_")
# Library batches whose sequencing batch is overwritten with 9.
RESET_LIBRARY_BATCHES = ("0", "6", "7")


def rosmap_batches(df: DataFrame) -> DataFrame:
    """``data_contribution``, cleaned ``sequencing_batch`` and ``final_batch`` columns."""
    contribution = strip_tokens("notes", CONTRIBUTION_PREFIX)
    sequencing = (F.when(F.col("library_batch").isin(*RESET_LIBRARY_BATCHES), F.lit("9"))
                  .otherwise(strip_tokens("sequencing_batch", SEQUENCING_PREFIXES)))
    out = df.withColumns({"data_contribution": contribution, "sequencing_batch": sequencing})
    return out.withColumn("final_batch", interaction_key(["data_contribution", "sequencing_batch"], "_"))


def derive_batch_rosmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROSMAP final sequencing batch from contribution notes and library / sequencing batches."""
    t = Tables(spark, base_dir)
    s = (sp.rnaseq_specimens(t.specimen_meta).where(F.col("study") == "ROSMAP")
         .select("specimen_id", "notes"))
    a = t.assay_meta.dropDuplicates(["specimen_id"]).select("specimen_id", "library_batch", "sequencing_batch")
    return rosmap_batches(s.join(a, "specimen_id")).select(
        "specimen_id", "data_contribution", "sequencing_batch", "final_batch")


def aliased_exclusions(exclusions: DataFrame) -> DataFrame:
    """Distinct excluded specimen IDs after the ``_CER`` -> ``_CBE`` repair."""
    return (exclusions.select(sp.cer_to_cbe("specimen_id").alias("specimen_id"))
            .where(F.col("specimen_id").isNotNull()).distinct())


def exclude_specimens(df: DataFrame, exclusions: DataFrame, key: str = "specimen_id") -> DataFrame:
    """Rows whose (already aliased) key is on no exclusion list; anti join, so a NULL key is kept."""
    ex = aliased_exclusions(exclusions).withColumnRenamed("specimen_id", "_ex")
    return df.join(ex, df[key] == ex["_ex"], "left_anti")


def excluded_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    """RNA-seq specimens not on any exclusion list, IDs repaired on both sides (lazy)."""
    t = Tables(spark, base_dir)
    s = t.specimen_meta.where(F.col("assay") == sp.RNASEQ).dropDuplicates(["specimen_id"])
    s = s.select(sp.cer_to_cbe("specimen_id").alias("specimen_id"),
                 F.col("specimen_id").alias("raw_specimen_id"), "study")
    return exclude_specimens(s, t.sample_exclusions)


def apply_exclusions(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """RNA-seq specimens left after investigator exclusions, IDs repaired on both sides.

    The same repair and removal is applied to the count matrix, which is
    written to ``<dest>/counts``; the metadata is written to
    ``<dest>/specimens`` and returned.
    """
    from rnacohort.plans.matrix import excluded_matrix, matrix_of
    from rnacohort.sources.outputs import output_path, write_table
    root = dest or output_path(spark, "exclusions_applied")
    kept = excluded_specimens(spark, base_dir)
    write_table(kept, f"{root}/specimens")
    counts = excluded_matrix(matrix_of(spark, base_dir), Tables(spark, base_dir).sample_exclusions)
    write_table(counts, f"{root}/counts")
    return spark.read.parquet(f"{root}/specimens")


def best_replicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per MSBB donor and tissue, the specimen with the best RIN, then the most aligned reads."""
    t = Tables(spark, base_dir)
    cand = (sp.rnaseq_specimens(t.specimen_meta)
            .where((F.col("study") == "MSBB") & F.col("individual_id").isNotNull())
            .select("specimen_id", "individual_id", "tissue_code"))
    rin = t.assay_meta.dropDuplicates(["specimen_id"]).select("specimen_id", "rin")
    reads = (t.qc_metrics.groupBy(F.col("sample").alias("specimen_id"))
             .agg(F.max(sp.READS_ALIGNED).cast("long").alias("reads")))
    c = cand.join(rin, "specimen_id", "left").join(reads, "specimen_id", "left")
    return replicate_winners(c).select("individual_id", "tissue_code", "specimen_id", "rin", "reads")


def replicate_winners(candidates: DataFrame) -> DataFrame:
    """Per donor and tissue: highest RIN, then most aligned reads, then smallest ID; NULLs last."""
    return best_per_group(candidates, ["individual_id", "tissue_code"], [
        F.col("rin").desc_nulls_last(), F.col("reads").desc_nulls_last(), F.col("specimen_id").asc_nulls_last()])


def cohort_qc_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and tissue: specimen count, assay coverage, mean RIN and mean alignment rate.

    Assays and metrics are reduced to one row per specimen before the join,
    so the group aggregate sums pre-aggregated partial sums.
    """
    t = Tables(spark, base_dir)
    spec = sp.rnaseq_specimens(t.specimen_meta).select("specimen_id", "study", "tissue_code")
    assay = (t.assay_meta.dropDuplicates(["specimen_id"])
             .select("specimen_id", "rin", F.lit(True).alias("_has_assay")))
    pct = "AlignmentSummaryMetrics__PCT_PF_READS_ALIGNED"
    qc = (t.qc_metrics.dropDuplicates(["sample", "run_id"])
          .groupBy(F.col("sample").alias("specimen_id"))
          .agg(F.sum(pct).alias("_qc_sum"), F.count(pct).alias("_qc_n")))
    j = spec.join(assay, "specimen_id", "left").join(qc, "specimen_id", "left")
    return j.groupBy("study", "tissue_code").agg(
        F.count("*").alias("specimens"),
        F.count_if(F.col("_has_assay").isNotNull()).alias("with_assay"),
        F.avg("rin").alias("mean_rin"),
        (F.sum("_qc_sum") / F.sum("_qc_n")).alias("mean_pct_aligned"))


def mayo_tissue(c: str = "tissue"):
    """MAYO tissue code: TCX for temporal cortex, CBE for cerebellum, else NULL."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t == "temporal cortex", F.lit("TCX")).when(t == "cerebellum", F.lit("CBE"))


def tissue_apoe4_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO tissue-by-APOE4 interaction label per specimen (a missing part prints NA)."""
    t = Tables(spark, base_dir)
    s = (t.specimen_meta.where((F.col("study") == "MAYO") & (F.col("assay") == sp.RNASEQ))
         .dropDuplicates(["specimen_id"]).select("specimen_id", "individual_id", "tissue"))
    d = latest_donors(t.donors).select("individual_id", "apoe_genotype")
    j = s.join(d, "individual_id", "left")
    key = interaction_key([mayo_tissue("tissue"), codes.apoe4_dosage("apoe_genotype", strict=True)], ".")
    return j.select("specimen_id", key.alias("key"))
