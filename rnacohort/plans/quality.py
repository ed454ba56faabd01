"""Sample-quality checks that need expression: sex-chromosome consistency.

A specimen whose Y-chromosome expression looks like the other recorded sex is
a candidate sample swap.  Per specimen the score is the share of its library
on Y-chromosome genes (counts per million).  Their counts come from the recount
without reads that also fit the X chromosome; first counts are about as high in
women as in men, so a specimen without a recount is not judged.  Within each cohort the recorded
females' and males' median scores are computed (exact ``percentile`` over one
value per specimen); a specimen is predicted male when its score is nearer
the male median.  Candidates are specimens whose prediction disagrees with
the recorded sex and whose cohort shows separation (male median above female
median).  Everything is one pass over the matrix plus per-specimen and
per-cohort aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.functions.columns import gene_id
from rnacohort.operators.counts import short_table
from rnacohort.plans.donors import latest_donors, sex_col
from rnacohort.operators.specimens import RNASEQ
from rnacohort.plans.matrix import matrix_of, rnaseq_samples, values_of
from rnacohort.sources.tables import Tables


def chromosome_genes(annotation: DataFrame, chromosomes=("X", "Y")) -> DataFrame:
    """``(ensembl_gene_id, chromosome_name)`` of genes on the given chromosomes (one row per gene)."""
    return (annotation.where(F.col("chromosome_name").isin(*chromosomes))
            .select("ensembl_gene_id", "chromosome_name").dropDuplicates(["ensembl_gene_id"]))


def sex_chromosome_scores(matrix: DataFrame, annotation: DataFrame, y_recount: DataFrame | None = None) -> DataFrame:
    """Per specimen: library, Y-chromosome and X-chromosome counts per million.

    ``y_recount`` (``run_id, specimen_id, feature, count``) replaces the matrix's
    Y-chromosome counts; equal rows count once, and specimens that it lacks have
    no Y-chromosome value.
    """
    genes = chromosome_genes(annotation)
    m = matrix.withColumn("ensembl_gene_id", gene_id("feature")).join(genes, "ensembl_gene_id", "left")
    per = m.groupBy("specimen_id").agg(
        F.sum("count").alias("library"),
        F.sum(F.when(F.col("chromosome_name") == "Y", F.col("count")).otherwise(0)).alias("_y"),
        F.sum(F.when(F.col("chromosome_name") == "X", F.col("count")).otherwise(0)).alias("_x"))
    if y_recount is not None:
        recount = (y_recount.select("run_id", "specimen_id", "feature", "count").distinct()
                   .groupBy("specimen_id").agg(F.sum("count").alias("_recount")))
        per = per.join(recount, "specimen_id", "left").withColumn("_y", F.col("_recount"))
    return per.select("specimen_id", "library",
                      F.try_divide(F.col("_y") * 1e6, F.col("library")).alias("y_cpm"),
                      F.try_divide(F.col("_x") * 1e6, F.col("library")).alias("x_cpm"))


def sex_mismatch_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """RNA-seq specimens whose Y-chromosome expression disagrees with the donor's recorded sex."""
    t = Tables(spark, base_dir)
    scores = sex_chromosome_scores(matrix_of(spark, base_dir), t.gene_annotation, t.y_gene_counts)
    donors = latest_donors(t.donors).select("individual_id", sex_col().alias("recorded_sex"))
    return judged_sex(rnaseq_samples(spark, base_dir).where(F.col("individual_id").isNotNull())
                      .join(donors, "individual_id").join(scores, "specimen_id"))


def judged_sex(s: DataFrame) -> DataFrame:
    """Predicted sex of scored specimens, and whether it contradicts the recorded one; null and false without a score."""
    medians = s.where(F.col("recorded_sex").isNotNull()).groupBy("study").agg(
        F.percentile(F.when(F.col("recorded_sex") == "female", F.col("y_cpm")), 0.5).alias("female_median"),
        F.percentile(F.when(F.col("recorded_sex") == "male", F.col("y_cpm")), 0.5).alias("male_median"))
    j = s.join(medians, "study")
    separated = F.col("male_median") > F.col("female_median")
    nearer_male = F.abs(F.col("y_cpm") - F.col("male_median")) < F.abs(F.col("y_cpm") - F.col("female_median"))
    predicted = F.when(separated & F.col("y_cpm").isNotNull(), F.when(nearer_male, F.lit("male")).otherwise(F.lit("female")))
    out = j.withColumn("predicted_sex", predicted)
    return out.select(
        "specimen_id", "individual_id", "study", "recorded_sex", "predicted_sex", "y_cpm", "x_cpm",
        "female_median", "male_median",
        F.coalesce(F.col("predicted_sex") != F.col("recorded_sex"), F.lit(False)).alias("candidate"))


def outlier_scores(values: DataFrame, samples: DataFrame) -> DataFrame:
    """How closely each specimen follows the mean profile of its study and tissue.

    ``similarity`` is the correlation with the profile over the specimen's
    features, ``z`` its distance from the group's mean in standard deviations
    (NULL for groups of fewer than three); low values mark outliers.
    """
    group = ["study", "tissue"]
    tagged = values.join(samples, "specimen_id")
    profile = short_table(tagged.groupBy(*group, "feature").agg(F.avg("value").alias("typical")))
    similar = tagged.join(profile, [*group, "feature"]).groupBy("specimen_id", *group).agg(
        F.corr("value", "typical").alias("similarity"))
    similar = similar.withColumn("similarity", F.nanvl("similarity", F.lit(None).cast("double")))
    spread = similar.groupBy(*group).agg(F.avg("similarity").alias("_mean"), F.stddev_samp("similarity").alias("_sd"),
                                         F.count("*").alias("_n"))
    z = F.when(F.col("_n") >= 3, F.try_divide(F.col("similarity") - F.col("_mean"), F.col("_sd")))
    return similar.join(spread, group).select("specimen_id", *group, "similarity", z.alias("z"))


def expression_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier score of every counted RNA-seq specimen, the pooled reference included."""
    samples = Tables(spark, base_dir).specimen_meta.where(F.col("assay") == RNASEQ).select(
        "specimen_id", "study", F.lower(F.trim("tissue")).alias("tissue"))
    return outlier_scores(values_of(spark, base_dir, samples), samples)
