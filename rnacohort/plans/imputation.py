"""MAYO post-mortem interval (pmi) imputation jobs.

Donor expression vectors are built from the MAYO RNA-seq specimens; genes
are those expressed in at least half of them, restricted to the predictor
panel for the model.  Donors with a pmi measured at autopsy train a cross-validated
lasso; donors without one are scored.  Observed values are always kept.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.functions.columns import clamp_min
from rnacohort.operators import impute as im
from rnacohort.operators.counts import restrict_to_panel
from rnacohort.plans.donors import latest_donors
from rnacohort.plans.matrix import present_specimens, rnaseq_samples, values_of
from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import Tables

DEFAULT_FOLDS = 10
DEFAULT_LAMBDAS = 100


def _mayo_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO RNA-seq specimens with a donor (one row per specimen)."""
    return (rnaseq_samples(spark, base_dir)
            .where((F.col("study") == "MAYO") & F.col("individual_id").isNotNull())
            .select("specimen_id", "individual_id"))


def _design(spark: SparkSession, base_dir: str, panel_only: bool, cache: bool = False):
    """Donor vectors and the sorted gene list of their positions.

    The log-CPM values are computed for MAYO specimens and, with
    ``panel_only``, for genes of the panel only; normalisation is per specimen,
    so this is exact.  Only specimens present in the matrix count as samples.
    With ``cache`` the values are kept for the two passes (gene selection,
    donor means) and the caller must ``unpersist`` the returned third item.
    """
    samples = _mayo_samples(spark, base_dir)
    values = values_of(spark, base_dir, samples)
    if panel_only:
        values = restrict_to_panel(values, Tables(spark, base_dir).gene_panel)
    if cache:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    present = present_specimens(spark, base_dir, samples)
    feats = im.expressed_features(values, samples, present=present)
    genes = im.gene_order(feats)
    chosen = spark.createDataFrame([(g, i) for i, g in enumerate(genes)], "feature string, position int")
    means = im.donor_means(values, samples, chosen.select("feature"))
    donors = samples.join(present, "specimen_id", "left_semi")
    return im.assemble(means, chosen, donors), genes, values


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vector of mean log-CPM per MAYO donor over the genes expressed in MAYO specimens."""
    vectors, _, _ = _design(spark, base_dir, panel_only=False)
    return vectors


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    d = latest_donors(Tables(spark, base_dir).donors).where(F.col("study") == "MAYO")
    return d.select("individual_id", "pmi")


def _measured(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO donors with the post-mortem interval that the brain bank measured, which clinical records only approximate."""
    measured = Tables(spark, base_dir).autopsy_times.select("individual_id", F.col("pmi_hours").alias("pmi"))
    return _labels(spark, base_dir).select("individual_id").join(measured, "individual_id", "left")


def split_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO donors with counted RNA-seq specimens: ``train`` when pmi is known, else ``score``."""
    t = Tables(spark, base_dir)
    counted = t.gene_counts.select("specimen_id").distinct()
    spec = (rnaseq_samples(spark, base_dir).where(F.col("study") == "MAYO")
            .join(counted, "specimen_id", "left_semi").select("individual_id").distinct())
    d = _labels(spark, base_dir).join(spec, "individual_id", "left_semi")
    return d.select("individual_id", "pmi",
                    F.when(F.col("pmi").isNotNull(), F.lit("train")).otherwise(F.lit("score")).alias("role"))


def _fit_pmi_model(spark: SparkSession, base_dir: str, folds: int = DEFAULT_FOLDS,
                   n_lambdas: int = DEFAULT_LAMBDAS, panel_only: bool = True):
    """Cross-validated lasso of pmi on donor panel expression.

    The design (one row per donor) is written to the shared folder once and
    read back, so the fits and the scoring never recompute the matrix and
    survive the loss of an executor.
    """
    vectors, genes, values = _design(spark, base_dir, panel_only, cache=True)
    design = vectors.join(_measured(spark, base_dir), "individual_id").withColumnRenamed("features", "arr")
    design = materialize(spark, design, "pmi_design")
    values.unpersist()
    train = design.where(F.col("pmi").isNotNull()).select("individual_id", "arr", F.col("pmi").alias("label"))
    fit = im.lasso_cv(train, genes, folds=folds, n_lambdas=n_lambdas)
    return fit, design


def lasso_cv_pmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cross-validation path: mean squared error per penalty and the chosen one."""
    fit, _ = _fit_pmi_model(spark, base_dir)
    rows = [(float(lam), float(err), lam == fit.best_lambda, fit.n_train, len(fit.genes), fit.mean_only)
            for lam, err in zip(fit.lambdas, fit.cv_errors)]
    return spark.createDataFrame(
        rows, "penalty double, cv_mse double, chosen boolean, n_train long, n_genes long, mean_only boolean")


def pmi_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and gene weights of the chosen pmi model."""
    fit, _ = _fit_pmi_model(spark, base_dir)
    return spark.createDataFrame(im.coefficients(fit), "term string, weight double")


def pmi_fit_r_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample R squared of the chosen model on the training donors."""
    fit, design = _fit_pmi_model(spark, base_dir)
    scored = im.predict(fit, design.where(F.col("pmi").isNotNull())).withColumnRenamed("pmi", "label")
    out = im.r_squared(scored).withColumn("penalty", F.lit(fit.best_lambda))
    return out.select("n", "penalty", "ss_res", "ss_tot", "r_squared")


def _imputed_pmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(individual_id, pmi_observed, pmi_predicted, pmi, imputed)`` for MAYO donors with expression."""
    fit, design = _fit_pmi_model(spark, base_dir)
    scored = im.predict(fit, design)
    return scored.select(
        "individual_id", F.col("pmi").alias("pmi_observed"), F.col("prediction").alias("pmi_predicted"),
        clamp_min(F.coalesce(F.col("pmi"), F.col("prediction")), 0.0).alias("pmi"),
        F.col("pmi").isNull().alias("imputed"))


def impute_pmi(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO donors' pmi: observed where known, else predicted from panel expression; clamped at 0."""
    return _imputed_pmi(spark, base_dir)
