"""Invariants of the cohort jobs, whose outputs are defined by purpose rather than a fixed table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rnacohort.plans import cohorts, imputation
from rnacohort.plans.specimens import aliased_exclusions
from rnacohort.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _ids(df, col="specimenID"):
    return {r[0] for r in df.select(col).distinct().collect()}


@pytest.mark.parametrize("job,columns", [(cohorts.harmonize_rosmap, cohorts.ROSMAP_COLUMNS),
                                         (cohorts.harmonize_msbb, cohorts.MSBB_COLUMNS)])
def test_covariates_and_counts_hold_the_same_specimens(spark, base, scratch_dir, job, columns):
    dest = f"{scratch_dir}/{job.__name__}"
    cov = job(spark, base, dest=dest)
    assert cov.columns == columns
    counts = spark.read.parquet(f"{dest}/counts")
    assert _ids(cov) == _ids(counts, "specimen_id")
    assert cov.count() == cov.select("specimenID").distinct().count()
    full = spark.read.parquet(f"{dest}/covariates_full")
    cleaned = spark.read.parquet(f"{dest}/covariates_cleaned")
    assert full.count() == cleaned.count() == cov.count()
    assert set(columns) <= set(cleaned.columns) <= set(full.columns)


def test_rosmap_excludes_listed_specimens_and_requires_fields(spark, base, scratch_dir):
    cov = cohorts.harmonize_rosmap(spark, base, dest=f"{scratch_dir}/r")
    listed = _ids(aliased_exclusions(Tables(spark, base).sample_exclusions), "specimen_id")
    assert not (_ids(cov) & listed)
    assert cov.where(F.col("apoe4_allele").isNull() | F.col("pmi").isNull() | F.col("RIN").isNull()).count() == 0
    assert cov.where(~F.col("tissue").isin("DLPFC", "ACC", "PCC")).count() == 0


def test_mayo_imputation_keeps_observed_values(spark, base, scratch_dir):
    imputed = imputation.impute_pmi(spark, base)
    rows = imputed.collect()
    assert all(r.pmi is not None and r.pmi >= 0 for r in rows)
    assert all(r.pmi == max(r.pmi_observed, 0.0) for r in rows if r.pmi_observed is not None)
    assert all(r.imputed == (r.pmi_observed is None) for r in rows)
    cov = cohorts.harmonize_mayo(spark, base, dest=f"{scratch_dir}/m")
    observed = cohorts.mayo_covariates_observed(spark, base, dest=f"{scratch_dir}/mo")
    # Imputation only fills missing pmi; both tables pass the same filters.
    assert _ids(cov) == _ids(observed)
    assert cov.where(F.col("pmi").isNull()).count() <= observed.where(F.col("pmi").isNull()).count()
    assert cov.where(F.col("pmi") < 0).count() == 0


def test_trait_subsets_are_complete_cases(spark, base):
    subsets = cohorts.trait_subsets(spark, base)
    traits = subsets.where(F.col("trait") != "none")
    checked = [*cohorts.COMMON_COLUMNS, "tissue", "trait_value"]
    missing = F.lit(False)
    for c in checked:
        missing = missing | F.col(c).isNull()
    assert traits.where(missing).count() == 0
    msbb_none = subsets.where((F.col("study") == "MSBB") & (F.col("trait") == "none"))
    assert msbb_none.where(missing & F.col("trait_value").isNotNull()).count() == 0
    ros = subsets.where(F.col("study") == "ROSMAP")
    assert ros.where(F.col("RIN") < 5).count() == 0
    assert {r.trait for r in subsets.select("trait").distinct().collect()} == {
        "braaksc", "ceradsc", "cogdx", "thal", "none"}


def test_trait_partitions_store_tissue_in_folders(spark, base, scratch_dir):
    dest = f"{scratch_dir}/parts"
    summary = cohorts.write_trait_partitions(spark, base, dest=dest)
    local = dest.replace("file:", "")
    some = next(os.path.join(root, f) for root, _, files in os.walk(os.path.join(local, "covariates"))
                for f in files if f.endswith(".parquet"))
    assert "tissue=" in some
    assert "tissue" not in spark.read.parquet(some).columns
    subsets = spark.read.parquet(f"{dest}/covariates")
    counts = spark.read.parquet(f"{dest}/counts")
    by = ["study", "tissue", "trait"]
    expected = {tuple(r[c] for c in by): r.specimens for r in summary.collect()}
    got = {tuple(r[c] for c in by): r["count"] for r in subsets.groupBy(*by).count().collect()}
    assert expected == got
    per_subset = counts.groupBy(*by).agg(F.count_distinct("specimen_id").alias("n")).collect()
    assert all(r.n <= expected[tuple(r[c] for c in by)] for r in per_subset)


def test_pooled_datasets_attach_donors_by_lookup(spark, base, scratch_dir):
    pooled = cohorts.pool_trait_dataset(spark, base, dest=f"{scratch_dir}/pool")
    subsets = cohorts.trait_subsets(spark, base).where(F.col("trait") != "none")
    assert pooled.count() == subsets.count()
    assert pooled.where(F.col("individualID").isNull()).count() == 0


def test_censored_view_holds_no_true_ages(spark, base):
    views = cohorts.cohort_age_views(spark, base)
    censored = views.where(F.col("view") == "censored")
    assert censored.where(F.col("age_death") > 90).count() == 0
    true_ages = Tables(spark, base).true_ages.select(F.col("individual_id").alias("individualID"),
                                                     F.col("age_death").alias("true_age"))
    unc = views.where(F.col("view") == "uncensored").join(true_ages, "individualID", "left")
    assert unc.where(~F.col("age_death").eqNullSafe(F.col("true_age"))).count() == 0
