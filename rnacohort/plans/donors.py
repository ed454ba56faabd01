"""Clinical (donor) jobs: revisions, recodes and derived covariates.

Every job starts from the donors' latest revision (``latest_donors``), the
upsert of the clinical feed.  All recodes are built-in column expressions over
that one aggregated table, so each job is a single scan of ``donors`` with one
shuffle on ``individual_id`` (map-side combined by ``max_by``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.functions import codes
from rnacohort.functions.columns import clamp_min, minutes_to_hours, pad_id
from rnacohort.functions.columns import parse_censored_age as censored_age
from rnacohort.operators.records import earliest_records, latest_records, overlay_matched
from rnacohort.sources.tables import Tables

DONOR_COLUMNS = ("individual_id", "study", "projid", "msex", "sex", "race", "spanish",
                 "ethnicity", "educ", "age_death", "apoe_genotype", "braak", "cerad",
                 "cogdx", "cdr", "plaque_mean", "thal", "pmi", "diagnosis", "revised_at")


def latest_donors(donors: DataFrame) -> DataFrame:
    """Each donor's latest clinical revision (greatest ``revised_at``)."""
    return latest_records(donors.select(*DONOR_COLUMNS), "individual_id", "revised_at")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_donors(Tables(spark, base_dir).donors)


def upsert_donors(spark: SparkSession, revisions: DataFrame, dest: str) -> DataFrame:
    """Merge clinical revisions into the donor table kept at ``dest``; newer revisions win.

    The table is versioned: each merge writes ``<dest>/version=N+1`` from the
    current version and the new revisions, so a reader of version N is never
    disturbed and an interrupted merge leaves version N current.  Returns the
    new current table.
    """
    from pyspark.errors import AnalysisException
    try:
        versions = spark.read.parquet(dest).select(F.max("version")).first()[0]
    except AnalysisException:
        versions = None
    incoming = revisions.select(*DONOR_COLUMNS)
    if versions is not None:
        current = spark.read.parquet(dest).where(F.col("version") == versions).select(*DONOR_COLUMNS)
        incoming = current.unionByName(incoming)
    nxt = (versions or 0) + 1
    latest_donors(incoming).write.mode("overwrite").parquet(f"{dest}/version={nxt}")
    return spark.read.parquet(f"{dest}/version={nxt}").select(*DONOR_COLUMNS)


def latest_donor_records(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """The donor table after applying every revision: one row per donor, newest wins.

    The revisions are merged into a donor table (``dest`` or a fresh shared
    folder) keyed by ``individual_id``.
    """
    from rnacohort.sources.outputs import output_path
    return upsert_donors(spark, Tables(spark, base_dir).donors, dest or output_path(spark, "donors"))


def recode_cerad(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSBB CERAD scores on the ROSMAP scale (unknown codes become NULL)."""
    d = _latest(spark, base_dir).where(F.col("study") == "MSBB")
    return d.select("individual_id", "cerad", codes.recode_cerad("cerad").cast("int").alias("ceradsc"))


def recode_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race and Hispanic origin of every cohort in one numeric code book."""
    d = _latest(spark, base_dir)
    study = F.col("study")
    race = (F.when(study == "MSBB", codes.msbb_race("race"))
            .when(study == "MAYO", codes.mayo_race("race"))
            .otherwise(F.col("race")))
    spanish = (F.when(study == "MSBB", codes.msbb_spanish("race"))
               .when(study == "MAYO", F.lit(None).cast("int"))
               .otherwise(F.col("spanish")))
    return d.select("individual_id", "study", race.alias("race"), spanish.cast("int").alias("spanish"))


def apoe4_dosage(spark: SparkSession, base_dir: str) -> DataFrame:
    """APOE e4 dosage from genotype codes: strict for MAYO, by substring for ROSMAP."""
    d = _latest(spark, base_dir).where(F.col("study").isin("ROSMAP", "MAYO"))
    dosage = F.when(F.col("study") == "MAYO", codes.apoe4_dosage("apoe_genotype", strict=True)) \
        .otherwise(codes.apoe4_dosage("apoe_genotype", strict=False))
    return d.select("individual_id", "study", "apoe_genotype", dosage.cast("int").alias("apoe4_allele"))


def sequencing_apoe4(calls: DataFrame) -> DataFrame:
    """``(individual_id, apoe4_allele)`` from non-excluded sequencing calls.

    A call's dosage is the WGS value, else the WES value.  A donor gets a
    dosage only when all its non-null call dosages agree.
    """
    dose = F.coalesce(F.col("wgs_e4_dosage"), F.col("wes_e4_dosage"))
    per = (calls.where(F.col("exclude") == F.lit(False))
           .groupBy("individual_id")
           .agg(F.min(dose).alias("_lo"), F.max(dose).alias("_hi")))
    return per.select("individual_id",
                      F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast("int").alias("apoe4_allele"))


def apoe4_from_sequencing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each MSBB donor's APOE e4 dosage from its non-excluded sequencing calls."""
    t = Tables(spark, base_dir)
    donors = latest_donors(t.donors).where(F.col("study") == "MSBB").select("individual_id")
    return donors.join(sequencing_apoe4(t.apoe_calls), "individual_id", "left") \
        .select("individual_id", "apoe4_allele")


def derive_diagnosis_rosmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROSMAP AD / CT / OTHER from Braak, CERAD and cognitive diagnosis."""
    d = _latest(spark, base_dir).where(F.col("study") == "ROSMAP")
    return d.select("individual_id", codes.rosmap_diagnosis("braak", "cerad", "cogdx").alias("diagnosis"))


def derive_diagnosis_msbb(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSBB AD / CT / OTHER from Braak, recoded CERAD and the dementia rating."""
    d = _latest(spark, base_dir).where(F.col("study") == "MSBB")
    d = d.withColumn("ceradsc", codes.recode_cerad("cerad"))
    return d.select("individual_id", codes.msbb_diagnosis("braak", "ceradsc", "cdr").alias("diagnosis"))


def parse_censored_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Censored age text (``90+``) as numbers."""
    d = _latest(spark, base_dir)
    return d.select("individual_id", "age_death", censored_age("age_death").alias("age_death_num"))


def pmi_hours_col(study: str = "study", pmi: str = "pmi"):
    """Post-mortem interval in hours (MSBB records minutes), negatives clamped at 0."""
    hours = F.when(F.col(study) == "MSBB", minutes_to_hours(pmi)).otherwise(F.col(pmi))
    return clamp_min(hours, 0.0)


def pmi_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-mortem interval of every donor in hours."""
    d = _latest(spark, base_dir)
    return d.select("individual_id", "study", pmi_hours_col().alias("pmi_hours"))


def overlay_true_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROSMAP and MSBB donors with true ages in place of censored ones (unmatched: NULL)."""
    t = Tables(spark, base_dir)
    d = latest_donors(t.donors).where(F.col("study").isin("ROSMAP", "MSBB")).select("individual_id")
    ages = t.true_ages.select("individual_id", "age_death", "age_first_ad_dx", "age_at_visit_max")
    return d.join(ages, "individual_id", "left")


def patch_donor_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First revision patched by the latest one: matched donors take its pmi and braak, even NULL."""
    donors = Tables(spark, base_dir).donors.select("individual_id", "revised_at", "pmi", "braak")
    base = earliest_records(donors, "individual_id", "revised_at")
    per = donors.groupBy("individual_id").agg(
        F.count_distinct("revised_at").alias("_n"),
        F.max_by(F.struct("pmi", "braak"), "revised_at").alias("_last"))
    patch = per.where(F.col("_n") > 1).select("individual_id", "_last.pmi", "_last.braak")
    return overlay_matched(base.select("individual_id", "pmi", "braak"), patch,
                           "individual_id", ["pmi", "braak"])


def pad_projid(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROSMAP project IDs zero-padded to eight characters, longer ones kept whole."""
    d = Tables(spark, base_dir).donors
    pairs = (d.where((F.col("study") == "ROSMAP") & F.col("projid").isNotNull())
             .select("individual_id", "projid").distinct())
    return pairs.withColumn("projid8", pad_id("projid", 8))


def sex_col():
    """One sex vocabulary: ROSMAP from ``msex``, others from ``sex``."""
    return F.when(F.col("study") == "ROSMAP", codes.rosmap_sex("msex")).otherwise(codes.sex_label("sex"))


def recode_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every donor's sex as ``female`` / ``male`` (else NULL)."""
    return _latest(spark, base_dir).select("individual_id", sex_col().alias("sex"))


def recode_mayo_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAYO clinical diagnoses as short codes; unknown words kept."""
    d = _latest(spark, base_dir).where(F.col("study") == "MAYO")
    return d.select("individual_id", codes.mayo_diagnosis("diagnosis").alias("diagnosis"))
