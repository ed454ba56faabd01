"""Cohort pipelines: harmonised covariate tables with aligned count matrices.

Each cohort is configuration over the same operators: select RNA-seq
specimens, recode clinical data to the shared vocabulary, join assay and QC
metrics (one QC row per specimen), filter on required fields and exclusion
lists, and cut the count matrix to the surviving specimens.  Covariate tables
have one row per specimen, so every join among them is small; the only large
operation is the final semi join of the matrix to the specimen list, which
the optimizer broadcasts (the list is one short row per specimen).

Outputs use the modelling column names (``specimenID``, ``RIN``, ...);
dotted names such as ``Tissue.APOE4`` are written with an underscore and get
their dot back only in delimited exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.functions import codes
from rnacohort.functions.columns import clamp_min, interaction_key, minutes_to_hours, pad_id
from rnacohort.functions.columns import parse_censored_age
from rnacohort.operators import specimens as sp
from rnacohort.operators.records import lookup_attach, select_ordered
from rnacohort.plans.donors import latest_donors, sequencing_apoe4
from rnacohort.operators.counts import with_samples
from rnacohort.plans.matrix import store_of
from rnacohort.plans.specimens import RESET_LIBRARY_BATCHES, exclude_specimens, mayo_tissue, rosmap_batches
from rnacohort.sources.delimited import export_csv
from rnacohort.sources.outputs import materialize, output_path, write_table
from rnacohort.sources.tables import Tables

QC4 = list(sp.QC4)

ROSMAP_COLUMNS = ["specimenID", "individualID", "diagnosis", "tissue", "race", "spanish", "apoe4_allele",
                  "sex", "final_batch", "pmi", "RIN", "RIN2", "age_death", *QC4]
MSBB_COLUMNS = ["specimenID", "individualID", "tissue", "BrodmannArea", "sex", "race", "spanish", "ethnicity",
                "age_death", "braaksc", "CDR", "plaqueMean", "ceradsc", "RIN", "RIN2", "diagnosis",
                "sequencingBatch", "barcode", "pmi", "apoeGenotype", "apoe4_allele", "Tissue_APOE4", *QC4]
MSBB_UNCENSORED_COLUMNS = ["specimenID", "tissue", "sex", "race", "spanish", "ethnicity", "age_death", "RIN",
                           "RIN2", "diagnosis", "sequencingBatch", "pmi", "apoe4_allele", *QC4]
MAYO_COLUMNS = ["specimenID", "tissue", "diagnosis", "apoe4_allele", "sex", "flowcell", "pmi", "RIN", "RIN2",
                "age_death", *QC4]

# Columns of the complete ROSMAP table, in the order of the exported file.
ROSMAP_EXPORT = [
    "individualID", "specimenID", "projid", "study", "tissue", "diagnosis", "apoe_genotype", "apoe4_allele",
    "Tissue_APOE4", "pmi", "braaksc", "ceradsc", "cogdx", "sex", "educ", "race", "spanish", "age_at_visit_max",
    "age_first_ad_dx", "age_death", "RIN", "RIN2", "libraryBatch", "sequencingBatch", "data_contribution",
    "final_batch", "libraryPrep", "readLength", "AlignmentSummaryMetrics_PCT_ADAPTER",
    "AlignmentSummaryMetrics_PCT_PF_READS_ALIGNED", "AlignmentSummaryMetrics_PF_READS_ALIGNED",
    "RnaSeqMetrics_MEDIAN_CV_COVERAGE", "RnaSeqMetrics_PCT_CODING_BASES", "RnaSeqMetrics_PCT_INTERGENIC_BASES",
    "RnaSeqMetrics_PCT_INTRONIC_BASES", "RnaSeqMetrics_PCT_RIBOSOMAL_BASES"]

# Covariates shared by every cohort, used for pooled and per-trait tables.
COMMON_COLUMNS = ["specimenID", "individualID", "diagnosis", "sex", "apoe4_allele", "pmi", "RIN", "RIN2",
                  "age_death", *QC4]

# ROSMAP tissue codes (other regions are not part of the RNA-seq study design).
ROSMAP_TISSUES = ("DLPFC", "ACC", "PCC")


class Inputs:
    """The cohort's input tables, read lazily once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.t = Tables(spark, base_dir)

    def donors(self) -> DataFrame:
        return latest_donors(self.t.donors)

    def counted(self) -> DataFrame:
        return self.t.gene_counts.select("specimen_id").distinct()

    def assays(self) -> DataFrame:
        return sp.clean_assays(self.t.assay_meta).select(
            "specimen_id", F.col("rin").alias("RIN"), F.col("rin2").alias("RIN2"), "library_batch",
            "sequencing_batch", "flowcell", "barcode")

    def qc(self) -> DataFrame:
        """One QC row per specimen under normalised names, keyed by ``specimen_id``."""
        q = sp.normalize_qc(self.t.qc_metrics)
        best = sp.best_qc_per_specimen(q, key="specimenID")
        return best.withColumnRenamed("specimenID", "specimen_id").drop("run_id")


def cohort_counts(inp: Inputs, specimens: DataFrame, key: str = "specimenID", alias_cer: bool = False) -> DataFrame:
    """The count matrix of the given specimens, read from the stored clean matrix.

    With ``alias_cer`` counted IDs are repaired (``_CER`` -> ``_CBE``) to match.
    """
    store = store_of(inp.spark, inp.base_dir)
    if alias_cer:
        store = store.renamed(sp.cer_to_cbe("specimen_id"))
    return store.matrix(specimens.select(F.col(key).alias("specimen_id")))


# ---------------------------------------------------------------------------
# ROSMAP


def rosmap_covariates(inp: Inputs, true_ages: bool = True) -> DataFrame:
    """ROSMAP modelling covariates (one row per specimen).

    Specimens: RNA-seq rows of the study's three brain regions, or of a tissue
    without a code, with no exclusion flag and a donor.  Joined (inner) to assays, QC metrics and the
    donors' latest clinical records; requires APOE4 dosage, pmi and RIN; then
    investigator exclusion lists are applied.  With ``true_ages`` the age of
    death is the true age (NULL when unknown), else the censored number.
    """
    s = (sp.rnaseq_specimens(inp.t.specimen_meta)
         .where((F.col("study") == "ROSMAP") & F.col("exclude").isNull()
                & (F.col("tissue_code").isNull() | F.col("tissue_code").isin(*ROSMAP_TISSUES))
                & F.col("individual_id").isNotNull())
         .select("specimen_id", "individual_id", F.col("tissue_code").alias("tissue"), "notes"))
    d = inp.donors().where(F.col("study") == "ROSMAP").select(
        "individual_id", codes.rosmap_diagnosis().alias("diagnosis"), "race", "spanish",
        codes.apoe4_dosage("apoe_genotype", strict=False).alias("apoe4_allele"),
        codes.rosmap_sex("msex").alias("sex"), "pmi", parse_censored_age("age_death").alias("age_death"))
    if true_ages:
        ages = inp.t.true_ages.select("individual_id", F.col("age_death").alias("_true_age"))
        d = d.join(ages, "individual_id", "left").withColumn("age_death", F.col("_true_age")).drop("_true_age")
    j = (s.join(inp.assays(), "specimen_id").join(inp.qc(), "specimen_id").join(d, "individual_id"))
    j = rosmap_batches(j)
    j = j.where(F.col("apoe4_allele").isNotNull() & F.col("pmi").isNotNull() & F.col("RIN").isNotNull())
    j = exclude_specimens(j, inp.t.sample_exclusions)
    return j.select(F.col("specimen_id").alias("specimenID"), F.col("individual_id").alias("individualID"),
                    *[c for c in ROSMAP_COLUMNS[2:]])


# ---------------------------------------------------------------------------
# MSBB


def msbb_tissue() -> Column:
    """Brodmann area code when known, else the tissue code of the region name."""
    return F.coalesce(codes.recode_strict("brodmann_area", codes.BRODMANN_CODES), F.col("tissue_code"))


def msbb_covariates(inp: Inputs, true_ages: bool = False) -> DataFrame:
    """MSBB covariates (censored ages unless ``true_ages``), one row per specimen.

    Specimens: counted RNA-seq rows with an explicit false exclusion flag;
    tissue from the Brodmann area.  Clinical recodes: CERAD to the ROSMAP
    scale, race code book, diagnosis from Braak, CERAD and CDR, APOE4 from
    sequencing calls, pmi from minutes to hours.  Specimens on the investigator
    exclusion lists are left out.
    """
    s = (sp.rnaseq_specimens(inp.t.specimen_meta)
         .where((F.col("study") == "MSBB") & F.coalesce(F.col("exclude") == F.lit(False), F.lit(False)))
         .join(inp.counted(), "specimen_id", "left_semi")
         .select("specimen_id", "individual_id", msbb_tissue().alias("tissue"),
                 F.col("brodmann_area").alias("BrodmannArea")))
    d = inp.donors().where(F.col("study") == "MSBB")
    d = d.withColumn("ceradsc", codes.recode_cerad("cerad").cast("int"))
    d = d.select(
        "individual_id", codes.sex_label("sex").alias("sex"), codes.msbb_race("race").alias("race"),
        codes.msbb_spanish("race").cast("int").alias("spanish"), "ethnicity",
        parse_censored_age("age_death").alias("age_death"), F.col("braak").alias("braaksc"),
        F.col("cdr").alias("CDR"), F.col("plaque_mean").alias("plaqueMean"), "ceradsc",
        codes.msbb_diagnosis("braak", "ceradsc", "cdr").alias("diagnosis"),
        minutes_to_hours("pmi").alias("pmi"), F.col("apoe_genotype").alias("apoeGenotype"))
    d = d.join(sequencing_apoe4(inp.t.apoe_calls), "individual_id", "left")
    if true_ages:
        ages = inp.t.true_ages.select("individual_id", F.col("age_death").alias("_true_age"))
        d = d.join(ages, "individual_id", "left").withColumn("age_death", F.col("_true_age")).drop("_true_age")
    j = (s.join(inp.assays(), "specimen_id").join(d, "individual_id").join(inp.qc(), "specimen_id"))
    j = exclude_specimens(j, inp.t.sample_exclusions)
    j = j.withColumns({"Tissue_APOE4": interaction_key(["tissue", "apoe4_allele"], "."),
                       "sequencingBatch": F.col("sequencing_batch")})
    return j.select(F.col("specimen_id").alias("specimenID"), F.col("individual_id").alias("individualID"),
                    *MSBB_COLUMNS[2:])


def msbb_uncensored(inp: Inputs) -> DataFrame:
    """MSBB modelling covariates with true ages; rows without a tissue are dropped."""
    return msbb_covariates(inp, true_ages=True).where(F.col("tissue").isNotNull()).select(*MSBB_UNCENSORED_COLUMNS)


# ---------------------------------------------------------------------------
# MAYO


def mayo_specimens(inp: Inputs) -> DataFrame:
    """MAYO covariates before filters, IDs repaired (``_CER`` -> ``_CBE``) on every table.

    Joined: donors (left, latest revision), assays (inner), QC (inner, the
    run with the most aligned reads).  pmi is the observed value.
    """
    counted = inp.counted().select(sp.cer_to_cbe("specimen_id").alias("specimen_id")).distinct()
    s = (inp.t.specimen_meta.where((F.col("study") == "MAYO") & (F.col("assay") == sp.RNASEQ))
         .select(sp.cer_to_cbe("specimen_id").alias("specimen_id"), "individual_id", "tissue",
                 "specimen_id_source")
         .dropDuplicates(["specimen_id"])
         .join(counted, "specimen_id", "left_semi"))
    d = inp.donors().where(F.col("study") == "MAYO").select(
        "individual_id", F.col("sex").alias("sex"), codes.mayo_diagnosis("diagnosis").alias("diagnosis"),
        codes.apoe4_dosage("apoe_genotype", strict=True).alias("apoe4_allele"),
        F.col("age_death").alias("_age_text"), F.col("pmi").alias("pmi"), "braak", "thal")
    assays = inp.assays().withColumn("specimen_id", sp.cer_to_cbe("specimen_id")).dropDuplicates(["specimen_id"])
    q = sp.normalize_qc(inp.t.qc_metrics).withColumn("specimenID", sp.cer_to_cbe("specimenID"))
    qc = sp.best_qc_per_specimen(q, key="specimenID").withColumnRenamed("specimenID", "specimen_id").drop("run_id")
    j = s.join(d, "individual_id", "left").join(assays, "specimen_id").join(qc, "specimen_id")
    return j.withColumn("tissue", mayo_tissue("tissue"))


def mayo_required(df: DataFrame) -> DataFrame:
    """Required fields: RIN, intronic fraction, age of death and specimen source."""
    return df.where(F.col("RIN").isNotNull() & F.col("RnaSeqMetrics_PCT_INTRONIC_BASES").isNotNull()
                    & F.col("_age_text").isNotNull() & F.col("specimen_id_source").isNotNull())


def mayo_pmi_specimens(inp: Inputs) -> DataFrame:
    """``(specimen_id, individual_id)`` of the MAYO specimens that a model of the post-mortem interval may learn from.

    They pass the covariate filters; specimens listed as outliers only are kept.
    """
    listed = inp.t.sample_exclusions.where("list_name <> 'outlier_list'")
    kept = exclude_specimens(mayo_required(mayo_specimens(inp)), listed)
    return kept.select("specimen_id", "individual_id").where("individual_id is not null")


def mayo_project(df: DataFrame, pmi: Column, flowcell: Column) -> DataFrame:
    return df.select(
        F.col("specimen_id").alias("specimenID"), "tissue", "diagnosis", F.col("apoe4_allele").cast("int"),
        "sex", flowcell.alias("flowcell"), pmi.alias("pmi"), "RIN", "RIN2",
        parse_censored_age("_age_text").alias("age_death"), *QC4)


def mayo_observed(inp: Inputs) -> DataFrame:
    """MAYO covariates with observed pmi (negatives clamped at 0), filtered and excluded."""
    j = exclude_specimens(mayo_required(mayo_specimens(inp)), inp.t.sample_exclusions)
    return mayo_project(j, clamp_min("pmi", 0.0), F.col("flowcell"))


def mayo_covariates(inp: Inputs, imputed: DataFrame | None) -> DataFrame:
    """MAYO covariates with pmi imputed before the filters; exclusions after imputation.

    ``imputed`` holds ``(individual_id, pmi)`` (observed or predicted, clamped);
    ``None`` keeps observed values.  The flowcell key joins the run with the
    specimen source, as the modelling input expects.
    """
    j = mayo_specimens(inp)
    if imputed is not None:
        imp = imputed.select("individual_id", F.col("pmi").alias("_imputed"))
        j = (j.join(imp, "individual_id", "left")
             .withColumn("pmi", F.coalesce(F.col("_imputed"), F.col("pmi"))).drop("_imputed"))
    j = exclude_specimens(mayo_required(j), inp.t.sample_exclusions)
    return mayo_project(j, clamp_min("pmi", 0.0), interaction_key(["flowcell", "specimen_id_source"], "."))


# ---------------------------------------------------------------------------
# Jobs


def covariates_with_metrics(inp: Inputs, cov: DataFrame, alias_cer: bool = False) -> tuple[DataFrame, DataFrame]:
    """The full and the cleaned covariate tables.

    Full: the modelling columns, then every QC metric family column of the
    specimen's best run.  Cleaned: the same after dropping metric columns that
    are all missing, all zero or constant (the modelling columns are
    protected, so a small cohort never loses a required covariate).
    """
    q = sp.normalize_qc(inp.t.qc_metrics)
    if alias_cer:
        q = q.withColumn("specimenID", sp.cer_to_cbe("specimenID"))
    q = sp.best_qc_per_specimen(q, key="specimenID")
    extra = [c for c in sp.family_columns(q) if c not in cov.columns]
    full = cov.join(q.select("specimenID", *extra), "specimenID", "left")
    full = select_ordered(full, cov.columns, keep_rest=True)
    cleaned = sp.prune_columns(full, protect=cov.columns, cols=extra)
    return full, cleaned


def _publish(spark: SparkSession, inp: Inputs, covariates: DataFrame, name: str, dest: str | None,
             metrics: bool = True, alias_cer: bool = False) -> DataFrame:
    """Write the covariates, then their metric tables and the counts of the same specimens."""
    root = dest or output_path(spark, name)
    cov = materialize(spark, covariates, name, dest=f"{root}/covariates")
    if metrics:
        full, cleaned = covariates_with_metrics(inp, cov, alias_cer)
        write_table(full, f"{root}/covariates_full")
        write_table(cleaned, f"{root}/covariates_cleaned")
    counts = cohort_counts(inp, cov, alias_cer=alias_cer).select("specimen_id", "feature", "count")
    write_table(counts, f"{root}/counts")
    return cov


def harmonize_rosmap(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """ROSMAP covariates (true ages) written with the count matrix cut to the same specimens."""
    inp = Inputs(spark, base_dir)
    return _publish(spark, inp, rosmap_covariates(inp), "rosmap", dest).select(*ROSMAP_COLUMNS)


def rosmap_full_table(inp: Inputs, covariates: DataFrame) -> DataFrame:
    """ROSMAP's modelling covariates completed with clinical, library and metric columns."""
    donors = inp.donors().where(F.col("study") == "ROSMAP").select(
        F.col("individual_id").alias("individualID"), pad_id("projid").alias("projid"), "study", "apoe_genotype",
        F.col("braak").alias("braaksc"), F.col("cerad").alias("ceradsc"), "cogdx", "educ")
    ages = inp.t.true_ages.select(F.col("individual_id").alias("individualID"), "age_at_visit_max", "age_first_ad_dx")
    notes = sp.rnaseq_specimens(inp.t.specimen_meta).select(F.col("specimen_id").alias("specimenID"), "notes")
    library = sp.clean_assays(inp.t.assay_meta).select(
        F.col("specimen_id").alias("specimenID"), "library_batch", "sequencing_batch",
        F.col("library_prep").alias("libraryPrep"), F.col("read_length").alias("readLength"))
    qc = sp.best_qc_per_specimen(sp.normalize_qc(inp.t.qc_metrics), key="specimenID")
    metrics = qc.select("specimenID", *[c for c in ROSMAP_EXPORT if c in qc.columns and c not in covariates.columns])
    full = (covariates.join(donors, "individualID").join(ages, "individualID", "left").join(notes, "specimenID", "left")
            .join(library, "specimenID", "left").join(metrics, "specimenID", "left"))
    reset = F.col("library_batch").isin(*RESET_LIBRARY_BATCHES)
    return rosmap_batches(full.drop("final_batch")).withColumns({
        "libraryBatch": F.when(reset, F.lit("9")).otherwise(F.col("library_batch")),
        "sequencingBatch": F.col("sequencing_batch"),
        "Tissue_APOE4": interaction_key(["tissue", "apoe4_allele"], ".")}).select(*ROSMAP_EXPORT)


def export_rosmap_covariates(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """The complete ROSMAP covariate table, written as comma-separated text and read back."""
    inp = Inputs(spark, base_dir)
    covariates = materialize(spark, rosmap_covariates(inp), "rosmap")
    return export_csv(rosmap_full_table(inp, covariates), dest or output_path(spark, "rosmap_csv"))


def harmonize_msbb(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """MSBB censored covariates and aligned counts; the uncensored table is written beside them."""
    inp = Inputs(spark, base_dir)
    root = dest or output_path(spark, "msbb")
    cov = _publish(spark, inp, msbb_covariates(inp), "msbb", root)
    write_table(msbb_uncensored(inp), f"{root}/covariates_uncensored")
    return cov.select(*MSBB_COLUMNS)


def harmonize_mayo(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """MAYO covariates with missing pmi imputed from panel expression, and aligned counts."""
    inp = Inputs(spark, base_dir)
    cov = mayo_covariates(inp, _imputed_pmi(spark, base_dir))
    return _publish(spark, inp, cov, "mayo", dest, alias_cer=True).select(*MAYO_COLUMNS)


def mayo_covariates_observed(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """MAYO covariates with observed pmi, written with the count matrix cut to the same specimens."""
    inp = Inputs(spark, base_dir)
    return _publish(spark, inp, mayo_observed(inp), "mayo_observed", dest, metrics=False, alias_cer=True) \
        .select(*MAYO_COLUMNS)


def cohort_age_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort's common covariates twice: ``censored`` ages and ``uncensored`` (true) ages.

    Both views are written to separate folders; the returned table stacks
    them with a ``view`` column.  An age without a true value is missing in the
    uncensored view, as for all MAYO donors, who have no true-age source.
    """
    inp = Inputs(spark, base_dir)
    cols = ["specimenID", "individualID", "study", "tissue", "diagnosis", "sex", "pmi", "RIN", "age_death"]
    censored = (rosmap_covariates(inp, true_ages=False).withColumn("study", F.lit("ROSMAP")).select(*cols)
                .unionByName(msbb_covariates(inp).withColumn("study", F.lit("MSBB")).select(*cols))
                .unionByName(_mayo_with_donor(inp).select(*cols)))
    uncensored = (rosmap_covariates(inp, true_ages=True).withColumn("study", F.lit("ROSMAP")).select(*cols)
                  .unionByName(msbb_covariates(inp, true_ages=True).withColumn("study", F.lit("MSBB"))
                               .select(*cols))
                  .unionByName(_mayo_with_donor(inp).drop("age_death").join(
                      inp.t.true_ages.select(F.col("individual_id").alias("individualID"), "age_death"), "individualID", "left")
                      .select(*cols)))
    root = output_path(spark, "age_views")
    views = {name: materialize(spark, view, "age_views", ("study",), f"{root}/{name}")
             for name, view in (("censored", censored), ("uncensored", uncensored))}
    return views["censored"].withColumn("view", F.lit("censored")).unionByName(views["uncensored"].withColumn("view", F.lit("uncensored")))


def _mayo_with_donor(inp: Inputs, covariates: DataFrame | None = None) -> DataFrame:
    """MAYO covariates (observed pmi unless given) with donor ID and study attached."""
    donor = (inp.t.specimen_meta.where((F.col("study") == "MAYO") & (F.col("assay") == sp.RNASEQ))
             .select(sp.cer_to_cbe("specimen_id").alias("specimenID"), F.col("individual_id").alias("individualID"))
             .dropDuplicates(["specimenID"]))
    cov = mayo_observed(inp) if covariates is None else covariates
    return cov.join(donor, "specimenID", "left").withColumn("study", F.lit("MAYO"))


# ---------------------------------------------------------------------------
# Trait subsets and pooling


def _traits_long(cov: DataFrame, traits: dict[str, Column], study: str) -> DataFrame:
    """One row per specimen and trait (``trait_value`` may be NULL), plus a no-trait row."""
    pairs = [F.struct(F.lit(name).alias("trait"), value.cast("double").alias("trait_value"))
             for name, value in [*traits.items(), ("none", F.lit(None))]]
    return cov.where(F.col("tissue").isNotNull()).select(
        F.lit(study).alias("study"), *COMMON_COLUMNS, "tissue", F.inline(F.array(*pairs)))


def _complete(df: DataFrame, require_no_trait: bool) -> DataFrame:
    """Complete cases over the projected covariates and the trait (the no-trait subset only when asked)."""
    cols = [*COMMON_COLUMNS, "tissue"]
    full = F.lit(True)
    for c in cols:
        full = full & F.col(c).isNotNull()
    with_trait = full & F.col("trait_value").isNotNull()
    no_trait = F.col("trait") == "none"
    return df.where(F.when(no_trait, full if require_no_trait else F.lit(True)).otherwise(with_trait))


def trait_subsets_long(inp: Inputs, mayo_pmi: DataFrame | None = None) -> DataFrame:
    """Covariates per cohort, tissue and trait, complete cases only.

    ROSMAP: Braak, CERAD and cognitive diagnosis, RIN at least 5.  MSBB: the
    same three (its cognitive score is CDR), after exclusion lists.  MAYO:
    Braak and Thal, on the covariates whose missing pmi was imputed
    (``mayo_pmi``: ``(individual_id, pmi)``; observed values when omitted).
    Every tissue also has a ``none`` subset; only MSBB requires complete
    cases there.
    """
    donors = inp.donors()
    ros_d = donors.where(F.col("study") == "ROSMAP").select(
        F.col("individual_id").alias("individualID"), "braak", "cerad", "cogdx")
    ros = rosmap_covariates(inp).join(ros_d, "individualID", "left").where(F.col("RIN") >= 5)
    ros = _complete(_traits_long(ros, {"braaksc": F.col("braak"), "ceradsc": F.col("cerad"),
                                       "cogdx": F.col("cogdx")}, "ROSMAP"), False)
    msbb = _complete(_traits_long(msbb_covariates(inp), {"braaksc": F.col("braaksc"), "ceradsc": F.col("ceradsc"),
                                         "cogdx": F.col("CDR")}, "MSBB"), True)
    mayo_d = donors.where(F.col("study") == "MAYO").select(
        F.col("individual_id").alias("individualID"), "braak", "thal")
    mayo_cov = mayo_covariates(inp, mayo_pmi) if mayo_pmi is not None else None
    mayo = _mayo_with_donor(inp, mayo_cov).join(mayo_d, "individualID", "left")
    mayo = _complete(_traits_long(mayo, {"braaksc": F.col("braak"), "thal": F.col("thal")}, "MAYO"), False)
    cols = ["study", "tissue", "trait", *COMMON_COLUMNS, "trait_value"]
    return ros.select(*cols).unionByName(mayo.select(*cols)).unionByName(msbb.select(*cols))


def modelling_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The covariate rows of all three cohorts under common columns; ``batch`` is each cohort's sequencing batch."""
    inp = Inputs(spark, base_dir)
    columns = ["study", *COMMON_COLUMNS, "tissue", "batch"]
    rosmap = rosmap_covariates(inp).withColumns({"study": F.lit("ROSMAP"), "batch": F.col("final_batch")})
    msbb = msbb_covariates(inp).withColumns({"study": F.lit("MSBB"), "batch": F.col("sequencingBatch")})
    mayo = _mayo_with_donor(inp, mayo_covariates(inp, _imputed_pmi(spark, base_dir))).withColumn("batch", F.col("flowcell"))
    return materialize(spark, rosmap.select(*columns).unionByName(msbb.select(*columns)).unionByName(mayo.select(*columns)),
                       "modelling_samples")


def trait_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The covariate rows of every trait subset, without writing their counts."""
    return materialize(spark, trait_subsets_long(Inputs(spark, base_dir), _imputed_pmi(spark, base_dir)), "trait_samples")


def _imputed_pmi(spark: SparkSession, base_dir: str) -> DataFrame:
    from rnacohort.plans.imputation import impute_pmi
    return impute_pmi(spark, base_dir).select("individual_id", "pmi")


def subset_counts(inp: Inputs, subsets: DataFrame, by: list[str]) -> DataFrame:
    """The subsets' counts, fanned out to every subset that holds the specimen (one join, no per-subset loop)."""
    keys = subsets.select(F.col("specimenID").alias("specimen_id"), *by).distinct()
    return with_samples(cohort_counts(inp, subsets, alias_cer=True), keys, "specimen_id")


def _write_subsets(spark: SparkSession, base_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Covariates and counts of every (cohort, tissue, trait) subset, each written to its own partition."""
    inp, by = Inputs(spark, base_dir), ["study", "tissue", "trait"]
    cov = materialize(spark, trait_subsets_long(inp, _imputed_pmi(spark, base_dir)), "trait_subsets", by, f"{root}/covariates")
    return cov, materialize(spark, subset_counts(inp, cov, by), "subset_counts", by, f"{root}/counts", few=True)


def trait_subsets(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Complete-case covariates per cohort, tissue and trait, written with the counts of the same specimens."""
    cov, _ = _write_subsets(spark, base_dir, dest or output_path(spark, "trait_subsets"))
    return cov.select("study", "tissue", "trait", *COMMON_COLUMNS, "trait_value")


def write_trait_partitions(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Write every (cohort, tissue, trait) subset's covariates and counts to its own partition.

    The tissue is a partition folder, not a column in the files.  Returns one
    row per written partition with its specimen and count-row totals.
    """
    by = ["study", "tissue", "trait"]
    cov, counts = _write_subsets(spark, base_dir, dest or output_path(spark, "trait_partitions"))
    specimens = cov.groupBy(*by).agg(F.count("*").alias("specimens"))
    written = counts.groupBy(*by).agg(F.count("*").alias("count_rows"))
    return specimens.join(written, by, "left").select(*by, "specimens", F.coalesce("count_rows", F.lit(0))
                                                      .alias("count_rows"))


def pool_trait_dataset(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Per cohort and trait: the tissue subsets stacked, donor IDs attached by lookup, counts cut.

    Returns the pooled covariates (one row per cohort, trait and specimen);
    the pooled counts are written partitioned by cohort and trait.
    """
    inp = Inputs(spark, base_dir)
    subsets = (trait_subsets_long(inp, _imputed_pmi(spark, base_dir))
               .where(F.col("trait") != "none").drop("individualID"))
    lookup = (inp.t.specimen_meta.where(F.col("assay") == sp.RNASEQ)
              .select(sp.cer_to_cbe("specimen_id").alias("specimenID"), F.col("individual_id").alias("individualID")))
    pooled = lookup_attach(subsets, lookup, "specimenID", ["individualID"])
    root = dest or output_path(spark, "pooled_traits")
    pooled = materialize(spark, pooled, "pooled_traits", partition_by=("study", "trait"), dest=f"{root}/covariates")
    write_table(subset_counts(inp, pooled, ["study", "trait"]), f"{root}/counts", partition_by=("study", "trait"), few=True)
    return pooled.select("study", "trait", "tissue", *COMMON_COLUMNS, "trait_value")
