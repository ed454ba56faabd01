"""Count deliveries, the long count matrix and its normalisation.

A count delivery is the set of rows of one ``(run_id, specimen_id)`` pair
carrying one ``delivered_at``.  Raw input repeats some rows verbatim and
re-delivers some pairs later with corrected counts, so every job starts from
the *clean counts*: exact copies once, and only the rows of each pair's latest
delivery (an earlier delivery is superseded as a whole).

Matrices are long and dense: one row per ``(specimen_id, feature)`` with zeros
kept, because zeros have a finite log-CPM and count towards prevalence and
quantiles.

Partitioning.  The latest-delivery table has one row per delivery (thousands
of times smaller than the counts) and is broadcast to the count rows.  It tells
which deliveries repeat a feature and which specimens have several runs; only
their rows are grouped, on ``(specimen_id, feature)``, while all others are
already cells of the matrix and are never shuffled.  Nothing is ever
partitioned on ``specimen_id`` alone: a pooled reference specimen can hold a
large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnacohort.functions.codes import SUMMARY_FEATURES
from rnacohort.functions.columns import gene_id
from rnacohort.session import checkpoint_root

DELIVERY_KEY = ("run_id", "specimen_id")
ROW_KEY = ("run_id", "specimen_id", "feature", "delivered_at")

# Largest number of specimens, deliveries or genes whose table (one short row each) is
# broadcast to every task; beyond it their join is a shuffle join.
MAX_BROADCAST_SPECIMENS = 2_000_000


def is_summary_feature(c: Column | str = "feature") -> Column:
    """True for the aligner's four summary rows (exact case)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*SUMMARY_FEATURES)


def latest_deliveries(counts: DataFrame) -> DataFrame:
    """``(run_id, specimen_id, delivered_at)`` of each pair's latest delivery."""
    return counts.groupBy(*DELIVERY_KEY).agg(F.max("delivered_at").alias("delivered_at"))


def short_table(df: DataFrame) -> DataFrame:
    """A table of specimens, deliveries or genes, built at once and broadcast in joins unless it is very long.

    Left to adaptive execution, the count rows that it joins would be shuffled
    before its size is seen.
    """
    checkpoint_root(df.sparkSession)
    built = df.checkpoint()
    return F.broadcast(built) if built.count() <= MAX_BROADCAST_SPECIMENS else built


def latest_rows(counts: DataFrame) -> DataFrame:
    """Rows of each pair's latest delivery, copies not yet removed.

    Enough for anything insensitive to copies (distinct keys, minima), and
    cheap: the per-pair table is small and joined without shuffling the rows.
    """
    return counts.join(short_table(latest_deliveries(counts)), list(DELIVERY_KEY) + ["delivered_at"], "left_semi")


def described_deliveries(counts: DataFrame) -> DataFrame:
    """Each pair's latest delivery: ``(run_id, specimen_id, delivered_at, repeats, shared)``.

    ``repeats`` tells whether some feature has several rows in it, ``shared``
    whether its specimen was counted in other runs too.  Features are numbered
    and marked as bits, 64 in one number, so that the rows of a delivery are
    combined before the shuffle.
    """
    listed = counts.select("feature").distinct().agg(F.array_sort(F.collect_list("feature")).alias("all"))
    numbers = short_table(listed.select(F.posexplode("all").alias("number", "feature")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)
    marked = counts.join(numbers, "feature", "left").groupBy(*DELIVERY_KEY, "delivered_at", F.expr("number div 64").alias("bucket")).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(bit)).alias("features"))
    repeats = F.sum("rows") > F.coalesce(F.sum("features"), F.lit(0))
    latest = (marked.groupBy(*DELIVERY_KEY, "delivered_at").agg(repeats.alias("repeats"))
              .groupBy(*DELIVERY_KEY).agg(F.max_by(F.struct("delivered_at", "repeats"), "delivered_at").alias("last")))
    return latest.select(*DELIVERY_KEY, "last.*", (F.count("*").over(Window.partitionBy("specimen_id")) > 1).alias("shared"))


def described_rows(counts: DataFrame) -> DataFrame:
    """Rows of each pair's latest delivery, copies not yet removed, with what ``described_deliveries`` tells of it."""
    return counts.join(short_table(described_deliveries(counts)), [*DELIVERY_KEY, "delivered_at"])


def clean_counts(counts: DataFrame) -> DataFrame:
    """Exact copies once; per ``(run_id, specimen_id)`` only its latest delivery.

    Only deliveries that repeat a feature are shuffled.
    """
    rows = described_rows(counts)
    once = rows.where("repeats").dropDuplicates(list(ROW_KEY))
    return rows.where("not repeats").unionByName(once).select(counts.columns)


def count_matrix(counts: DataFrame) -> DataFrame:
    """Long ``(specimen_id, feature, count)`` matrix of raw delivery data: summary rows dropped, runs summed.

    The rows of a specimen with one run that repeats no feature are its cells.
    All others are combined before they are shuffled.
    """
    genes = described_rows(counts).where(~is_summary_feature("feature"))
    cells = genes.where("not repeats and not shared").select("specimen_id", "feature", "count")
    # Where features are repeated, each run counts once; the other runs are summed as they are.
    runs = genes.where("repeats or shared").groupBy("specimen_id", "feature", F.expr("if(repeats, run_id, null)").alias("run")).agg(
        F.sum("count").alias("total"), F.max("count").alias("once"))
    summed = runs.groupBy("specimen_id", "feature").agg(F.sum(F.expr("if(run is null, total, once)")).alias("count"))
    return cells.unionByName(summed)


def library_sizes(matrix: DataFrame) -> DataFrame:
    """Per specimen, the total of its matrix counts (``library``)."""
    return matrix.groupBy("specimen_id").agg(F.sum("count").alias("library"))


def log_cpm_value(count: str, library: str) -> Column:
    """log2 counts per million of a cell; zeros give a finite value."""
    return F.log2((F.col(count) + F.lit(0.5)) / (F.col(library) + F.lit(1.0)) * F.lit(1e6))


def with_samples(cells: DataFrame, samples: DataFrame, key: str) -> DataFrame:
    """Matrix cells with the columns of their samples, which are broadcast unless there are very many: no cell is shuffled."""
    return cells.join(short_table(samples), key)


def log_cpm(matrix: DataFrame, n_specimens: int | None = None) -> DataFrame:
    """``log2((count + 0.5) / (library + 1) * 1e6)`` per cell; zeros give a finite value.

    The library table has one row per specimen and is joined back.  When
    ``n_specimens`` (an upper bound on the matrix's specimens) is known and at
    most ``MAX_BROADCAST_SPECIMENS``, the library table is broadcast: adaptive
    execution alone may otherwise see the compressed matrix shuffle as small
    and broadcast the matrix instead.  Beyond the bound it is a shuffle join
    (adaptive skew splitting handles a heavy specimen).  A window over
    ``specimen_id`` would put a heavy specimen's whole column into one task.
    """
    lib = library_sizes(matrix)
    if n_specimens is not None and n_specimens <= MAX_BROADCAST_SPECIMENS:
        lib = F.broadcast(lib)
    return (matrix.join(lib, "specimen_id")
            .select("specimen_id", "feature", log_cpm_value("count", "library").alias("value")))


def matrix_specimens(counts: DataFrame) -> DataFrame:
    """Distinct specimens that have matrix cells: a clean, non-summary count row.

    Cheap: the latest-delivery filter is a broadcast semi join and the
    distinct is combined map-side, so the count rows are never shuffled.
    """
    return latest_rows(counts).where(~is_summary_feature("feature")).select("specimen_id").distinct()


def filter_expressed(values: DataFrame, minimum: float = 1.0, fraction: float = 0.5,
                     specimens: DataFrame | None = None) -> DataFrame:
    """Features whose value is at least ``minimum`` in at least ``fraction`` of all specimens.

    Both bounds are inclusive.  The specimen total is a scalar subquery over
    ``specimens`` (the matrix's distinct specimens; by default taken from
    ``values``).  Returns ``(feature, n_expressed, n_specimens)``.
    """
    source = specimens if specimens is not None else values
    n_specimens = source.select(F.count_distinct("specimen_id")).scalar()
    per_feature = values.groupBy("feature").agg(
        F.count_if(F.col("value") >= F.lit(minimum)).alias("n_expressed"))
    return (per_feature
            .withColumn("n_specimens", n_specimens.cast("long"))
            .where(F.col("n_expressed") >= F.lit(fraction) * F.col("n_specimens"))
            .select("feature", F.col("n_expressed").cast("long"), "n_specimens"))


def align_matrix(matrix: DataFrame, samples: DataFrame, key: str = "specimen_id") -> DataFrame:
    """Restrict a matrix to the specimens of a sample table (byte-exact semi join)."""
    return matrix.join(samples.select(key).distinct(), key, "left_semi")


def alignment_report(matrix: DataFrame, samples: DataFrame, key: str = "specimen_id") -> DataFrame:
    """``(specimen_id, problem)``: counted specimens the metadata lacks and samples without counts."""
    counted = matrix.select(key).distinct()
    described = samples.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = counted.join(described, key, "left_anti").withColumn("problem", F.lit("not_in_metadata"))
    missing = described.join(counted, key, "left_anti").withColumn("problem", F.lit("no_counts"))
    return unknown.unionByName(missing)


def restrict_to_panel(matrix: DataFrame, panel: DataFrame, panel_col: str = "x") -> DataFrame:
    """Matrix rows whose gene ID (feature without version) is a panel gene's ID."""
    genes = panel.select(gene_id(panel_col).alias("_gene")).distinct()
    return matrix.join(short_table(genes), gene_id("feature") == F.col("_gene"), "left_semi")


def merge_count_batches(counts: DataFrame, matrix: DataFrame | None = None) -> DataFrame:
    """Merge run batches onto the first run's gene set.

    ``counts`` is raw delivery data.  The first batch is the run with the
    earliest clean delivery (ties: smallest ``run_id``); its features,
    summary rows excluded, fix the gene set ``F``.  Every specimen gets one
    row per feature of ``F``; a feature it never had is NULL, not zero, and
    features outside ``F`` are dropped.

    Run and specimen list come from the table of latest deliveries, the gene
    set from the rows of that run; both are broadcast to the clean ``matrix``,
    which is built when it is not given.  Missing cells are produced per specimen from
    ``array_except`` of the gene set (a sorted array bounded by the gene
    count) and the specimen's own features, so no specimen-by-gene cross
    join is built; only specimens that lack a feature have theirs gathered.
    """
    latest = short_table(latest_deliveries(counts).dropna())
    first_run = latest.groupBy("run_id").agg(F.min("delivered_at").alias("first")).orderBy("first", "run_id").select("run_id").limit(1)
    first = latest.join(first_run, "run_id", "left_semi")
    gene_set = short_table(counts.join(short_table(first), [*DELIVERY_KEY, "delivered_at"], "left_semi")
                           .where(~is_summary_feature("feature"))
                           .select("feature").distinct())
    present = (count_matrix(counts) if matrix is None else matrix).join(gene_set, "feature", "left_semi")
    all_genes = gene_set.select(F.array_sort(F.collect_list("feature"))).scalar()
    specimens = latest.select("specimen_id").distinct()
    found = present.groupBy("specimen_id").agg(F.count("*").alias("_n"))
    lacking = short_table(specimens.join(found, "specimen_id", "left").where(
        F.coalesce("_n", F.lit(0)) < F.size(all_genes)).select("specimen_id"))
    have = present.join(lacking, "specimen_id", "left_semi").groupBy("specimen_id").agg(F.collect_set("feature").alias("_have"))
    absent = (lacking.join(have, "specimen_id", "left")
              .select("specimen_id",
                      F.explode(F.array_except(all_genes, F.coalesce(
                          F.col("_have"), F.array().cast("array<string>")))).alias("feature"))
              .withColumn("count", F.lit(None).cast("long")))
    return present.select("specimen_id", "feature", "count").unionByName(absent)


def specimen_library_sizes(clean: DataFrame) -> DataFrame:
    """Per specimen over all its clean runs: library size and the four unassigned totals."""
    def summed(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("feature") == name, F.col("count"))), F.lit(0)).cast("long")

    agg = clean.groupBy("specimen_id").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.coalesce(F.sum(F.when(~F.col("feature").startswith("N_"), F.col("count"))),
                   F.lit(0)).cast("long").alias("library_size"),
        summed("N_unmapped").alias("n_unmapped"),
        summed("N_multimapping").alias("n_multimapping"),
        summed("N_noFeature").alias("n_nofeature"),
        summed("N_ambiguous").alias("n_ambiguous"),
    )
    total = (F.col("library_size") + F.col("n_unmapped") + F.col("n_multimapping")
             + F.col("n_nofeature") + F.col("n_ambiguous"))
    return agg.withColumn("assigned_fraction",
                          F.when(total != 0, F.col("library_size") / total))


def count_validation_report(counts: DataFrame) -> DataFrame:
    """Per latest delivery of raw data: rows, distinct features, features missing from the global set,
    summary rows, negative counts and whether it is complete.

    Exact copies count once.  They are looked for only in deliveries that repeat
    a feature; in all others every row has a feature of its own.
    """
    rows = described_rows(counts)
    n_all = rows.select(F.count_distinct("feature")).scalar()

    def report(some: DataFrame, n_features: Column) -> DataFrame:
        return some.groupBy(*DELIVERY_KEY).agg(
            F.count("*").alias("n_rows"),
            n_features.alias("n_features"),
            F.count_if(is_summary_feature("feature")).alias("summary_rows"),
            F.count_if(F.col("count") < 0).alias("negative_counts"),
        )

    repeating = rows.where("repeats").repartition(*DELIVERY_KEY).distinct()
    per = report(rows.where("not repeats"), F.count("*")).unionByName(report(repeating, F.count_distinct("feature")))
    per = per.withColumn("missing_features", (n_all - F.col("n_features")).cast("long"))
    return per.select(
        "run_id", "specimen_id", "n_rows", "n_features", "missing_features",
        "summary_rows", "negative_counts",
        ((F.col("missing_features") == 0) & (F.col("n_rows") == F.col("n_features"))
         & (F.col("summary_rows") == 4)).alias("complete"))


def delivery_audit(counts: DataFrame) -> DataFrame:
    """Per run: rows, repeated and superseded rows, arrival span and re-delivered specimens.

    The raw counts are partitioned once on ``(run_id, specimen_id)``; the three
    levels of aggregation (row, delivery, pair) all reuse that partitioning and
    each shrinks the data before the final small per-run roll-up.
    """
    rows = (counts.repartition(*DELIVERY_KEY)
            .groupBy(*ROW_KEY).agg(F.count("*").alias("copies")))
    deliveries = rows.groupBy("run_id", "specimen_id", "delivered_at").agg(
        F.count("*").alias("distinct_rows"), F.sum("copies").alias("rows"))
    pairs = deliveries.groupBy(*DELIVERY_KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        (F.sum("distinct_rows") - F.max_by("distinct_rows", "delivered_at")).alias("superseded"),
        F.count("*").alias("n_deliveries"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    return pairs.groupBy("run_id").agg(
        F.count("*").alias("specimens"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.sum("superseded").cast("long").alias("superseded_rows"),
        F.min("first").alias("first_delivered_at"),
        F.max("last").alias("last_delivered_at"),
        F.count_if(F.col("n_deliveries") > 1).alias("redelivered_specimens"),
    )


def late_runs(counts: DataFrame, assays: DataFrame, min_days: int = 90) -> DataFrame:
    """Runs whose first delivery came ``min_days`` or more after the run was sequenced."""
    sequenced = (assays.where(F.col("flowcell").isNotNull())
                 .groupBy(F.col("flowcell").alias("run_id"))
                 .agg(F.min("sequenced_at").alias("sequenced_at")))
    first = counts.groupBy("run_id").agg(F.min("delivered_at").alias("first_delivered_at"))
    lag = F.floor((F.unix_micros("first_delivered_at") - F.unix_micros("sequenced_at"))
                  / F.lit(86_400_000_000.0)).cast("long")
    return (first.join(sequenced, "run_id")
            .select("run_id", "sequenced_at", "first_delivered_at", lag.alias("lag_days"))
            .where(F.col("lag_days") >= min_days))


def features_by_gene(matrix: DataFrame) -> DataFrame:
    """Adds ``ensembl_gene_id``: the feature without its version suffix."""
    return matrix.withColumn("ensembl_gene_id", gene_id("feature"))
