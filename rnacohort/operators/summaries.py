"""Per-gene, per-group statistics of an expression or count matrix.

All statistics are grouped aggregates over the long matrix joined to a
specimen-to-group table (one short row per specimen, broadcast).  Quartiles are
exact: values are first counted by coarse parts of their range, and only those
in a part that holds a quartile are then put in order.  No group's values are
ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnacohort.functions.columns import gene_id
from rnacohort.operators.counts import short_table
from rnacohort.session import checkpoint_root

SUMMARY_COLUMNS = ("ensembl_gene_id", "minimumLogCPM", "quartile1LogCPM", "medianLogCPM",
                   "meanLogCPM", "quartile3LogCPM", "maximumLogCPM", "tissue")
QUARTILES = (0.25, 0.5, 0.75)
#: Parts into which a unit of the values' range is cut to find where a quantile lies.
PARTS = 4
#: The part of missing values, below all others.
NO_PART = -2**63


def with_groups(values: DataFrame, samples: DataFrame, group: str, key: str = "specimen_id") -> DataFrame:
    """Matrix cells of specimens that belong to a group, tagged with the group."""
    groups = samples.select(key, group).where(F.col(group).isNotNull()).dropDuplicates([key])
    return values.join(short_table(groups), key)


def ranked_values(cells: DataFrame, keys: Sequence[str], ranks: Sequence[Column], extent: bool = True) -> DataFrame:
    """Per key: ``n`` values, ``rows``, ``at``, the values at the given ranks, and with ``extent`` also ``low``, ``mean`` and ``high``.

    Ranks count from 0 and are expressions over ``n``; ``at`` maps each to its value.
    """
    # Missing values have a part of their own. As no part is NULL, joins need not work out every value twice to rule that out.
    part = F.coalesce(F.floor(F.col("value") * PARTS), F.lit(NO_PART))
    cells = cells.select(*keys, "value", part.alias("part"))
    sums = [F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")] if extent else []
    parts = cells.groupBy(*keys, "part").agg(F.count("value").alias("inside"), F.count("*").alias("rows"), *sums)
    group = Window.partitionBy(*keys)
    through = F.sum("inside").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    checkpoint_root(cells.sparkSession)
    parts = parts.checkpoint().withColumns({"n": F.sum("inside").over(group), "before": through - F.col("inside")})
    held = F.filter(F.array_distinct(F.array(*[r.cast("long") for r in ranks])),
                    lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("inside")))
    wanted = short_table(parts.select(*keys, "part", "before", held.alias("held")).where(F.size("held") > 0)
                         .withColumn("place", F.monotonically_increasing_id()))
    near = cells.join(wanted.select(*keys, "part", "place"), [*keys, "part"]).select("place", "value")
    ordered = near.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("value")) - 1)
    found = ordered.join(wanted.drop("part"), "place").withColumn("rank", F.col("rank") + F.col("before")).where(
        F.array_contains("held", F.col("rank")))
    at = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    whole = [F.min("low").alias("low"), F.try_divide(F.sum("total"), F.sum("inside")).alias("mean"), F.max("high").alias("high")] if extent else []
    totals = parts.groupBy(*keys).agg(F.sum("inside").alias("n"), F.sum("rows").alias("rows"), *whole)
    return totals.join(at, list(keys), "left")


def distributions(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: minimum, type-7 quartiles, mean and maximum of ``value``, under the summary's column names."""
    positions = [F.lit(p) * (F.col("n") - 1) for p in QUARTILES]
    found = ranked_values(cells, keys, [f(p) for p in positions for f in (F.floor, F.ceil)])

    def quartile(position: Column) -> Column:
        below, above = F.floor(position), F.ceil(position)
        between = (above - position) * F.col("at")[below] + (position - below) * F.col("at")[above]
        return F.when(below == above, F.col("at")[below]).otherwise(between)

    first, median, third = map(quartile, positions)
    return found.select(*keys, F.col("low").alias("minimumLogCPM"), first.alias("quartile1LogCPM"), median.alias("medianLogCPM"),
                        F.col("mean").alias("meanLogCPM"), third.alias("quartile3LogCPM"), F.col("high").alias("maximumLogCPM"))


def expression_summary(values: DataFrame, samples: DataFrame, group: str = "tissue_code") -> DataFrame:
    """Per gene ID and group: min, type-7 quartiles, mean and max of ``value``."""
    tagged = with_groups(values, samples, group).withColumn("ensembl_gene_id", gene_id("feature"))
    return distributions(tagged, ["ensembl_gene_id", group]).withColumnRenamed(group, "tissue").select(*SUMMARY_COLUMNS)


def approx_quantiles(values: DataFrame, group: str = "tissue_code", probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Per group and feature: the specimen count and, for each quantile, the value of the specimen nearest to it.

    ``values`` are matrix cells tagged with their group.
    Quantiles are not interpolated, so each is a value that occurs in the group.
    """
    ranks = [F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1)) - 1 for p in probs]
    found = ranked_values(values, [group, "feature"], ranks, extent=False)
    return found.select(group, "feature", F.col("rows").alias("n_specimens"),
                        *[F.col("at")[r].alias(f"q{i + 1}") for i, r in enumerate(ranks)])


def detection_by_group(matrix: DataFrame, samples: DataFrame, group: str = "tissue_code") -> DataFrame:
    """Per group and feature: specimens, specimens with a positive count and their fraction."""
    tagged = with_groups(matrix, samples, group)
    agg = tagged.groupBy(group, "feature").agg(
        F.count("*").alias("n_specimens"), F.count_if(F.col("count") > 0).alias("n_detected"))
    return agg.withColumn("detected_fraction", F.col("n_detected") / F.col("n_specimens"))


def approx_deciles(per_specimen: DataFrame, value: str, group: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact ``n`` and approximate deciles 1..9 of ``value``, one row per decile."""
    probs = [d / 10 for d in range(1, 10)]
    agg = per_specimen.groupBy(group).agg(
        F.count("*").alias("n"), F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(group, "n", F.posexplode("_q").alias("_pos", value)).select(
        group, (F.col("_pos") + 1).cast("int").alias("decile"), "n", value)
