"""Physical-plan properties: filters and columns reach the scan, no Python in relational jobs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rnacohort.operators import counts as cn
from rnacohort.plans import donors, specimens
from rnacohort.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_cells_shuffle_on_specimen_and_feature(spark, small_dir):
    """De-duplication and the per-cell sum share one shuffle keyed by (specimen, feature);
    only map-side-combined per-specimen totals are shuffled by specimen alone."""
    text = plan_text(cn.log_cpm(cn.count_matrix(Tables(spark, small_dir).gene_counts)))
    assert re.search(r"hashpartitioning\(specimen_id#\d+, feature#\d+", text)
    for line in text.splitlines():
        if re.search(r"Exchange hashpartitioning\(specimen_id#\d+, \d+\)", line):
            assert "partial_sum" in text


def test_outlier_scores_do_not_shuffle_cells_for_the_typical_profile(spark):
    from rnacohort.plans.quality import outlier_scores
    values = spark.createDataFrame([(f"s{i}", f"g{j}", float(i * j % 5)) for i in range(4) for j in range(6)], "specimen_id string, feature string, value double")
    samples = spark.createDataFrame([(f"s{i}", "A", "x") for i in range(4)], "specimen_id string, study string, tissue string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = outlier_scores(values, samples)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and not re.search(r"SortMergeJoin \[[^]]*feature", text)


def test_plain_deliveries_enter_the_matrix_without_a_shuffle(spark, small_dir):
    text = plan_text(cn.count_matrix(Tables(spark, small_dir).gene_counts))
    cells = text[text.index("Union"):text.index("HashAggregate", text.index("Union"))]
    assert "BroadcastHashJoin" in cells and "Exchange hashpartitioning" not in cells


def test_ranks_need_no_second_look_at_each_value(spark):
    from rnacohort.operators.summaries import ranked_values
    counts = spark.createDataFrame([("g1", 2), ("g1", 8), ("g1", None)], "feature string, count long")
    found = ranked_values(counts.select("feature", F.log2("count").alias("value")), ["feature"], [F.lit(0), F.lit(1)])
    assert "isnotnull(FLOOR" not in plan_text(found)
    row = found.first()
    assert (row["rows"], row["n"], row["low"], row["mean"], row["high"], row["at"]) == (3, 2, 1.0, 2.0, 3.0, {0: 1.0, 1: 3.0})
