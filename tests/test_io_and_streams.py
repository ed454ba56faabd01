"""Sources, sinks and incremental jobs: round trips, restarts and format errors."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from rnacohort.operators import counts as cn
from rnacohort.streaming import deliveries

T0 = dt.datetime(2021, 3, 1, 23, 30)
SCHEMA = "run_id string, specimen_id string, feature string, count long, delivered_at timestamp"


def _batch_totals(raw):
    clean = cn.clean_counts(raw)
    per = raw.groupBy("run_id", "specimen_id").agg(
        F.max("delivered_at").alias("latest_delivered_at"), F.count_distinct("delivered_at").alias("deliveries"))
    lib = clean.groupBy("run_id", "specimen_id").agg(
        F.sum(F.when(~F.col("feature").startswith("N_"), F.col("count")).otherwise(0)).alias("library_size"),
        F.count_distinct("feature").alias("n_features"))
    return per.join(lib, ["run_id", "specimen_id"])


def test_stream_totals_resume_without_double_counting(spark, scratch_dir):
    src = f"{scratch_dir}/incoming"
    later = T0 + dt.timedelta(days=40)
    part1 = spark.createDataFrame([("r1", "s1", "g1", 5, T0), ("r1", "s1", "g2", 6, T0),
                                   ("r1", "s1", "N_unmapped", 9, T0)], SCHEMA)
    # Made-up late deliveries: a verbatim repeat, a re-delivery with corrected counts,
    # and a row of an older delivery arriving after the newer one.
    part2 = spark.createDataFrame([("r1", "s1", "g1", 5, T0), ("r1", "s2", "g1", 1, T0),
                                   ("r1", "s1", "g1", 50, later)], SCHEMA)
    part3 = spark.createDataFrame([("r1", "s1", "g2", 60, later), ("r1", "s1", "g1", 50, later),
                                   ("r1", "s2", "g2", 2, T0 - dt.timedelta(days=1))], SCHEMA)
    dest, ckpt = f"{scratch_dir}/totals", f"{scratch_dir}/ckpt"
    part1.write.parquet(f"{src}/p1")
    deliveries.run_delivery_totals(spark, f"{src}/*", dest, ckpt).collect()
    part2.write.parquet(f"{src}/p2")
    deliveries.run_delivery_totals(spark, f"{src}/*", dest, ckpt).collect()
    part3.write.parquet(f"{src}/p3")
    got = deliveries.run_delivery_totals(spark, f"{src}/*", dest, ckpt)
    again = deliveries.run_delivery_totals(spark, f"{src}/*", dest, ckpt)
    want = _batch_totals(part1.unionByName(part2).unionByName(part3))
    cols = ["run_id", "specimen_id", "latest_delivered_at", "deliveries", "library_size", "n_features"]
    def as_rows(df):
        return sorted(tuple(r) for r in df.select(*cols).collect())
    assert as_rows(got) == as_rows(want) == as_rows(again)


def test_stream_totals_write_no_folder_per_run(spark, scratch_dir):
    rows = [(f"r{i}", "s1", f"g{j}", 1 << 40, T0) for i in range(20) for j in range(70)] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/many/p1")
    got = deliveries.run_delivery_totals(spark, f"{scratch_dir}/many/*", f"{scratch_dir}/mt", f"{scratch_dir}/mc")
    assert {(r.run_id, r.library_size, r.n_features) for r in got.collect()} == {(f"r{i}", 70 << 40, 70) for i in range(20)}
    assert len(spark.read.parquet(f"{scratch_dir}/mt/updates").inputFiles()) <= 8


def test_stream_daily_counts_use_utc_days(spark, scratch_dir):
    src = f"{scratch_dir}/daily"
    rows = spark.createDataFrame([("r1", "s1", "g1", 1, T0), ("r1", "s1", "g1", 1, T0), ("r2", "s2", "g1", 1, T0),
                                  ("r2", "s3", "g1", 1, T0 + dt.timedelta(hours=1))], SCHEMA)
    rows.write.parquet(f"{src}/p1")
    got = deliveries.run_daily_deliveries(spark, f"{src}/*", f"{scratch_dir}/dt", f"{scratch_dir}/dc")
    assert sorted(tuple(r) for r in got.collect()) == [
        (dt.date(2021, 3, 1), 3, 2, 2), (dt.date(2021, 3, 2), 1, 1, 1)]


def test_donor_upsert_keeps_newest_revision(spark, scratch_dir):
    from rnacohort.plans.donors import DONOR_COLUMNS, upsert_donors
    cols = ", ".join(f"{c} {'timestamp' if c == 'revised_at' else 'double' if c == 'pmi' else 'string'}"
                     for c in DONOR_COLUMNS)
    blank = {c: None for c in DONOR_COLUMNS}

    def rev(i, day, pmi):
        return tuple({**blank, "individual_id": i, "study": "MAYO", "pmi": pmi,
                      "revised_at": T0 + dt.timedelta(days=day)}[c] for c in DONOR_COLUMNS)
    dest = f"{scratch_dir}/donors"
    upsert_donors(spark, spark.createDataFrame([rev("a", 0, 1.0), rev("b", 0, 2.0)], cols), dest)
    # A later revision turns a's pmi to NULL; an older revision of b arrives late.
    got = upsert_donors(spark, spark.createDataFrame([rev("a", 5, None), rev("b", -3, 9.0)], cols), dest)
    assert sorted((r.individual_id, r.pmi) for r in got.collect()) == [("a", None), ("b", 2.0)]


def test_publish_appends_versioned_row_with_inherited_tags(spark, scratch_dir):
    from rnacohort.sources import manifest as mf
    schema = ("artifact_id string, parent_id string, name string, version int, created_at timestamp, "
              "used array<string>, annotations array<struct<key:string,values:array<string>>>, activity string")
    tags = [{"key": "study", "values": ["MSBB"]}, {"key": "tissue", "values": ["FP"]}]
    manifest = spark.createDataFrame([("A1", "F", "x.tsv", 1, T0, [], tags, "merge"),
                                      ("A2", "F", "x.tsv", 2, T0, ["A1"], None, "merge")], schema)
    path = f"{scratch_dir}/manifest"
    manifest.write.parquet(path)
    data = spark.createDataFrame([(1,)], "v int")
    # The code link below is made up for the test.
    row = mf.publish_with_lineage(data, f"{scratch_dir}/out", path, spark.read.parquet(path), "F", "x.tsv",
                                  used=manifest.select("artifact_id"), activity="test", code_url="https://example.org/c",
                                  annotations={"tissue": ["STG"]}, artifact_id="A3", inherit_from="A1").collect()[0]
    assert (row.version, row.used, row.code_url) == (3, ["A1", "A2"], "https://example.org/c")
    assert [(t.key, t["values"]) for t in row.annotations] == [("study", ["MSBB"]), ("tissue", ["STG"])]
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 1
    assert mf.read_manifest(spark, path).count() == 3


def test_few_partitions_are_written_without_a_sort(spark, scratch_dir):
    from rnacohort.sources.outputs import write_table
    rows = spark.range(200).selectExpr("id % 3 as part", "199 - id as n").coalesce(1)
    write_table(rows, f"{scratch_dir}/parts", ["part"], few=True)
    back = spark.read.parquet(f"{scratch_dir}/parts")
    assert sorted((r.part, r.n) for r in back.collect()) == sorted((r.part, r.n) for r in rows.collect())
    assert len(back.inputFiles()) == 3 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_partitioned_table_without_rows_reads_back(spark):
    from rnacohort.sources.outputs import materialize
    rows = spark.createDataFrame([("07", 1, 2.5)], "tissue string, n int, value double")
    assert materialize(spark, rows.limit(0), "empty", ["tissue"]).select(rows.columns).collect() == []
    assert materialize(spark, rows, "one", ["tissue"]).select(rows.columns).collect() == rows.collect()
