"""Global ranks, outdated outputs and the stored count matrix: equal to plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rnacohort.operators import counts as cn
from rnacohort.sources import manifest as mf
from rnacohort.sources.count_store import open_store

T0 = dt.datetime(2021, 3, 1)


def test_outdated_outputs_follow_users_of_replaced_artifacts(spark):
    links = {"A1": ("a", 1, []), "A2": ("a", 2, ["A1"]), "B": ("b", 1, ["A1", "A1", "gone"]), "C": ("c", 1, ["B"]), "D": ("d", 1, ["A2", "E"]),
             "E": ("e", 1, ["F"]), "F": ("f", 1, ["E"]), "G": ("g", 1, ["C", "H1"]), "H1": ("h", 1, None), "H2": ("h", 2, [])}
    rows = [(k, "p", n, v, T0, u) for k, (n, v, u) in links.items()]
    found = mf.outdated(spark.createDataFrame(rows, "artifact_id string, parent_id string, name string, version int, created_at timestamp, used array<string>"))
    # A2 rests on its own first version, which D inherits; E and F only use each other.
    assert {(r.artifact_id, r.replaced_inputs, r.direct) for r in found.collect()} == {
        ("A2", 1, True), ("B", 1, True), ("C", 1, False), ("D", 1, False), ("G", 2, True)}


def delivery(spark, path, rows):
    spark.createDataFrame([(*r[:4], T0 + dt.timedelta(days=r[4])) for r in rows],
                          "run_id string, specimen_id string, feature string, count long, delivered_at timestamp").coalesce(1).write.mode("append").parquet(path)


def state(store):
    return sorted(map(tuple, store.matrix().collect()))


def test_store_follows_deliveries_and_equals_a_full_rebuild(spark, scratch_dir):
    source, root = f"{scratch_dir}/raw", f"{scratch_dir}/store"

    def check():
        store = open_store(spark, source, root)
        raw = spark.read.parquet(source)
        assert state(store) == sorted(map(tuple, cn.count_matrix(raw).select("specimen_id", "feature", "count").collect()))
        want = {(r.specimen_id, r.feature): r.value for r in cn.log_cpm(cn.count_matrix(raw)).collect()}
        assert {(r.specimen_id, r.feature): r.value for r in store.log_cpm().collect()} == pytest.approx(want)
        return store

    delivery(spark, source, [("r1", "s1", "g1", 5, 0), ("r1", "s1", "g1", 5, 0), ("r1", "s1", "N_unmapped", 9, 0), ("r1", "s2", "g1", 7, 0), ("r1", "s3", "g1", 1, 0)])
    check()
    # A correction of s1 that drops a gene, a second run of s2, and s3 left with nothing but a summary row.
    delivery(spark, source, [("r1", "s1", "g2", 4, 9), ("r2", "s2", "g1", 1, 3), ("r1", "s3", "N_unmapped", 2, 5)])
    store = check()
    second = spark.read.parquet(f"{root}/matrix").where("generation like 'g000000001%'")
    assert {r.specimen_id for r in second.collect()} == {"s1", "s2"} and state(store) == [("s1", "g2", 4), ("s2", "g1", 8)]
    open_store(spark, source, root)
    assert spark.read.parquet(f"{root}/files").select("generation").distinct().count() == 2  # nothing new, nothing written
    time.sleep(0.01)
    spark.createDataFrame([("r9", "s1_CER", "g1", 3, T0), ("r9", "s1_CBE", "g1", 4, T0)], spark.read.parquet(source).schema).write.mode("overwrite").parquet(source)
    store = check()
    merged = store.renamed(F.replace("specimen_id", F.lit("_CER"), F.lit("_CBE")))
    assert state(merged) == [("s1_CBE", "g1", 7)] and merged.log_cpm().first().value == pytest.approx(np.log2(7.5 / 8 * 1e6))


def test_values_carry_labels_of_their_samples(spark, scratch_dir):
    source, root = f"{scratch_dir}/labelled", f"{scratch_dir}/labelled_store"
    delivery(spark, source, [("r1", "s1_CER", "g1", 3, 0), ("r1", "s1_CBE", "g1", 4, 0), ("r1", "s2", "g1", 5, 0), ("r1", "s3", "g1", 6, 0)])
    wanted = spark.createDataFrame([("s1_CBE", "A"), ("s2", "B"), ("s2", "B"), ("s4", "B")], "specimen_id string, tissue string")

    def labels(store):
        return sorted((r.specimen_id, r.tissue) for r in store.log_cpm(wanted, ["tissue"]).collect())

    store = open_store(spark, source, root)
    assert "generation" not in store.cells.columns and labels(store) == [("s1_CBE", "A"), ("s2", "B")]
    assert labels(store.renamed(F.replace("specimen_id", F.lit("_CER"), F.lit("_CBE")))) == [("s1_CBE", "A"), ("s2", "B")]
    delivery(spark, source, [("r2", "s2", "g1", 1, 3)])
    store = open_store(spark, source, root)
    assert "generation" in store.cells.columns and labels(store) == [("s1_CBE", "A"), ("s2", "B")]
