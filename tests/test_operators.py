"""Hand-computed cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rnacohort.functions import codes
from rnacohort.functions.columns import clamp_min, contains_token, interaction_key, pad_id, parse_censored_age
from rnacohort.operators import counts as cn
from rnacohort.operators import records as rec
from rnacohort.operators import specimens as sp
from rnacohort.operators import summaries as su
from rnacohort.plans.specimens import replicate_winners
from rnacohort.sources import manifest as mf

T0 = dt.datetime(2020, 1, 1)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_log_cpm_of_one_specimen(spark):
    m = spark.createDataFrame([("s", f"g{i}", c) for i, c in enumerate([0, 1, 2, 999996])],
                              "specimen_id string, feature string, count long")
    got = {r.feature: r.value for r in cn.log_cpm(m).collect()}
    assert got["g0"] == pytest.approx(-1.0, abs=1e-6)
    assert got["g1"] == pytest.approx(0.584963, abs=1e-6)
    assert got["g2"] == pytest.approx(1.321928, abs=1e-6)
    assert got["g3"] == pytest.approx(19.931564, abs=1e-6)


def test_filter_expressed_bounds_are_inclusive(spark):
    data = [("a", "s1", 1.0), ("a", "s2", 1.0), ("a", "s3", 0.0), ("a", "s4", 0.0),
            ("b", "s1", 1.0), ("b", "s2", 0.99), ("b", "s3", 0.0), ("b", "s4", 0.0)]
    v = spark.createDataFrame(data, "feature string, specimen_id string, value double")
    assert rows(cn.filter_expressed(v), "feature", "n_expressed", "n_specimens") == [("a", 2, 4)]


def test_expression_summary_type7_quartiles(spark):
    v = spark.createDataFrame([("G1.3", f"s{i}", x) for i, x in enumerate([1.0, 2.0, 4.0, 10.0])],
                              "feature string, specimen_id string, value double")
    samples = spark.createDataFrame([(f"s{i}", "TCX") for i in range(4)], "specimen_id string, tissue_code string")
    r = su.expression_summary(v, samples).collect()[0]
    assert (r.ensembl_gene_id, r.tissue) == ("G1", "TCX")
    assert (r.minimumLogCPM, r.quartile1LogCPM, r.medianLogCPM) == (1.0, 1.75, 3.0)
    assert (r.meanLogCPM, r.quartile3LogCPM, r.maximumLogCPM) == (4.25, 5.5, 10.0)


def test_profile_flags(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 1.0, "x"), (None, 0.0, None, 2.0, "x")],
                               "a double, b double, c double, d double, e string")
    got = {r.column_name: (r.all_null, r.all_zero, r.constant) for r in sp.profile_columns(df).collect()}
    assert got == {"a": (True, False, False), "b": (False, True, True), "c": (False, False, True),
                   "d": (False, False, False), "e": (False, False, True)}
    assert sp.prune_columns(df, protect=("e",)).columns == ["d", "e"]


def test_overlay_replace_and_matched(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    patch = spark.createDataFrame([("a", 9), ("b", None)], "k string, v int")
    assert rows(rec.overlay_replace(df, patch, "k", ["v"]), "k", "v") == [("a", 9), ("b", None), ("c", None)]
    matched = rec.overlay_matched(df, patch, "k", ["v"])
    assert rows(matched, "k", "v", "patched") == [("a", 9, True), ("b", None, True), ("c", 3, False)]


def test_lookup_attach_refuses_duplicate_keys(spark):
    df = spark.createDataFrame([("s1",), ("s2",)], "specimen_id string")
    dim = spark.createDataFrame([("s1", "d1"), ("s1", "d2")], "specimen_id string, individual_id string")
    with pytest.raises(rec.DuplicateKeyError):
        rec.lookup_attach(df, dim, "specimen_id", ["individual_id"])
    ok = spark.createDataFrame([("s1", "d1"), (None, "d2")], "specimen_id string, individual_id string")
    assert rows(rec.lookup_attach(df, ok, "specimen_id", ["individual_id"]), "specimen_id", "individual_id") == [
        ("s1", "d1"), ("s2", None)]


def test_latest_records_keeps_null_revisions(spark):
    df = spark.createDataFrame([("d1", T0, 1.0), ("d1", T0 + dt.timedelta(days=1), None), ("d2", T0, 3.0)],
                               "individual_id string, revised_at timestamp, pmi double")
    assert rows(rec.latest_records(df, "individual_id", "revised_at"), "individual_id", "pmi") == [
        ("d1", None), ("d2", 3.0)]


def test_merge_count_batches_leaves_absent_genes_missing(spark):
    raw = spark.createDataFrame([
        ("r1", "s1", "g1", 5, T0), ("r1", "s1", "g2", 6, T0), ("r1", "s1", "N_unmapped", 1, T0),
        ("r2", "s2", "g2", 7, T0 + dt.timedelta(days=1)), ("r2", "s2", "g3", 8, T0 + dt.timedelta(days=1)),
    ], "run_id string, specimen_id string, feature string, count long, delivered_at timestamp")
    got = rows(cn.merge_count_batches(raw), "specimen_id", "feature", "count")
    assert got == [("s1", "g1", 5), ("s1", "g2", 6), ("s2", "g1", None), ("s2", "g2", 7)]


def test_clean_counts_drop_copies_and_superseded_deliveries(spark):
    later = T0 + dt.timedelta(days=30)
    raw = spark.createDataFrame([
        ("r1", "s1", "g1", 5, T0), ("r1", "s1", "g2", 6, T0),          # superseded as a whole
        ("r1", "s1", "g1", 7, later), ("r1", "s1", "g1", 7, later),    # a verbatim copy
        ("r2", "s1", "g1", 1, T0),
    ], "run_id string, specimen_id string, feature string, count long, delivered_at timestamp")
    got = rows(cn.clean_counts(raw), "run_id", "feature", "count")
    assert got == [("r1", "g1", 7), ("r2", "g1", 1)]
    assert rows(cn.count_matrix(raw), "specimen_id", "feature", "count") == [("s1", "g1", 8)]


def test_best_replicate_order(spark):
    cand = spark.createDataFrame([("d", "STG", "a", 7.0, 100), ("d", "STG", "b", 7.0, 200),
                                  ("d", "STG", "c", 6.0, 900), ("d", None, "e", None, None)],
                                 "individual_id string, tissue_code string, specimen_id string, rin double, reads long")
    assert rows(replicate_winners(cand), "tissue_code", "specimen_id") == [("STG", "b"), (None, "e")]


def test_column_rules(spark):
    df = spark.createDataFrame([("12", "90+", -2.0, None, "AD_TCX"), ("123456789", "7x", None, 3, None)],
                               "p string, age string, pmi double, g int, c string")
    got = df.select(pad_id("p").alias("p"), parse_censored_age("age").alias("a"), clamp_min("pmi").alias("m"),
                    interaction_key([F.lit("TCX"), "g"]).alias("k"), contains_token("c", "_TCX").alias("t")).collect()
    assert [tuple(r) for r in got] == [("00000012", 90.0, 0.0, "TCX.NA", True),
                                       ("123456789", None, None, "TCX.3", False)]


def test_apoe_and_diagnosis_rules(spark):
    df = spark.createDataFrame([(33,), (24,), (44,), (None,), (99,)], "g int")
    strict = [r[0] for r in df.select(codes.apoe4_dosage("g", strict=True)).collect()]
    loose = [r[0] for r in df.select(codes.apoe4_dosage("g", strict=False)).collect()]
    assert strict == [0, 1, 2, None, None]
    assert loose == [0, 1, 2, None, 0]
    d = spark.createDataFrame([(4.0, 2, 4), (3.0, 3, 1), (4.0, 2, 5), (None, 2, 4)], "braak double, cerad int, cogdx int")
    assert [r[0] for r in d.select(codes.rosmap_diagnosis()).collect()] == ["AD", "CT", "OTHER", "OTHER"]
    m = spark.createDataFrame([(4.0, 2, 1.0), (3.0, 3, 0.5), (4.0, 2, 0.5)], "braak double, ceradsc int, cdr double")
    assert [r[0] for r in m.select(codes.msbb_diagnosis()).collect()] == ["AD", "CT", "OTHER"]
    c = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (None,)], "cerad int")
    assert [r[0] for r in c.select(codes.recode_cerad()).collect()] == [4, 1, 2, 3, None, None]


def _manifest(spark, data):
    return spark.createDataFrame(data, "artifact_id string, used array<string>, "
                                       "annotations array<struct<key:string,values:array<string>>>")


def test_lineage_closure_ends_on_cycles(spark):
    m = _manifest(spark, [("a", ["b"], None), ("b", ["c", "zz"], None), ("c", ["a"], None), ("d", [], None)])
    got = rows(mf.lineage_closure(m), "artifact_id", "ancestor_id", "depth")
    assert got == [("a", "a", 3), ("a", "b", 1), ("a", "c", 2), ("b", "a", 2), ("b", "b", 3), ("b", "c", 1),
                   ("c", "a", 1), ("c", "b", 2), ("c", "c", 3)]


def test_inherited_tags_override_and_first_entry(spark):
    def tag(k, *v):
        return {"key": k, "values": list(v)}
    m = _manifest(spark, [("src", [], [tag("study", "MSBB"), tag("tissue", "FP"), tag("tissue", "XX")]),
                          ("out", ["src", "other"], [tag("tissue", "STG")]),
                          ("lone", ["missing"], None)])
    got = rows(mf.inherited_tags(m), "artifact_id", "key", "values")
    assert got == [("out", "study", ["MSBB"]), ("out", "tissue", ["STG"]),
                   ("src", "study", ["MSBB"]), ("src", "tissue", ["FP"])]


def test_resolve_current_version(spark):
    m = spark.createDataFrame([("a1", "F", "x", 1, T0), ("a2", "F", "x", 2, T0), ("a3", "F", "x", 2, T0 + dt.timedelta(1))],
                              "artifact_id string, parent_id string, name string, version int, created_at timestamp")
    assert rows(mf.resolve_current(m), "name", "artifact_id", "version", "versions") == [("x", "a3", 2, 3)]


def test_matrix_of_repeated_and_shared_specimens(spark):
    later = T0 + dt.timedelta(days=3)
    raw = spark.createDataFrame([
        ("r1", "alone", "g1", 5, T0), ("r1", "alone", "g2", 0, T0), ("r1", "alone", "N_unmapped", 3, T0),
        ("r1", "copied", "g1", 4, T0), ("r1", "copied", "g1", 4, T0), ("r1", "copied", "g2", 1, T0),
        ("r1", "pool", "g1", 2, T0), ("r1", "pool", "g1", 2, T0), ("r2", "pool", "g1", 2, T0), ("r3", "pool", "g1", 2, T0),
        ("r3", "pool", "g1", 9, later), ("r3", "pool", "g2", 8, later),
    ], "run_id string, specimen_id string, feature string, count long, delivered_at timestamp")
    assert rows(cn.count_matrix(raw), "specimen_id", "feature", "count") == [
        ("alone", "g1", 5), ("alone", "g2", 0), ("copied", "g1", 4), ("copied", "g2", 1), ("pool", "g1", 13), ("pool", "g2", 8)]
    described = rows(cn.described_deliveries(raw), "run_id", "specimen_id", "repeats", "shared")
    assert described == [("r1", "alone", False, False), ("r1", "copied", True, False), ("r1", "pool", True, True),
                         ("r2", "pool", False, True), ("r3", "pool", False, True)]
    report = rows(cn.count_validation_report(raw), "run_id", "specimen_id", "n_rows", "n_features", "missing_features", "summary_rows")
    assert report == [("r1", "alone", 3, 3, 0, 1), ("r1", "copied", 2, 2, 1, 0), ("r1", "pool", 1, 1, 2, 0),
                      ("r2", "pool", 1, 1, 2, 0), ("r3", "pool", 2, 2, 1, 0)]


def test_quartiles_are_exact_without_gathering_a_group(spark):
    rng = np.random.default_rng(1)
    groups = {"a": rng.normal(5, 2, 101), "b": np.round(rng.normal(0, 1, 50), 1), "c": np.array([3.25]), "d": np.full(7, -1.5)}
    values = spark.createDataFrame([(k, f"{k}{i}", float(v)) for k, vs in groups.items() for i, v in enumerate(vs)],
                                   "feature string, specimen_id string, value double")
    samples = values.select("specimen_id", F.lit("T").alias("tissue_code"))
    summary = su.expression_summary(values, samples)
    assert "percentile" not in summary._jdf.queryExecution().executedPlan().toString()
    found = {r.ensembl_gene_id: tuple(r)[1:7] for r in summary.collect()}
    for k, v in groups.items():
        q = np.percentile(v, [25, 50, 75])
        assert found[k] == pytest.approx((v.min(), q[0], q[1], v.mean(), q[2], v.max()))
