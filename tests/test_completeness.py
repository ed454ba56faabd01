"""Nothing is lost: late deliveries, long lineages, cut-off lines, donors and listed specimens."""

from __future__ import annotations

import datetime as dt

import pytest

from rnacohort.functions.columns import parse_censored_age
from rnacohort.plans.quality import judged_sex, sex_chromosome_scores
from rnacohort.sources import manifest as mf
from rnacohort.streaming import deliveries

T0 = dt.datetime(2021, 3, 1, 23, 30)
SCHEMA = "run_id string, specimen_id string, feature string, count long, delivered_at timestamp"


def test_lineage_closure_reaches_the_end_of_a_chain(spark):
    links = [(f"a{i}", [f"a{i + 1}"]) for i in range(6)]
    closure = mf.lineage_closure(spark.createDataFrame(links, "artifact_id string, used array<string>"))
    assert closure.count() >= 15
    assert {(r.artifact_id, r.depth) for r in closure.where("ancestor_id = 'a5'").collect()} == {
        (f"a{i}", 5 - i) for i in range(5)}


def test_ages_that_are_not_numbers_are_null(spark):
    ages = spark.createDataFrame([("90+",), (" 71.5 ",), ("85d",), ("NaN",), ("",), (None,)], "age string")
    assert [r[0] for r in ages.select(parse_censored_age("age")).collect()] == [90.0, 71.5, None, None, None, None]


def test_sex_scores_of_an_empty_library_are_null(spark):
    cells = spark.createDataFrame([("s1", "y1", 0), ("s2", "y1", 1), ("s2", "a1", 3)], "specimen_id string, feature string, count long")
    genes = spark.createDataFrame([("y1", "Y"), ("a1", "1")], "ensembl_gene_id string, chromosome_name string")
    got = {r.specimen_id: r.y_cpm for r in sex_chromosome_scores(cells, genes).collect()}
    assert got == {"s1": None, "s2": 250000.0}


def test_y_recount_replaces_the_counts_of_its_specimens(spark):
    cells = spark.createDataFrame([("s1", "y1", 5), ("s1", "a1", 5), ("s2", "y1", 1), ("s2", "a1", 3)],
                                  "specimen_id string, feature string, count long")
    genes = spark.createDataFrame([("y1", "Y"), ("a1", "1")], "ensembl_gene_id string, chromosome_name string")
    recount = spark.createDataFrame([("r1", "s1", "y1", 1), ("r1", "s1", "y1", 1), ("r2", "s1", "y1", 1)],
                                    "run_id string, specimen_id string, feature string, count long")
    got = {r.specimen_id: r.y_cpm for r in sex_chromosome_scores(cells, genes, recount).collect()}
    assert got == {"s1": 200000.0, "s2": None}


def test_only_specimens_with_a_recount_can_contradict_their_recorded_sex(spark):
    rows = [("f1", "female", 1.0), ("f2", "female", 2.0), ("f3", "female", 90.0), ("f4", "female", None), ("m1", "male", 100.0),
            ("m2", "male", 110.0), ("m3", "male", 3.0), ("m4", "male", None), ("u1", None, 95.0)]
    data = [(s, s, "A", sex, y, 1.0) for s, sex, y in rows]
    found = judged_sex(spark.createDataFrame(
        data, "specimen_id string, individual_id string, study string, recorded_sex string, y_cpm double, x_cpm double")).collect()
    assert {r.specimen_id for r in found if r.candidate} == {"f3", "m3"}
    assert {r.specimen_id: r.predicted_sex for r in found if r.specimen_id in ("f4", "m4", "u1")} == {"f4": None, "m4": None, "u1": "male"}


def test_stream_times_do_not_depend_on_the_session_time_zone(spark, scratch_dir):
    rows = spark.createDataFrame([("r1", "s1", "g1", 1, T0)], SCHEMA)
    rows.write.parquet(f"{scratch_dir}/in/p1")
    want = rows.selectExpr("unix_micros(delivered_at)").first()[0]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = deliveries.run_delivery_totals(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/state")
        assert got.selectExpr("unix_micros(latest_delivered_at)").first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
