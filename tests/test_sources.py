"""Delimited covariate files and small relational helpers."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from rnacohort.operators.records import alias_ids, select_ordered, union_tagged


def test_union_tagged_and_ordering_helpers(spark):
    a = spark.createDataFrame([("s1", 1.0)], "specimenID string, braaksc double")
    b = spark.createDataFrame([("s2", 2.0, "x")], "specimenID string, braaksc double, extra string")
    stacked = union_tagged({"TCX": a, "CBE": b}, "tissue", fill=True)
    assert sorted(tuple(r) for r in stacked.select("specimenID", "tissue", "extra").collect()) == [
        ("s1", "TCX", None), ("s2", "CBE", "x")]
    assert select_ordered(b, ["extra", "specimenID"], keep_rest=True).columns == ["extra", "specimenID", "braaksc"]
    renamed = alias_ids(spark.createDataFrame([("a",), ("b",), (None,)], "id string"), "id", {"a": "A"})
    assert {r.id for r in renamed.collect()} == {"A", "b", None}
