from __future__ import annotations

from rnacohort.llm import lines

FOOTER = "All rights reserved by the owner."


def test_shared_lines_go_but_their_first_occurrence_stays(spark, documents):
    docs = documents([(i, f"own line of document {i}\n  {FOOTER}\r\nYes.", f"site{i}") for i in range(6)], extra=["gone", "pos", "lines_removed"])
    out = {r["doc_id"]: r for r in lines.remove_shared_lines(spark, docs, min_sites=5).collect()}
    assert out[0]["text"] == f"own line of document 0\n  {FOOTER}\r\nYes." and out[0]["lines_removed"] == 0
    for i in range(1, 6):
        assert out[i]["text"] == f"own line of document {i}\nYes." and out[i]["lines_removed"] == 1
        assert out[i]["gone"] == "kept"


def test_threshold_is_exact(spark, documents):
    rows = [(i, FOOTER, f"site{i % 4}") for i in range(40)]
    assert lines.remove_shared_lines(spark, documents(rows), min_sites=5).where("lines_removed > 0").count() == 0
    assert lines.remove_shared_lines(spark, documents(rows), min_sites=4).where("text = ''").count() == 39


def test_many_sites_are_decided_near_the_threshold(spark):
    table = spark.range(400).selectExpr("id as doc", "0L as text_key", "0 as pos", "id % 2 as line", "concat('s', id div 2) as site")
    for needed, found in ((199, 2), (200, 2), (201, 0)):
        assert lines.shared_lines(table, min_sites=needed).count() == found


def test_odd_rows(spark, documents):
    rows = [(1, None, None), (2, "", "a"), (None, FOOTER, None), (7, FOOTER, "a"), (7, FOOTER, "a"), (7, "another text under the same id", "b")]
    rows += [(i, FOOTER + "\n" + "x" * 100_000, f"s{i}") for i in range(10, 16)]
    out = lines.remove_shared_lines(spark, documents(rows), min_sites=5)
    assert out.count() == len(rows)
    texts = [r["text"] for r in out.collect()]
    assert None in texts and "another text under the same id" in texts
    assert sum(FOOTER in (t or "") for t in texts) == 1
    assert lines.remove_shared_lines(spark, documents(rows).limit(0)).count() == 0


def test_short_lines_go_when_they_recur_often(spark, documents):
    rows = [(i, f"own line of document {i}\nShare\n\n" + ("Yes." if i < 6 else "No, not here."), f"site{i % 6}") for i in range(12)]
    out = {r["doc_id"]: r["text"].split("\n") for r in lines.remove_shared_lines(spark, documents(rows), min_sites=5).collect()}
    assert [i for i in out if "Share" in out[i]] == [0]
    assert sum("Yes." in x for x in out.values()) == 6 and all("" in x for x in out.values())
