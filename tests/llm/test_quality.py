from __future__ import annotations

import random

from rnacohort.llm import quality


def corpus(rng, bad_site_share=0.5):
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(["alpha", "beta", "gamma", "delta", "omega"]) + str(rng.randrange(50)) for _ in range(40)]
        junk = i % 4 == 0
        text = "### ".join(words) if junk else " ".join(words) + "."
        rows.append((i, text, "junkyard" if junk and rng.random() < bad_site_share else f"site{i % 5}"))
        if i % 3 == 0:
            labels.append((i, int(not junk)))
    return rows, labels


def test_junk_is_told_from_good_documents(spark, documents):
    rows, labels = corpus(random.Random(7))
    table = spark.createDataFrame([*labels, (3, None), (1, 7), (99999, 1)], "doc_id long, quality int")
    docs = documents(rows, extra=["junk_probability", "site", "features"])
    out = quality.judge_quality(spark, docs, table)
    assert set(docs.columns) == set(out.columns)
    wrong = [r["doc_id"] for r in out.collect() if (r["junk_probability"] >= quality.REJECT_AT) != (r["doc_id"] % 4 == 0)]
    assert wrong == []


def test_sparse_sections_are_shrunk_towards_their_site(spark):
    rows = [("good", "a", 0.02)] * 500 + [("bad", "a", 0.9)] * 400 + [("bad", "b", 0.1)] + [("new", "a", 0.9)]
    shifts = {(r["site"], r["section"]): r["shift"] for r in quality.section_shifts(
        spark.createDataFrame(rows, "site string, section string, p double")).collect()}
    assert shifts["good", "a"] < 0 < shifts["bad", "a"]
    assert 0 < shifts["bad", "b"] <= shifts["bad", "a"] + 1e-9
    assert shifts["good", "a"] < shifts["new", "a"] < shifts["bad", "a"]


def test_odd_rows(spark, documents):
    docs = documents([(1, None, None), (1, None, None), (2, "", "a"), (None, "some text here", "a"), (3, "x" * 2_000_000, None)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = quality.judge_quality(spark, docs, none).collect()
    assert len(out) == 5 and all(abs(r["junk_probability"] - 0.5) < 1e-6 for r in out)
    assert quality.judge_quality(spark, docs.limit(0), none).count() == 0
