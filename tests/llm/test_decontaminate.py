from __future__ import annotations

import random

from rnacohort.llm import decontaminate

PASSAGES = [
    "The quick brown fox jumps over the lazy dog near the old river bank at dawn.",
    "Wie viele Züge fahren täglich zwischen den beiden größten Städten des Landes ab?",
    "A train leaves the station at noon with forty passengers; how many remain after three stops?",
]


def edited(text: str, edits: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "x"])
    return "".join(out)


def test_every_occurrence_within_the_budget_is_found():
    index, rng = decontaminate.PassageIndex.of(PASSAGES), random.Random(6)
    filler = "nothing in this sentence has anything to do with benchmarks at all, "
    for _ in range(400):
        k = rng.randrange(3)
        most = int(index.edits[k]) // 2  # a letter may be two bytes
        text = filler * rng.randint(0, 3) + edited(PASSAGES[k], rng.randint(0, most), rng) + filler * rng.randint(0, 2)
        found = decontaminate._occurrences(index, [decontaminate.squeezed(text)])
        assert k in [f[1] for f in found]


def test_positions_and_odd_rows(spark, documents):
    items = spark.createDataFrame([(1, PASSAGES[0]), (2, PASSAGES[1]), (3, None), (4, ""), (5, "Yes."), (1, PASSAGES[0])], "item_id long, text string")
    text = "İntro: " + PASSAGES[1].upper().replace("SS", "ß") + " Yes. " + PASSAGES[0]
    rows = [(1, text), (2, None), (3, ""), (4, "Yes."), (5, PASSAGES[0][:40]), (6, "x " * 500_000 + PASSAGES[0]), (6, "x"), (None, PASSAGES[0])]
    docs = documents(rows, extra=["id", "item", "start"])
    found = decontaminate.find_passages(spark, docs, items.dropDuplicates()).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in found) == [(0, 1), (1, 1), (1, 2), (6, 1)]
    at = next(r for r in found if r["doc_id"] == 1 and r["item_id"] == 1)
    assert text[at["start"]:at["end"]] == PASSAGES[0][:-1] and at["edits"] == 0
    kept = decontaminate.drop_leaks(spark, docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert decontaminate.find_passages(spark, docs, items.limit(0)).count() == 0
    assert decontaminate.find_passages(spark, docs.limit(0), items).count() == 0
    assert decontaminate.drop_leaks(spark, docs, items.limit(0)).count() == len(rows)


def test_large_benchmarks_are_searched_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 60)
    items = spark.createDataFrame(list(enumerate(PASSAGES)), "item_id long, text string")
    docs = documents([(i, "before " + p) for i, p in enumerate(PASSAGES)])
    found = decontaminate.find_passages(spark, docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2)]
    assert decontaminate.drop_leaks(spark, docs, items).count() == 0


def test_long_runs_of_one_character_are_counted_in_parts():
    index = decontaminate.PassageIndex.of(["0" * 200, "the quick brown fox jumps over the lazy dog"])
    text = b"0" * 60_000 + b"thequickbrownfoxjumpsoverthelazydog"
    assert max(len(passage) for passage, _ in index.shared(text)) < 2 * decontaminate._PART_ENTRIES
    passage, low = index.regions(text)
    assert set(passage) == {0, 1} and low[passage == 0].max() > 59_000
    assert any(d <= 60_000 <= d + 2 * int(index.edits[1]) + 1 for d in low[passage == 1])
