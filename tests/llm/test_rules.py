from __future__ import annotations

import re
from collections import Counter

import numpy as np

from rnacohort.llm import rules

WORD = "[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "a b a b a b a b", "é ü x one\r\ntwo\vthree\ffour", "#* $%&|<>", "x\n\n x\nx\nx \nx", "one two",
       "the cat sat on the cat sat by the cat " * 20, "日本語 " * 60, "a b c d " * 3000]


def expected(text: str | None) -> tuple:
    """Counts by their definitions."""
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(again), failed


def test_counts_follow_their_definitions(spark, documents):
    rng = np.random.default_rng(2)
    texts = ODD + ["".join(rng.choice(list("ab \n#é"), 400)) for _ in range(30)]
    rows = [*enumerate(texts), (3, texts[3])]
    found = rules.apply_rules(documents(rows, extra=["kept", "n_words"]), None).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((i, *expected(t)) for i, t in rows)
    assert all(r["kept"] != r["base_failed"] for r in found)
    assert rules.apply_rules(documents(rows).limit(0), None).count() == 0


def test_junk_is_told_from_prose_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    stems = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "rit", "mo")]

    def text(junk: int) -> str:
        return " ".join(w + ("&&" if junk and rng.random() < 0.5 else "") for w in rng.choice(stems, 80))

    rows = [(i, text(i % 2), i % 2) for i in range(300)]
    judged = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "id long, text string, junk long")
    model = rules.fit_model(spark, judged.where("id >= 100"))
    verdicts = rules.apply_rules(judged.where("id < 100").withColumnRenamed("id", "doc_id"), model).collect()
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) for r in verdicts) and len(verdicts) == 100
    assert rules.fit_model(spark, judged.where("junk = 1")) is None
