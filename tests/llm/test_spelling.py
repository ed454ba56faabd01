from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

from rnacohort.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    """Every pair compared."""
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(word, v))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = form, n, len(near), counts[form] if form else None
    rows = {}
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = form, root, *rest
    return rows


def result(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: tuple(r)[1:] for r in rows}


def test_near_words_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("aabé"), rng.integers(7, 10))) for _ in range(500)}
    counts = {w: int(10 ** rng.uniform(0.4, 5)) for w in words}
    counts |= {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 500}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert result(spelling.spelling_variants(spark, df)) == expected(counts)
    assert spelling.spelling_variants(spark, df.limit(0)).count() == 0


def test_words_of_texts_are_counted_and_misspelled_by_rule(spark, documents):
    text = "Sheltering SHELTERING shelterings, ÀÉÎÕÜÝß Straßenbahn_hof łódź×÷ naïveté日本語sheltering’s ingredients " * 5
    rows = [(i, text) for i in range(40)] + [(7, text), (90, None), (91, ""), (92, "short words only"), (93, "sheltering " * 3000)]
    counts: Counter = Counter()
    for doc, t in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    wanted = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = spelling.word_counts(documents(rows, extra=["word", "n"]), misspell_one_in=31)
    assert {r["word"]: r["n"] for r in found.collect()} == wanted and len(wanted) > 8
