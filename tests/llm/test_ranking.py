from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from rnacohort.llm import ranking


def terms(text: str | None) -> list[str]:
    found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def expected(docs: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    """Every document scored for every item."""
    bags = [(d[0], Counter(terms(d[1]))) for d in docs if terms(d[1])]
    total, count = sum(sum(b.values()) for _, b in bags), len(bags)
    held = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -less) for rank, (less, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def ranked(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def texts():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(60)] + ["École", "naïve", "日本語", "AB12"])
    chance = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60), p=chance / chance.sum()))) for i in range(700)]
    return docs + [(1000 + i, docs[3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " .,\n"), (2003, "w1 " * 9000), docs[5]]


def test_ranks_equal_those_of_a_full_comparison(spark, documents, texts, monkeypatch):
    items = [(i, texts[i * 7][1] + ", W1! école") for i in range(12)] + [(50, None), (51, ""), (52, "absent"), (53, texts[3][1])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts, extra=["item_id", "score"]).repartition(3)
    wanted = expected(texts, items)
    assert ranked(ranking.rank_documents(spark, docs, queries)) == wanted
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 900)
    assert ranked(ranking.rank_documents(spark, docs, queries)) == wanted
    assert ranked(ranking.rank_documents(spark, docs.limit(0), queries)) == []
    assert ranked(ranking.rank_documents(spark, docs, queries.limit(0))) == []


def test_balls_are_pruned_without_losing_a_result():
    rng = np.random.default_rng(1)
    ids, groups = np.arange(2000), rng.integers(0, 10, 2000)
    term = (groups[:, None] * 5 + np.arange(5)).ravel()
    rows = ranking.Rows(ids.copy(), np.arange(0, 10001, 5), term.copy(), rng.integers(9 * 10**9, 10**10, 10000))
    dense = np.zeros((2000, 50), np.int64)
    dense[np.repeat(ids, 5), term] = rows.value
    tree = ranking.BallTree(rows, 50)
    scored = []
    for group in range(10):
        query = np.zeros(50, np.int64)
        query[group * 5: group * 5 + 5] = rng.integers(0, 3, 5)
        best = ranking.Best(20)
        offer = best.offer
        best.offer = lambda ids, scores, offer=offer: (scored.append(len(ids)), offer(ids, scores))
        tree.search(query, best)
        scores = dense @ query
        order = [i for i in np.lexsort((ids, -scores))[:20] if scores[i] > 0]
        assert best.ids.tolist() == order and best.scores.tolist() == scores[order].tolist()
    assert sum(scored) < 10 * 2000 / 4
