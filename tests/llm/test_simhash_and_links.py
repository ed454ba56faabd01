from __future__ import annotations

import numpy as np
import xxhash

from rnacohort.llm import simhash
from rnacohort.llm.links import component_roots


def plain_fingerprint(text: str | None) -> int:
    raw = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode()
    words = raw.split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    codes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def test_fingerprint_equals_plain_version():
    long = " ".join(f"w{i % 977}" for i in range(70_000))
    for text in [None, "", " \t\n", "one", "Two words", "Three Short words", "É ist so a b c", "a a a a a", long]:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_roots_of_chains_stars_and_noise(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, *[(7, 200 + i) for i in range(50)], (3, 3), (None, 5), (200, 7), (1, 2), (2, 1)], "a long, b long")
    roots = {r["node"]: r["root"] for r in component_roots(spark, links).collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{200 + i: 7 for i in range(50)}, 2: 1}
    assert component_roots(spark, links.limit(0)).count() == 0


def test_all_close_codes_are_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GRID_ROWS", 16)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    codes = {int(b) for b in base}
    for b in base[:20]:
        for _ in range(15):  # near copies that share most blocks, so that gatherings are crowded
            codes.add(int(b) ^ sum(1 << int(k) for k in rng.choice(63, rng.integers(1, 4), replace=False)))
    codes = sorted(codes)
    links = simhash.code_links(spark.createDataFrame([(c,) for c in codes], "code long"))
    roots = {r["node"]: r["root"] for r in component_roots(spark, links).collect()}
    expected = {c: c for c in codes}
    array = np.array(codes, np.uint64)
    changed = True
    while changed:
        changed = False
        for c in codes:
            near = array[np.bitwise_count(array ^ np.uint64(c)) <= 3].tolist()
            low = min(expected[x] for x in near)
            changed |= any(expected[x] != low for x in near)
            expected.update(dict.fromkeys(near, low))
    assert {c: roots.get(c, c) for c in codes} == expected


def test_groups_of_odd_rows(spark, documents):
    text = "the same long text with enough words to have a stable fingerprint"
    docs = documents([(5, text), (2, text.upper()), (9, None), (8, ""), (3, "something else entirely is written here"), (3, "something else entirely is written here")],
                     extra=["code", "id", "component_id"])
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(spark, docs).collect())
    assert got == [(2, 2), (3, 3), (3, 3), (5, 2), (8, 8), (9, 8)]
    kept = simhash.drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 8]
    assert simhash.simhash_groups(spark, docs.limit(0)).count() == 0


def test_rows_without_an_id_are_passed_on(spark, documents):
    kept = simhash.drop_near_copies(spark, documents([(None, "some text"), (1, "some text")])).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1]
