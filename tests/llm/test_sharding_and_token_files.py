from __future__ import annotations

import random

import numpy as np
import pytest

from rnacohort.llm import sharding
from rnacohort.llm.token_scan import document_lengths


def test_best_fit_equals_a_linear_search():
    rng = random.Random(8)
    for _ in range(200):
        sizes = sorted((rng.randint(1, 1000) for _ in range(rng.randint(0, 200))), reverse=True)
        rooms, expected = [], []
        for size in sizes:
            fitting = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if not fitting:
                rooms.append(1000)
            shard = min(fitting)[1] if fitting else len(rooms) - 1
            rooms[shard] -= size
            expected.append(shard)
        assert sharding.best_fit(sizes, 1000) == expected


def test_large_group_gets_a_shard_of_its_own():
    sizes = [5000, *[10] * 300]
    placed = sharding.fill_shards(sizes, 4)
    assert placed[0] == 0 and 0 not in placed[1:]
    assert [placed.count(s) for s in (1, 2, 3)] == [100, 100, 100]
    assert sharding.fill_shards([], 4) == []


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark, documents, tmp_path):
    rng = random.Random(9)
    rows = [(i, "a hot text" if i % 3 == 0 else rng.choice("xyz") * rng.randint(0, 400)) for i in range(900)]
    rows += [(1000, None), (1001, ""), (1001, ""), (None, "without id"), (1002, "y" * 50_000)]
    docs = documents(rows, extra=["shard", "group"]).selectExpr("*", "xxhash64(coalesce(text, '')) as text_group", "octet_length(coalesce(text, '')) + 16L as size")
    out = sharding.number_rows(sharding.assign_shards(spark, docs, 8), "shard", ["doc_id", "text"]).toPandas()
    assert len(out) == len(rows) and out.shard.between(0, 7).all()
    assert (out.fillna({"text": ""}).groupby("text").shard.nunique() == 1).all()
    for _, slots in out.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(spark, docs.limit(0), 8).count() == 0
    sharding.write_shards(spark, documents(rows), str(tmp_path / "shards"), 8)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_documents_are_stitched_over_block_boundaries(spark, tmp_path, block):
    rng, files = np.random.default_rng(10), {}
    for k in range(12):
        files[f"f{k}.bin"] = rng.choice([7, 263, 1, 1792], rng.integers(0, 80), p=[.2, .3, .3, .2]).astype("<u2")
        files[f"f{k}.bin"].tofile(tmp_path / f"f{k}.bin")
    out = document_lengths(spark, str(tmp_path), 7, block_tokens=block).toPandas()
    for name, tokens in files.items():
        expected, start = [], 0
        for i, token in enumerate(tokens.tolist()):
            if token == 7:
                expected.append((start, i - start, True))
                start = i + 1
        if start < len(tokens):
            expected.append((start, len(tokens) - start, False))
        got = out[out.file == name].sort_values("document")
        assert got.document.tolist() == list(range(len(expected)))
        assert list(zip(got.start, got.tokens, got.is_complete, strict=True)) == expected
