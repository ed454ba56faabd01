from __future__ import annotations

import numpy as np

from rnacohort.llm import neighbours


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [rng.standard_normal(24) for _ in range(400)]
    for size in (2, 3, 40, 700):  # groups of near copies, one larger than a part
        centre = rng.standard_normal(24)
        rows += [centre + 0.12 * rng.standard_normal(24) for _ in range(size)]
    rows += [rows[0]] * 30
    table = [(i, [float(x) for x in v], "kept") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 0.0]]
    table += [(5000 + i, v, "kept") for i, v in enumerate(odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, id string")
    out = {r["vec_id"]: r for r in neighbours.embedding_groups(spark, df).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert len(out) == len(table)
    assert sum(out[i]["n_links"] for i in range(len(rows))) >= 0.97 * (linked.sum() - len(rows))
    assert all(out[i]["n_links"] <= linked[i].sum() - 1 for i in range(len(rows)))
    for i in range(len(rows)):
        assert out[i]["component_id"] <= i and out[i]["kept"] == (out[i]["component_id"] == i)
    assert all(out[5000 + i]["n_links"] == 0 and out[5000 + i]["kept"] for i in range(len(odd)))
    assert neighbours.embedding_groups(spark, df.limit(0)).count() == 0


def test_length_of_a_vector_does_not_matter(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e200, 0.0]), (2, [1e-200, 1e-201]), (3, [0.0, 1e300]), (None, [2.0, 0.0]), (None, None)]
    out = neighbours.embedding_groups(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    found = sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in out if r["vec_id"] is not None))
    assert len(out) == 6 and [x[2] for x in found] == [0, 0, 0, 3] and found[3][1] == 0


def test_tight_groups_that_link_with_each_other_are_one(spark):
    rng = np.random.default_rng(5)
    axes = np.eye(64)
    centres = {700: axes[0], 20: axes[1], 21: 0.93 * axes[1] + (1 - 0.93 ** 2) ** 0.5 * axes[2]}
    rows = np.concatenate([c + 0.002 * rng.standard_normal((size, 64)) for size, c in centres.items()])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    out = {r["vec_id"]: r for r in neighbours.embedding_groups(spark, df).collect()}
    assert {(out[i]["n_links"], out[i]["component_id"]) for i in range(700)} == {(699, 0)}
    assert {(out[i]["n_links"], out[i]["component_id"]) for i in range(700, 741)} == {(40, 700)}


def test_missed_pairs_count_beside_a_large_group(spark):
    truth = spark.createDataFrame([(i, 300) for i in range(300)] + [(i, 1) for i in range(300, 310)], "id long, links long")
    assert neighbours.found_share(truth, truth) == 1
    assert neighbours.found_share(truth, truth.where("id < 305")) == 0.5
    assert neighbours.found_share(truth, truth.where("id >= 300")) == 0
    assert neighbours.found_share(truth.where("links = 0"), truth) == 1


def test_near_vectors_meet_in_tables_of_any_size():
    for vectors in (500, 20_000, 10_000_000, 10 ** 10):
        bits = neighbours.hyperplanes(vectors)
        together = (1 - np.arccos(0.9) / np.pi) ** bits
        assert 1 - (1 - together) ** neighbours.bucketings(bits) >= 0.97
