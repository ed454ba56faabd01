"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` of 64 bits agree in at
least one of ``max_distance + 1`` bit blocks. Distinct fingerprints are
therefore gathered by block value, and each gathering is compared exactly, tile
against tile, with exclusive-or and bit counts. Inside a gathering the codes are
sorted by population count, and tile pairs whose counts differ by more than the
radius are skipped: such codes cannot be within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.llm.links import component_roots
from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Codes compared at once; a gathering above GRID_ROWS codes is dealt over a grid of tasks.
TILE = 512
GRID_ROWS = 2048
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a UTF-8 text.

    ASCII letters are lower-cased, words are separated by ASCII white space, and
    every run of ``shingle_words`` words counts as often as it occurs. A text
    with fewer words is one shingle; null and blank texts give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: list[bytes] = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1].tolist()
        shingles = [joined[s:e] for s, e in zip(starts, ends[shingle_words - 1:].tolist(), strict=True)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(shingles), _BLOCK):
        part = shingles[at: at + _BLOCK]
        codes = np.fromiter((digest(s, 42) for s in part), np.uint64, len(part))
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, code)`` per row; ``code`` is the fingerprint as a signed long."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            codes = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        batches, f"id {id_type}, code long")


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the trees of ``i`` and ``j`` pairwise; roots are the smallest positions."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def code_stars(codes: np.ndarray, radius: int = MAX_DISTANCE, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Link every unsigned code to the first code of its group among ``codes``.

    Groups are the components of "differs in at most ``radius`` bits"; so many
    near copies give one link each, not one for each pair.
    """
    ones = np.bitwise_count(codes)
    order = np.argsort(ones, kind="stable")
    codes, ones = codes[order], ones[order].astype(np.int64)
    root = np.arange(len(codes))
    for a in range(0, len(codes), tile):
        left = codes[a: a + tile]
        top = ones[min(a + tile, len(codes)) - 1]
        for b in range(a, len(codes), tile):
            if ones[b] - top > radius:
                break
            i, j = np.nonzero(np.bitwise_count(left[:, None] ^ codes[None, b: b + tile]) <= radius)
            later = j + b > i + a
            if later.any():
                root = _join_roots(root, i[later] + a, j[later] + b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked], codes[root[linked]]


def code_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``code`` values within ``max_distance`` bits.

    A gathering above ``GRID_ROWS`` codes is dealt into parts, and each pair of
    parts is compared in a task of its own.
    """
    edges = np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    blocks = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("code", lo).bitwiseAND(
        F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)).alias("value"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))]
    rows = codes.select("code", F.inline(F.array(*blocks)))
    crowded = (rows.groupBy("block", "value").count().where(F.col("count") > GRID_ROWS)
               .select("block", "value", F.ceil(F.col("count") / GRID_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    dealt = rows.join(crowded, ["block", "value"], "left").select(
        "block", "value", "code", F.coalesce(part, F.lit(0)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
    pair = ["block", "value", "p", "q"]
    # Dealt anew by the pair of parts: the join may have left all pairs of a gathering in one task.
    groups = (dealt.select("block", "value", "code", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
              .repartition(*pair).groupBy(*pair).agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1).select("codes"))

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            lists = batch.column(0)
            values, at = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), 0
            found = []
            for n in lists.value_lengths().to_pylist():
                a, b = code_stars(values[at: at + n], max_distance)
                at += n
                if len(a):
                    found.append((a, b))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found, strict=True)], ["a", "b"])

    return groups.mapInArrow(batches, "a long, b long").distinct()


def simhash_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id_col, code, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    bits reach. Null and blank texts have code 0 and link like any other;
    repeated rows stay repeated; a row without an id gets its group's id. An
    empty table gives an empty result.
    """
    coded = materialize(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    codes = materialize(spark, coded.groupBy("code").agg(F.min("id").alias("first_id")), "distinct_codes")
    roots = component_roots(spark, code_links(codes, max_distance))
    rooted = codes.join(roots, codes.code == roots.node, "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_code = materialize(spark, rooted.join(firsts, "root").select("code", "component_id"), "code_components")
    return coded.join(by_code, "code").select(F.col("id").alias(id_col), "code", "component_id")


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a table folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return simhash_groups(spark, docs).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of every near-duplicate group, the one with the smallest ``doc_id``.

    Repeated rows of one id count as copies too. Rows without an id cannot be
    told apart and are passed on.
    """
    keep = simhash_groups(spark, docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(keep, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]).unionByName(
        docs.where("doc_id is null"))
