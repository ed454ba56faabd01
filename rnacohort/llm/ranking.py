"""Ranked lexical search: the documents that share the weightiest terms with a query.

A document is a sparse vector of term weights, and its score for a query is an
inner product. Each task keeps its documents in ball trees. A ball's centroid and
radius bound the score of every document inside, so a query opens the most
promising balls first and stops when no other can reach its best results. Documents
with few common terms lie far apart, so a ball also knows its radius along every
single term, which bounds them more closely. Bounds are rounded up; only leaves are
scored, exactly, in whole numbers.

Only terms of the queries matter to a score. They are searched for in blocks of
bounded size, and vectors hold no other terms.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

TOP = 20
#: Bytes of query texts searched for at once; more are dealt into several blocks.
BLOCK_BYTES = 100_000
#: Documents in a leaf at most, and documents and entries of one tree.
LEAF_ROWS, TREE_ROWS, TREE_ENTRIES = 64, 1 << 14, 1 << 22
#: Share of the largest squared length by which rounding may falsify a squared distance.
_ROUNDING = 1e-11
#: By how much, for their size, single-precision sums may fall short.
_FLOAT_ROUNDING = 1e-6
#: ASCII capitals become small; all other ASCII characters but digits and letters become spaces.
_TERMS = bytes(b + 32 if 0x41 <= b < 0x5B else b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters and characters beyond ASCII, as UTF-8; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


@dataclass
class Rows:
    """Sparse rows: ``term`` and ``value`` of row ``i`` lie from ``start[i]`` to ``start[i + 1]``; none is empty."""

    ids: np.ndarray
    start: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, order: np.ndarray) -> Rows:
        size = np.diff(self.start)[order]
        start = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(self.start[order] - start[:-1], size) + np.arange(start[-1])
        return Rows(self.ids[order], start, self.term[at], self.value[at])

    def dot(self, dense: np.ndarray, first: int, last: int) -> np.ndarray:
        """Inner products of rows ``first`` to ``last`` with a dense vector, in its number type."""
        a, b = self.start[first], self.start[last]
        return np.add.reduceat(dense[self.term[a:b]] * self.value[a:b], self.start[first:last] - a)


class BallTree:
    """Documents halved again and again where they spread most, down to ``LEAF_ROWS``."""

    def __init__(self, rows: Rows, n_terms: int):
        self.rows, self.n_terms = rows, n_terms
        self.centroids: list[np.ndarray] = []
        self.reaches: list[np.ndarray] = []  # centroid plus the radius along each term
        self.radii: list[float] = []
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.squares = np.add.reduceat(rows.value.astype(np.float64) ** 2, rows.start[:-1])
        self._build(0, len(rows.ids))
        # One row for each term, as a query needs few of them.
        self.centre, self.reach = np.stack(self.centroids, axis=1), np.stack(self.reaches, axis=1)
        self.radius = np.array(self.radii)

    def _spread(self, centre: np.ndarray, first: int, last: int) -> np.ndarray:
        """Places of rows along a direction in which they spread widely: a random one after a power iteration."""
        rows = self.rows
        a, b = rows.start[first], rows.start[last]
        direction = np.random.default_rng(last - first).standard_normal(self.n_terms)
        place = rows.dot(direction, first, last) - centre @ direction
        size = np.diff(rows.start[first:last + 1])
        direction = np.bincount(rows.term[a:b], rows.value[a:b] * np.repeat(place, size), self.n_terms) - centre * place.sum()
        return rows.dot(direction / (np.abs(direction).max() or 1), first, last)

    def _build(self, first: int, last: int) -> int:
        rows = self.rows
        a, b = rows.start[first], rows.start[last]
        centre = np.bincount(rows.term[a:b], rows.value[a:b], self.n_terms) / (last - first)
        distance = self.squares[first:last] - 2 * rows.dot(centre, first, last) + centre @ centre
        slack = _ROUNDING * (self.squares[first:last].max() + centre @ centre)
        node = len(self.radii)
        self.centroids.append(centre.astype(np.float32))
        self.reaches.append(np.zeros(self.n_terms, np.float32))
        self.radii.append(math.sqrt(max(0.0, distance.max()) + slack))
        self.spans.append((first, last))
        self.children.append(None)
        if last - first > LEAF_ROWS:
            self._reorder(first + np.argsort(self._spread(centre, first, last), kind="stable"), first, last)
            middle = (first + last) // 2
            low, high = self.children[node] = self._build(first, middle), self._build(middle, last)
            np.maximum(self.reaches[low], self.reaches[high], out=self.reaches[node])
        else:
            np.maximum.at(self.reaches[node], rows.term[a:b], rows.value[a:b].astype(np.float32))
        return node

    def _reorder(self, order: np.ndarray, first: int, last: int) -> None:
        part = self.rows.take(order)
        a, b = self.rows.start[first], self.rows.start[last]
        self.rows.ids[first:last], self.squares[first:last] = part.ids, self.squares[order]
        self.rows.start[first:last + 1] = part.start + a
        self.rows.term[a:b], self.rows.value[a:b] = part.term, part.value

    def search(self, query: np.ndarray, best: Best) -> None:
        """Offer ``best`` every row that can be among its results for ``query`` (whole numbers)."""
        terms = np.flatnonzero(query)
        times = query[terms].astype(np.float64)
        ball = times @ self.centre[terms] + math.sqrt(times @ times) * self.radius
        bound = np.minimum(ball, times @ self.reach[terms]) * (1 + _FLOAT_ROUNDING) + 1
        open_balls = [(-bound[0], 0)]
        while open_balls:
            most, node = heapq.heappop(open_balls)
            if -most < best.least:
                return
            pair = self.children[node]
            if pair is None:
                first, last = self.spans[node]
                best.offer(self.rows.ids[first:last], self.rows.dot(query, first, last))
            else:
                for child in pair:
                    heapq.heappush(open_balls, (max(most, -bound[child]), child))


class Best:
    """The ``top`` highest scores above 0 so far, equal ones by ascending id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
            order = np.lexsort((ids, -scores))[: self.top]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.top:
                self.least = int(self.scores[-1])


def term_rows(docs: DataFrame, terms: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, length, terms, times)`` of every document with a term; ``terms`` are positions in the given list."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in it:
            kept, length, found, times = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = text_terms(text)
                if words:
                    counts = Counter(map(number, words))
                    counts.pop(None, None)
                    kept.append(row)
                    length.append(len(words))
                    found.append(list(counts))
                    times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(length, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))], ["id", "length", "terms", "times"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        batches, "id long, length long, terms array<int>, times array<int>")


def _weighted(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> Rows:
    """The documents of a batch that hold a weighty query term, as rows of whole-number weights."""
    size = batch.column(2).value_lengths().to_numpy().astype(np.int64)
    term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
    length = 100 - 25 + (25 * batch.column(1).to_numpy() * documents) // total
    value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * np.repeat(length, size)))
    row = np.repeat(np.arange(len(size)), size)[value > 0]
    size = np.bincount(row, minlength=len(size))
    kept = size > 0
    return Rows(batch.column(0).to_numpy()[kept], np.concatenate(([0], np.cumsum(size[kept]))), term[value > 0], value[value > 0])


def _joined(parts: list[Rows]) -> Rows:
    size = np.concatenate([np.diff(p.start) for p in parts])
    return Rows(np.concatenate([p.ids for p in parts]), np.concatenate(([0], np.cumsum(size))),
                np.concatenate([p.term for p in parts]), np.concatenate([p.value for p in parts]))


def search_block(spark: SparkSession, docs: DataFrame, texts: list[str | None], top: int = TOP,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(query, id, score)``: the ``top`` best documents of each task for every text, by its position."""
    words = [Counter(text_terms(t)) for t in texts]
    terms = sorted(set().union(*words))
    place = {t: i for i, t in enumerate(terms)}
    rows = materialize(spark, term_rows(docs, terms, id_col, text_col), "term_rows")
    documents, total = rows.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    queries = spark.sparkContext.broadcast([([place[t] for t in w], list(w.values())) for w in words])

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries.value]

        def search(parts: list[Rows]) -> None:
            tree = BallTree(_joined(parts), len(weights))
            for (of, times), results in zip(queries.value, best, strict=True):
                query = np.zeros(len(weights), np.int64)
                query[of] = times
                tree.search(query, results)

        parts: list[Rows] = []
        for batch in it:
            for at in range(0, len(batch), TREE_ROWS // 4):
                part = _weighted(batch.slice(at, TREE_ROWS // 4), weights, documents, total)
                if len(part.ids):
                    parts.append(part)
                if sum(len(p.ids) for p in parts) > TREE_ROWS * 3 // 4 or sum(len(p.term) for p in parts) > TREE_ENTRIES:
                    search(parts)
                    parts = []
        if parts:
            search(parts)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in ([b.ids for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), *map(pa.array, columns)], ["query", "id", "score"])

    return rows.mapInArrow(batches, "query int, id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``top`` highest-scoring documents of every query, from rank 1.

    A term weighs more the fewer documents hold it; repeats in a document count
    for ever less, the longer the document the less. Equal scores rank by
    ascending id, which must be a whole number. Documents without a term of the
    query are not listed, so a null or empty query, or an empty table, gives no
    rows. Null and empty documents do not count. Repeated rows, of queries and of
    documents, are each treated as a row of their own.
    """
    items = materialize(spark, queries.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("query")).where(
        "query is not null"), "queries")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("query"))).first()[0] or 0) / BLOCK_BYTES)
    kind = items.schema["item"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item {kind}, rank int, id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "query"), F.lit(blocks)) == block).collect()
        if rows:
            names = F.broadcast(spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], f"query int, item {kind}"))
            results = search_block(spark, docs, [r["query"] for r in rows], top, id_col, text_col)
            ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            found.append(ranked.join(names, "query").select("item", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, found).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a table folder that best match each of its benchmark items."""
    return rank_documents(spark, spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
