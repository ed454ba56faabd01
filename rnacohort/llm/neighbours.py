"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from random hyperplane buckets. Rounds of
neighbours-of-neighbours joins refine it until few lists change: whoever share a
neighbour are compared with each other. A list that is full of links is enlarged
in each round. Even so it need not hold all links of a tight group of thousands, so
every comparison also reports which of its vectors links at the threshold connect. The members of each connected group are then
compared exactly. A brute-force
audit of sampled vectors decides whether another search with new hyperplanes is
needed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnacohort.llm.links import component_roots
from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

MIN_COSINE = 0.9
NEIGHBOURS = 6
#: Neighbours that others' lists add to a vector in a round.
REVERSE_NEIGHBOURS = 6
#: Rounds go on while more than this share of the lists' entries is new.
FEW_CHANGES = 0.1
#: Longest list of a vector whose neighbours are all links; it doubles up to here.
MOST_NEIGHBOURS = 24
#: Least number of independent bucketings for the first graph, and vectors a bucket holds on average.
TABLES, BUCKET = 8, 64
#: Vectors compared at once; larger buckets are split, larger groups compared part by part.
PART = 512
AUDIT_ROWS, MIN_RECALL = 1000, 0.97
#: The audit leaves out links so close to the threshold that rounding decides them.
ROUNDING = 1e-9


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of a list array of equally long vectors, scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null, infinite or NaN part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _per_group(groups: DataFrame, compare: Callable[[np.ndarray, np.ndarray, pa.StructArray], tuple], schema: str) -> DataFrame:
    """Apply ``compare(ids, unit vectors, members)`` to every row's ``members``; it returns columns of ``schema``."""
    names = [x.split()[0] for x in schema.split(", ")]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            lists = batch.column(0)
            members, at, found = lists.flatten(), 0, []
            for n in lists.value_lengths().to_pylist():
                group = members.slice(at, n)
                found.append(compare(group.field("id").to_numpy(), unit_rows(group.field("vector")), group))
                at += n
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    return groups.select("members").mapInArrow(batches, schema)


def _lowest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member of a group, the smallest id that links within the group reach."""
    low = ids
    while True:
        lower = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(lower, low):
            return low
        low = lower


def _nearest(count: int, min_cosine: float) -> Callable:
    """For each member of a group, its ``count`` nearest others, and as ``joined`` the smallest id that links reach.

    One row a member says which members are connected, where their links could be as many as all pairs.
    """
    def compare(ids: np.ndarray, rows: np.ndarray, _: pa.StructArray) -> tuple[np.ndarray, ...]:
        cosine = rows @ rows.T
        np.fill_diagonal(cosine, -2)
        k = min(count, len(ids) - 1)
        best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        low = _lowest_reached(ids, cosine >= min_cosine)
        hung = low != ids
        n = np.count_nonzero(hung)
        return (np.concatenate([np.repeat(ids, k), ids[hung]]), np.concatenate([ids[best].ravel(), low[hung]]),
                np.concatenate([np.take_along_axis(cosine, best, axis=1).ravel(), np.ones(n)]),
                np.repeat([False, True], [k * len(ids), n]))

    return compare


def _bucketed(vectors: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Groups of vectors on the same side of random hyperplanes, at most about ``PART`` in one."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                row = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(row))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
                sides = (unit_rows(part.column(1)) @ planes > 0).reshape(len(row), tables, bits)
                bucket = sides @ (1 << np.arange(bits, dtype=np.int64))
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(row), table, np.int32)), pa.array(bucket[:, table])],
                                                     ["id", "vector", "table", "bucket"])

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.mapInArrow(batches, f"id long, vector {kind}, table int, bucket long")
    key = ["table", "bucket", F.size("vector").alias("size")]
    parts = dealt.groupBy(*key).count().select(*["table", "bucket", "size"], F.ceil(F.col("count") / PART).alias("parts"))
    return dealt.withColumn("size", F.size("vector")).join(parts, ["table", "bucket", "size"]).groupBy(
        "table", "bucket", "size", F.pmod(F.xxhash64("id", F.lit(seed)), "parts").alias("part")).agg(
        F.collect_list(F.struct("id", "vector")).alias("members")).where(F.size("members") > 1)


def _best_lists(found: DataFrame, longest: int, min_cosine: float) -> DataFrame:
    """The ``NEIGHBOURS`` nearest distinct neighbours of every vector, and all that it is joined with.

    Where these are all links, the list is saturated and holds further links, up to ``longest`` in all.
    """
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    pairs = found.groupBy("id", "other", "joined").agg(F.max("cosine").alias("cosine"), F.min("round").alias("round"))
    lists = pairs.where("not joined").withColumn("place", F.row_number().over(order)).where(F.col("place") <= longest).where(
        (F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= min_cosine)).drop("place")
    return lists.unionByName(pairs.where("joined"))


def hyperplanes(vectors: int) -> int:
    """Hyperplanes that deal so many vectors into buckets of about ``BUCKET``."""
    return max(1, math.ceil(math.log2(max(2, vectors / BUCKET))))


def bucketings(bits: int, min_cosine: float = MIN_COSINE, chance: float = MIN_RECALL) -> int:
    """Bucketings by ``bits`` hyperplanes in which two vectors at ``min_cosine`` meet at least once with this chance.

    More vectors need more hyperplanes, which part near vectors more often.
    """
    together = (1 - math.acos(min(min_cosine, 1 - ROUNDING)) / math.pi) ** bits
    return max(TABLES, math.ceil(math.log(max(1 - chance, ROUNDING)) / math.log1p(-together)))


def neighbour_graph(spark: SparkSession, vectors: DataFrame, seed: int, tables: int, bits: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, other, cosine, joined, round)``: approximate nearest neighbours of every vector of ``(id, vector)``.

    Rows with ``joined`` are no neighbours: they connect vectors that a chain of links at ``min_cosine`` joins.
    ``round`` tells when a pair was first found.
    """
    schema = "id long, other long, cosine double, joined boolean"
    first = _per_group(_bucketed(vectors, tables, bits, seed), _nearest(NEIGHBOURS, min_cosine), schema)
    graph = materialize(spark, _best_lists(first.withColumn("round", F.lit(0)), NEIGHBOURS, min_cosine), "neighbours")
    for turn in itertools.count(1):
        chance = Window.partitionBy("other").orderBy(F.xxhash64("id", F.lit(seed)))
        lists = graph.where("not joined")
        reverse = lists.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= REVERSE_NEIGHBOURS)
        around = lists.select(F.col("id").alias("centre"), F.col("other").alias("id"), "round").unionByName(
            reverse.select(F.col("other").alias("centre"), "id", "round")).groupBy("centre", "id").agg(F.max("round").alias("round"))
        groups = around.join(vectors, "id").groupBy("centre", F.size("vector")).agg(
            F.collect_list(F.struct("id", "vector")).alias("members"), F.max("round").alias("latest")).where(
            (F.size("members") > 1) & (F.col("latest") == turn - 1))  # older neighbours have met before
        closer = _per_group(groups, _nearest(2, min_cosine), schema).withColumn("round", F.lit(turn))
        longest = min(NEIGHBOURS * 2 ** turn, MOST_NEIGHBOURS)
        graph = materialize(spark, _best_lists(graph.unionByName(closer), longest, min_cosine), "neighbours")
        changed = graph.where("not joined").agg(F.avg((F.col("round") == turn).cast("double"))).first()[0]
        if (changed or 0) <= FEW_CHANGES:
            return graph


def _links_within(min_cosine: float) -> Callable:
    """Links of each member, weighted by the copies of the linked vector, between two parts of a group or within one."""
    def compare(ids: np.ndarray, rows: np.ndarray, group: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        part, copies = group.field("part").to_numpy(), group.field("copies").to_numpy()
        linked = rows @ rows.T >= min_cosine
        crossing = part[:, None] != part[None, :] if part.min() != part.max() else ~np.eye(len(ids), dtype=bool)
        return ids, (linked & crossing) @ copies

    return compare


def group_links(grouped: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, links)`` by comparing all members of every group of ``(root, id, vector, copies)``."""
    parts = grouped.groupBy("root").count().select("root", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    dealt = grouped.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"p": F.least("part", "with"), "q": F.greatest("part", "with")})
    # Dealt anew by the pair of parts: the join may have left all pairs of a group in one task.
    groups = dealt.repartition("root", "p", "q").groupBy("root", "p", "q").agg(
        F.collect_list(F.struct("id", "vector", "part", "copies")).alias("members"),
        F.count_distinct("part").alias("present")).where((F.col("p") == F.col("q")) | (F.col("present") == 2))
    return _per_group(groups, _links_within(min_cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def true_links(spark: SparkSession, vectors: DataFrame, sample: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, links)`` of the sampled vectors, by comparing them with all."""
    rows = sample.select("id", "vector").toArrow()
    queries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    sizes = rows.column("vector").combine_chunks().value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        part = rows.take(pa.array(np.flatnonzero(sizes == size))).combine_chunks()
        queries[size] = part.column("id").to_numpy(), unit_rows(part.column("vector").combine_chunks())
    shared = spark.sparkContext.broadcast(queries)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size, (ids, wanted) in shared.value.items():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                linked = wanted @ unit_rows(part.column(1)).T >= min_cosine
                linked &= ids[:, None] != part.column(0).to_numpy()[None, :]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ part.column(2).to_numpy())], ["id", "links"])

    return vectors.select("id", "vector", "copies").mapInArrow(batches, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def found_share(truth: DataFrame, links: DataFrame) -> float:
    """Share of its true links that a vector has in ``links``, on average over the vectors of ``truth`` that have any.

    Vectors with few links and with many are averaged apart, and the lower mean
    counts, so large groups cannot hide that pairs are missed.
    """
    share = F.least(F.lit(1.0), F.coalesce("found", F.lit(0)) / F.col("links"))
    means = truth.where("links > 0").join(links.select("id", F.col("links").alias("found")), "id", "left").groupBy(
        F.col("links") > NEIGHBOURS).agg(F.avg(share).alias("share")).collect()
    return min((row["share"] for row in means), default=1.0)


def embedding_groups(spark: SparkSession, table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    Vectors link at ``min_cosine`` or more, ``component_id`` is the smallest id
    that links reach, and the vector with that id is kept. Vectors that are null,
    zero or hold null or non-finite parts link with nothing, and neither do
    vectors of different lengths. Equal vectors are searched for once. Searches
    go on until the audited share of found links reaches ``min_recall``, for
    vectors with few links as for those with many.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    vectors = materialize(spark, good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).where("id is not null")
                          .select("id", "vector", "copies"), "vectors")
    sample = vectors.orderBy(F.xxhash64("id")).limit(AUDIT_ROWS)
    truth = materialize(spark, true_links(spark, vectors, sample, min_cosine + ROUNDING), "audit")
    bits = hyperplanes(vectors.count())
    edges, seed, tables = None, 0, bucketings(bits, min_cosine, min_recall)
    while True:
        near = neighbour_graph(spark, vectors.select("id", "vector"), seed, tables, bits, min_cosine).where("joined").select("id", "other")
        edges = near if edges is None else edges.unionByName(near)
        roots = component_roots(spark, edges)
        members = roots.select(F.col("node").alias("id"), "root").unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
        links = materialize(spark, members.join(group_links(members.join(vectors, "id"), min_cosine), "id"), "links_by_vector")
        if found_share(truth, links) >= min_recall:
            break
        seed, tables = seed + 1, tables * 2
    by_vector = vectors.join(links, "id", "left").select(
        "vector", F.coalesce("root", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = good.join(by_vector, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id").unionByName(
        rows.where(~usable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return joined.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every embedding of a table folder."""
    return embedding_groups(spark, spark.read.parquet(table_path(tables, "embeddings")))
