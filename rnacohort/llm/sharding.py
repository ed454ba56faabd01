"""Distribution of documents over shards of nearly equal size.

Equal texts form groups that stay together. Groups enter shards by best-fit
decreasing: the largest first, each into the fullest shard that still has room,
found in a balanced tree of the shards' free room. Groups far smaller than a
shard are bundled before, so the plan never has more than ``2 * shards * PIECES``
items, whatever the corpus holds; everything per document stays in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

SHARDS = 40
#: Groups of less than a shard's share divided by this are bundled.
PIECES = 250
ROW_BYTES = 16
#: Parts of a shard whose rows are numbered independently.
NUMBERING_PARTS = 256


class FreeRoom:
    """Free room of open shards, as a treap: a search tree kept balanced by pseudo-random priorities."""

    def __init__(self) -> None:
        self.root: list | None = None

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        node = [(room, shard), (shard + 1) * 2654435761 % 2 ** 32, None, None]
        self.root = self._merge(self._merge(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least ``(room, shard)`` with room for ``size``."""
        left, right = self._split(self.root, (size, -1))
        node, parent = right, None
        while node is not None and node[2] is not None:
            node, parent = node[2], node
        if node is not None and parent is not None:
            parent[2] = node[3]
        elif node is not None:
            right = node[3]
        self.root = self._merge(left, right)
        return node[0] if node else None


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Shard of each size, for sizes in descending order; a new shard opens only when none has room."""
    rooms, placed, opened = FreeRoom(), [], 0
    for size in sizes:
        room, shard = rooms.take_tightest(size) or (capacity, opened)
        opened = max(opened, shard + 1)
        rooms.add(room - size, shard)
        placed.append(shard)
    return placed


def fill_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each size (descending) at the least capacity for which best fit needs no more than ``shards``.

    Sizes above an equal share get a shard of their own first.
    """
    own, left = 0, sum(sizes)
    while own < min(shards - 1, len(sizes)) and sizes[own] * (shards - own) > left:
        left -= sizes[own]
        own += 1
    rest, open_shards = sizes[own:], shards - own
    low = max([-(-left // open_shards), *rest[:1]])
    high = low + max([0, *rest[:1]])
    best = best_fit(rest, high)
    while low < high and high - low > left // open_shards // 100_000:
        capacity = (low + high) // 2
        tried = best_fit(rest, capacity)
        if max(tried, default=0) < open_shards:
            best, high = tried, capacity
        else:
            low = capacity + 1
    return [*range(own), *(own + shard for shard in best)]


def text_group(text: Column) -> Column:
    """Key of equal texts; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _bundle(group: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(group, F.lit("bundle")), F.lit(shards * PIECES))


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, group_col: str = "text_group",
                  size_col: str = "size") -> DataFrame:
    """``docs`` with ``shard`` from 0; rows of one ``group_col`` value share a shard, and ``size_col`` sums are near equal.

    Rows without a group belong together. An empty table stays empty.
    """
    groups = materialize(spark, docs.groupBy(F.col(group_col).alias("group")).agg(F.sum(size_col).alias("size")), "shard_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * shards * PIECES >= total
    units = groups.select(is_large.alias("large"), F.when(is_large, F.col("group")).otherwise(
        _bundle(F.col("group"), shards)).alias("unit"), "size").groupBy("large", "unit").agg(F.sum("size").alias("size"))
    planned = sorted(((r["size"], r["large"], r["unit"]) for r in units.collect()), key=lambda u: (-u[0], u[1], u[2] or 0))
    placed = fill_shards([u[0] for u in planned], shards)
    plan = spark.createDataFrame([(large, unit, shard) for (_, large, unit), shard in zip(planned, placed, strict=True)],
                                 "large boolean, unit long, shard int")
    large = plan.where("large").select(F.col("unit").alias("large_unit"), F.col("shard").alias("large_shard"))
    small = plan.where("not large").select(F.col("unit").alias("small_unit"), F.col("shard").alias("small_shard"))
    return (docs.join(F.broadcast(large), docs[group_col].eqNullSafe(large["large_unit"]), "left")
            .join(F.broadcast(small), _bundle(docs[group_col], shards) == small["small_unit"], "left")
            .select(*[docs[c] for c in docs.columns if c != "shard"], F.coalesce("large_shard", "small_shard").alias("shard")))


def number_rows(rows: DataFrame, within: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each value of ``within``.

    Each value's rows are numbered in parts, which then follow one another, so a
    value with most of the rows still spreads over many tasks.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy(within, "_part").count().select(
        F.col(within).alias("_of"), F.col("_part").alias("_of_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = parted.withColumn("_at", F.row_number().over(Window.partitionBy(within, "_part").orderBy(*order)))
    return numbered.join(offsets, (F.col(within) == F.col("_of")) & (F.col("_part") == F.col("_of_part"))).select(
        *rows.columns, (F.col("_before") + F.col("_at") - 1).alias(name))


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int = SHARDS, text_col: str = "text") -> None:
    """Write ``docs`` to ``path``, one folder for each shard."""
    sized = docs.withColumns({"_group": text_group(F.col(text_col)),
                              "_size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES})
    assign_shards(spark, sized, shards, "_group", "_size").drop("_group", "_size").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document of a table folder."""
    docs = spark.read.parquet(table_path(tables, "documents")).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), text_group(F.col("text")).alias("text_group"))
    placed = materialize(spark, assign_shards(spark, materialize(spark, docs, "document_sizes")), "document_shards")
    return number_rows(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
