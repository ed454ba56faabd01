"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour above a node onto the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.where("dst > src").join(low, "src")
            .select(F.col("dst").alias("src"), F.least("low", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its lower neighbours onto the lowest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src <> dst")
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """True when every node hangs on one root and no root hangs on anything."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and rows with a null end are ignored. Alternating
    star contractions settle in few rounds whatever the length of the chains;
    each round is written to the shared folder, so a lost executor costs one
    round at most, and no part of the graph passes through the driver.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges = materialize(spark, edges, "links")
    while not _is_settled(edges):
        edges = materialize(spark, _small_star(_large_star(edges)), "links")
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
