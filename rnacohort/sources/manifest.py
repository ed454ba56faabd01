"""The lineage manifest: published artifacts, their versions, inputs and tags.

The manifest is a table with one row per published artifact:
``artifact_id``, ``parent_id`` (folder), ``name``, ``version``, ``created_at``,
``used`` (IDs of input artifacts), ``annotations`` (list of ``(key, values)``
tags), ``activity`` and, for rows this library writes, ``code_url``.

Resolution, tag inheritance and lineage closure are joins and aggregates over
that table; the closure is an iterative join whose number of rounds is the
depth of the lineage graph, with the frontier written to the checkpoint folder
each round so the plan never grows with the depth.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.session import checkpoint_root

ANNOTATIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("values", T.ArrayType(T.StringType()))]))


def resolve_current(manifest: DataFrame) -> DataFrame:
    """Per ``(parent_id, name)``: the greatest version (then latest ``created_at``, then
    greatest ``artifact_id``) and the number of rows of the pair."""
    order = F.struct("version", "created_at", "artifact_id")
    return manifest.groupBy("parent_id", "name").agg(
        F.max_by(F.struct("artifact_id", "version"), order).alias("_best"),
        F.count("*").alias("versions"),
    ).select("parent_id", "name", "_best.artifact_id", "_best.version", "versions")


def resolve_version(manifest: DataFrame, parent_id: str, name: str, version: int | None = None) -> DataFrame:
    """One artifact by folder and name: a pinned version, or the current one."""
    rows = manifest.where((F.col("parent_id") == parent_id) & (F.col("name") == name))
    if version is not None:
        return rows.where(F.col("version") == version)
    return resolve_current(rows)


def _tags(manifest: DataFrame) -> DataFrame:
    """``(artifact_id, pos, key, values)`` for every tag; NULL annotations give none."""
    exploded = manifest.select("artifact_id", F.posexplode(
        F.coalesce(F.col("annotations"), F.array().cast(ANNOTATIONS_TYPE))).alias("pos", "tag"))
    return exploded.select("artifact_id", "pos", "tag.key", "tag.values")


def inherited_tags(manifest: DataFrame) -> DataFrame:
    """``(artifact_id, key, values)``: own tags over those of the first artifact used.

    Within one list the first entry of a repeated key wins; an own key
    overrides the source's.  One aggregation over the union of own and
    inherited tags, keyed by ``(artifact_id, key)``.
    """
    tags = _tags(manifest)
    own = tags.select("artifact_id", "key", "values", F.lit(0).alias("prio"), "pos")
    sources = (manifest.where(F.size("used") > 0)
               .select("artifact_id", F.element_at("used", 1).alias("source_id")))
    src_tags = tags.withColumnRenamed("artifact_id", "source_id")
    inherited = sources.join(src_tags, "source_id").select(
        "artifact_id", "key", "values", F.lit(1).alias("prio"), "pos")
    both = own.unionByName(inherited)
    return both.groupBy("artifact_id", "key").agg(
        F.min_by("values", F.struct("prio", "pos")).alias("values"))


def lineage_edges(manifest: DataFrame) -> DataFrame:
    """``(artifact_id, ancestor_id)`` for each recorded input that is a known artifact."""
    edges = manifest.select("artifact_id", F.explode("used").alias("ancestor_id"))
    known = manifest.select(F.col("artifact_id").alias("ancestor_id")).distinct()
    return edges.join(known, "ancestor_id", "left_semi").select("artifact_id", "ancestor_id").distinct()


def lineage_closure(manifest: DataFrame) -> DataFrame:
    """Every ``(artifact_id, ancestor_id)`` reachable by one or more edges, with the
    length of the shortest path as ``depth``.

    Breadth-first: each round joins the newest frontier to the edges and keeps
    only pairs not seen before, so it ends after (graph depth + 1) rounds even
    on cycles.  Reached pairs are checkpointed each round to keep the plan
    short.
    """
    spark = manifest.sparkSession
    checkpoint_root(spark)
    edges = lineage_edges(manifest).cache()
    reached = edges.withColumn("depth", F.lit(1)).checkpoint()
    frontier = reached
    for depth in count(2):
        step = (frontier.select("artifact_id", F.col("ancestor_id").alias("_via"))
                .join(edges.withColumnRenamed("artifact_id", "_via"), "_via")
                .select("artifact_id", "ancestor_id").distinct())
        new = step.join(reached, ["artifact_id", "ancestor_id"], "left_anti").withColumn("depth", F.lit(depth))
        new = new.checkpoint()
        if not new.take(1):
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new
    edges.unpersist()
    return reached.select("artifact_id", "ancestor_id", F.col("depth").cast("int"))


def outdated(manifest: DataFrame) -> DataFrame:
    """Current artifacts that rest on a replaced one, directly or through others.

    ``(artifact_id, parent_id, name, replaced_inputs, direct)``; ``direct``
    tells whether one of its own inputs was replaced.  The search starts at the
    replaced artifacts and follows their users, so lineage that holds none of
    them is never walked.
    """
    checkpoint_root(manifest.sparkSession)
    current = resolve_current(manifest).select("artifact_id", "parent_id", "name")
    uses = lineage_edges(manifest).withColumnRenamed("ancestor_id", "via").checkpoint()
    replaced = manifest.join(current, "artifact_id", "left_anti").select(F.col("artifact_id").alias("via")).distinct()
    frontier = uses.join(replaced, "via", "left_semi").select("artifact_id", F.col("via").alias("replaced"), F.lit(True).alias("direct"))
    reached = frontier = frontier.checkpoint()
    while not frontier.isEmpty():
        onward = frontier.select(F.col("artifact_id").alias("via"), "replaced").join(uses, "via").select("artifact_id", "replaced").distinct()
        frontier = onward.join(reached, ["artifact_id", "replaced"], "left_anti").withColumn("direct", F.lit(False)).checkpoint()
        reached = reached.unionByName(frontier).checkpoint()
    return (reached.groupBy("artifact_id").agg(F.count("*").alias("replaced_inputs"), F.bool_or("direct").alias("direct"))
            .join(current, "artifact_id").select("artifact_id", "parent_id", "name", "replaced_inputs", "direct"))


def _tag_array(annotations: Mapping[str, Sequence[str]] | None):
    entries = [F.struct(F.lit(k).alias("key"), F.array(*[F.lit(v) for v in vals]).cast("array<string>")
                        .alias("values")) for k, vals in (annotations or {}).items()]
    return F.array(*entries).cast(ANNOTATIONS_TYPE) if entries else F.array().cast(ANNOTATIONS_TYPE)


def manifest_row(spark: SparkSession, manifest: DataFrame, parent_id: str, name: str,
                 used: Sequence[str] | DataFrame, activity: str, code_url: str | None,
                 annotations: Mapping[str, Sequence[str]] | None, artifact_id: str,
                 inherit_from: str | None = None) -> DataFrame:
    """The lineage row of a new output.

    Its version follows the pair's current greatest.  ``used`` is a list of
    input IDs or a DataFrame with an ``artifact_id`` column (gathered by Spark,
    never through the driver).  With ``inherit_from`` the row starts from that
    artifact's tags (first entry per key), and ``annotations`` override keys
    they share.
    """
    prior = (manifest.where((F.col("parent_id") == parent_id) & (F.col("name") == name))
             .select(F.coalesce(F.max("version"), F.lit(0))).scalar())
    if isinstance(used, DataFrame):
        used_col = used.select(F.array_sort(F.collect_list("artifact_id"))).scalar()
    else:
        used_col = F.array(*[F.lit(u) for u in used]).cast("array<string>") if used else \
            F.array().cast("array<string>")
    own = _tag_array(annotations)
    if inherit_from is not None:
        keys = list((annotations or {}).keys())
        src = (manifest.where(F.col("artifact_id") == inherit_from)
               .select(F.posexplode(F.coalesce("annotations", F.array().cast(ANNOTATIONS_TYPE))).alias("pos", "tag"))
               .where(~F.col("tag.key").isin(keys) if keys else F.lit(True)))
        kept = src.select(F.coalesce(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "tag"))), lambda x: x["tag"]),
            F.array().cast(ANNOTATIONS_TYPE))).scalar()
        tags = F.concat(kept, own)
    else:
        tags = own
    row = spark.range(1).select(
        F.lit(artifact_id).alias("artifact_id"), F.lit(parent_id).alias("parent_id"), F.lit(name).alias("name"),
        (prior + 1).cast("int").alias("version"), F.current_timestamp().alias("created_at"),
        used_col.alias("used"), tags.alias("annotations"), F.lit(activity).alias("activity"),
        F.lit(code_url).cast("string").alias("code_url"))
    return row


def publish_with_lineage(df: DataFrame, dest: str, manifest_path: str, manifest: DataFrame,
                         parent_id: str, name: str, used: Sequence[str] | DataFrame, activity: str,
                         code_url: str | None = None,
                         annotations: Mapping[str, Sequence[str]] | None = None,
                         artifact_id: str | None = None, inherit_from: str | None = None) -> DataFrame:
    """Write ``df`` to ``dest`` and append its lineage row to the manifest at ``manifest_path``.

    The data is committed first; the manifest row is appended afterwards, so a
    reader never sees a lineage row for data that is not there.  Returns the
    appended row.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(dest)
    artifact_id = artifact_id or f"A{uuid.uuid4().hex[:12].upper()}"
    row = manifest_row(spark, manifest, parent_id, name, used, activity, code_url, annotations, artifact_id,
                       inherit_from)
    row = row.withColumn("location", F.lit(dest))
    row.write.mode("append").parquet(manifest_path)
    return read_manifest(spark, manifest_path).where(F.col("artifact_id") == artifact_id)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest folder; rows appended by this library add ``code_url`` and ``location``,
    so the file schemas are merged."""
    return spark.read.option("mergeSchema", True).parquet(path)
