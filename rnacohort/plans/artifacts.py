"""Lineage-manifest jobs: current versions, inherited tags, upstream closure, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.sources import manifest as mf
from rnacohort.sources.outputs import output_path
from rnacohort.sources.tables import Tables


def _manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).artifacts


def resolve_artifact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current artifact of every folder and name, with its number of versions."""
    return mf.resolve_current(_manifest(spark, base_dir))


def inherit_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every artifact's tags, inherited from its first input and overridden by its own."""
    return mf.inherited_tags(_manifest(spark, base_dir))


def artifact_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upstream artifact of each artifact, with the shortest path length."""
    return mf.lineage_closure(_manifest(spark, base_dir))


def outdated_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current artifacts to rebuild, because something they rest on has a newer version."""
    return mf.outdated(_manifest(spark, base_dir))


def publish_with_lineage(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the table of current artifacts and record its lineage in a manifest copy.

    The manifest is copied to the shared folder, the resolved table is written
    as a new output whose ``used`` list names every current artifact it was
    built from, and the appended manifest is returned.
    """
    manifest = _manifest(spark, base_dir)
    root = dest or output_path(spark, "published")
    manifest_path = f"{root}/manifest"
    (manifest.withColumns({"code_url": F.lit(None).cast("string"), "location": F.lit(None).cast("string")})
     .write.mode("overwrite").parquet(manifest_path))
    stored = spark.read.parquet(manifest_path)
    current = mf.resolve_current(stored)
    mf.publish_with_lineage(
        current, f"{root}/current_artifacts", manifest_path, stored, parent_id="lineage",
        name="current_artifacts.parquet", used=current.select("artifact_id"),
        activity="Resolve current artifacts", code_url=None, annotations={"dataType": ["manifest"]})
    return mf.read_manifest(spark, manifest_path)
