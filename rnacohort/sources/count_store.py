"""The clean count matrix as a stored table that follows its input files.

Cleaning raw deliveries takes several passes over them, so it is done once.
The store keeps the long matrix and one row per specimen with its library size.
When delivery files are added, only the specimens they mention are cleaned again
and written as a new generation; readers take each specimen from its latest one.
When a file that was read before has changed or gone, everything is rebuilt.

Layout, below one folder of the shared storage for each input:

* ``matrix/generation=G``: ``specimen_id, feature, count``, mostly in the order of the deliveries
* ``specimens/generation=G``: ``specimen_id, library, features``
* ``files/generation=G``: ``path, length, modified, rebuilt`` of the files read

They are written in this order, and a generation counts once its specimens are
there. A run that is lost halfway leaves rows that nobody reads, and the next one
starts from the same files again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.operators import counts as cn
from rnacohort.session import shared_dir
from rnacohort.sources.tables import check_schema

COUNT_COLUMNS = ("run_id", "specimen_id", "feature", "count", "delivered_at")
_FILE = ["path", "length", "modified"]


@dataclass
class CountStore:
    """``cells`` of all generations, and per specimen its ``sample`` name, that sample's ``library`` and the generation to read.

    Both lack the ``generation`` when every specimen is read from the same one.
    """

    cells: DataFrame
    specimens: DataFrame
    n_specimens: int
    #: Whether several specimens share a sample name, so that their cells must be summed.
    merged: bool = False

    def samples(self) -> DataFrame:
        """``specimen_id`` of every sample with matrix cells."""
        names = self.specimens.select(F.col("sample").alias("specimen_id"))
        return names.distinct() if self.merged else names

    def _cells(self, wanted: DataFrame | None, labels: Sequence[str] = ()) -> DataFrame:
        """``(specimen_id, feature, count, library)`` and ``labels`` of ``wanted``; the specimen table is broadcast unless there are very many."""
        rows = self.specimens
        if wanted is not None:
            rows = rows.join(wanted.select(F.col("specimen_id").alias("sample"), *labels).dropDuplicates(["sample"]), "sample")
        if self.n_specimens <= cn.MAX_BROADCAST_SPECIMENS:
            rows = F.broadcast(rows)
        keys = [c for c in ("specimen_id", "generation") if c in self.cells.columns]
        found = self.cells.join(rows, keys).withColumn("specimen_id", F.col("sample"))
        columns = ["specimen_id", "feature", "count", "library", *labels]
        if not self.merged:
            return found.select(*columns)
        summed = found.where("together").groupBy("specimen_id", "feature", "library", *labels).agg(F.sum("count").alias("count"))
        return found.where("not together").select(*columns).unionByName(summed)

    def matrix(self, wanted: DataFrame | None = None) -> DataFrame:
        """The long count matrix, optionally of some samples only."""
        return self._cells(wanted).select("specimen_id", "feature", "count")

    def log_cpm(self, wanted: DataFrame | None = None, labels: Sequence[str] = ()) -> DataFrame:
        """``(specimen_id, feature, value)``, value being log2 counts per million, and ``labels`` of ``wanted``; no count row is shuffled."""
        return self._cells(wanted, labels).select("specimen_id", "feature", cn.log_cpm_value("count", "library").alias("value"), *labels)

    def renamed(self, name: Column) -> CountStore:
        """The store under other sample names; specimens that then share one are summed."""
        named = self.specimens.withColumn("sample", name)
        totals = named.groupBy("sample").agg(F.sum("library").alias("library"), F.count("*").alias("n"))
        merged = not totals.where("n > 1").isEmpty()
        rows = named.drop("library").join(totals.select("sample", "library", (F.col("n") > 1).alias("together")), "sample") if merged else named
        return CountStore(self.cells, rows, self.n_specimens, merged)


def input_files(spark: SparkSession, source: str) -> DataFrame:
    """``(path, length, modified)`` of the files of a table; their contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
            .select("path", "length", F.unix_micros("modificationTime").alias("modified")))


def _stored(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{part}")
    except AnalysisException:  # nothing written yet
        return None


def _write_generation(spark: SparkSession, raw: DataFrame, files: DataFrame, root: str, number: int, rebuilt: bool,
                      touched: DataFrame | None = None) -> None:
    """Clean ``raw`` and store it; ``touched`` specimens without a count left are stored as empty."""
    name = f"generation=g{number:09d}-{uuid.uuid4().hex}"
    cn.count_matrix(raw).write.parquet(f"{root}/matrix/{name}")
    written = spark.read.parquet(f"{root}/matrix/{name}")
    totals = written.groupBy("specimen_id").agg(F.sum("count").alias("library"), F.count("*").alias("features"))
    if touched is not None:
        totals = touched.join(totals, "specimen_id", "left").select(
            "specimen_id", F.coalesce("library", F.lit(0)).alias("library"), F.coalesce("features", F.lit(0)).alias("features"))
    totals.write.parquet(f"{root}/specimens/{name}")
    files.withColumn("rebuilt", F.lit(rebuilt)).write.parquet(f"{root}/files/{name}")


def _raw(spark: SparkSession, source: str, files: list[str] | None = None) -> DataFrame:
    rows = spark.read.option("basePath", source).parquet(*files) if files else spark.read.parquet(source)
    return check_schema(rows, "gene_counts").select(*COUNT_COLUMNS)


def _last_build(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """The first and the latest generation since everything was last built; None for an empty store."""
    log = _stored(spark, root, "files")
    return log and tuple(log.agg(F.max(F.when(F.col("rebuilt"), F.col("generation"))), F.max("generation")).first())


def refresh(spark: SparkSession, source: str, root: str) -> None:
    """Bring the store at ``root`` up to date with the count deliveries at ``source``."""
    listed, build = input_files(spark, source), _last_build(spark, root)
    if build is None:
        _write_generation(spark, _raw(spark, source), listed, root, 0, rebuilt=True)
        return
    known = spark.read.parquet(f"{root}/files").where(F.col("generation") >= build[0]).select(*_FILE, F.lit(True).alias("known"))
    changes = listed.withColumn("listed", F.lit(True)).join(known, _FILE, "full").where("listed is null or known is null").collect()
    number = int(build[1][1:10]) + 1
    if any(not r["listed"] for r in changes):
        _write_generation(spark, _raw(spark, source), listed, root, number, rebuilt=True)
    elif changes:
        touched = _raw(spark, source, [r["path"] for r in changes]).select("specimen_id").distinct()
        added = spark.createDataFrame([tuple(r[c] for c in _FILE) for r in changes], "path string, length long, modified long")
        raw = _raw(spark, source).join(touched, "specimen_id", "left_semi")
        _write_generation(spark, raw, added, root, number, rebuilt=False, touched=touched)


def open_store(spark: SparkSession, source: str, root: str | None = None) -> CountStore:
    """The up-to-date clean matrix of the deliveries at ``source``, kept below the shared folder by default."""
    root = root or shared_dir(spark, "count_store", hashlib.sha256(source.encode()).hexdigest()[:24], unique=False)
    refresh(spark, source, root)
    since = F.col("generation") >= _last_build(spark, root)[0]
    latest = (spark.read.parquet(f"{root}/specimens").where(since)
              .groupBy("specimen_id").agg(F.max_by(F.struct("library", "features", "generation"), "generation").alias("row"))
              .where("row.features > 0").select("specimen_id", F.col("specimen_id").alias("sample"), "row.library", "row.generation"))
    cells = spark.read.parquet(f"{root}/matrix").where(since)
    n, first, last = latest.agg(F.count("*"), F.min("generation"), F.max("generation")).first()
    if n and first == last:
        cells, latest = cells.where(F.col("generation") == last).drop("generation"), latest.drop("generation")
    return CountStore(cells, latest, n)
