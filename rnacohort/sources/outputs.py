"""Writing job outputs to the shared folder and reading them back.

Outputs go below the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
unless the caller names a destination.  Writing and re-reading a table also
cuts the lineage of long plans, which makes later stages restartable after an
executor loss without recomputing everything upstream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from rnacohort.session import shared_dir


#: Partitions that a task writes side by side; rows of further ones are sorted first.
OPEN_PARTITIONS = 100


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tasks keep a file open for each partition, instead of sorting all their rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one output below the shared folder."""
    return shared_dir(spark, "outputs", name)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", dynamic: bool = False, few: bool = False) -> str:
    """Write Parquet; ``dynamic`` overwrites only the partitions present in ``df``.

    With ``few`` partitions, large tables are written without a sort.
    """
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _side_by_side(df.sparkSession) if few else nullcontext():
        writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                dest: str | None = None, few: bool = False) -> DataFrame:
    """Write ``df`` as a table (to ``dest`` or a fresh shared folder) and return it read back.

    The schema is passed on, as a partitioned table without rows has no file to read it from.
    """
    path = dest or output_path(spark, name)
    write_table(df, path, partition_by, few=few)
    return spark.read.schema(df.schema).parquet(path)
