"""Incremental jobs over count deliveries as they arrive.

Both jobs read the count deliveries with Structured Streaming and write through
``foreachBatch`` to an upserted table:

* each micro-batch's changed rows are written to ``<dest>/updates/batch_id=N``
  with overwrite, so replaying a batch after a failure rewrites the same folder
  instead of appending twice (exactly-once together with the checkpoint);
* readers resolve the table by taking, per key, the row of the greatest
  ``batch_id`` (``current_table``).

Late data is never dropped, because a delivery may arrive months after its run.
The totals keep sums and flags of features per delivery instead of its rows;
the daily counts keep one counter per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rnacohort.operators import counts as cn
from rnacohort.session import shared_dir
from rnacohort.sources.tables import TABLE_SCHEMAS, table_path

COUNT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in TABLE_SCHEMAS["gene_counts"].items()])

# What is kept of a delivery: a row for each 64 features, with one bit for each that it has had.
SEEN_KEY = ("run_id", "specimen_id", "delivered_at", "bucket")
SEEN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("specimen_id", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()), T.StructField("bucket", T.LongType()),
    T.StructField("bits", T.LongType()), T.StructField("library_size", T.LongType()),
    T.StructField("n_features", T.LongType())])


def _source_glob(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream source path: a folder as is; a single file as a glob below its folder."""
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(source)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(path) and fs.getFileStatus(path).isFile()
    except Exception:  # no JVM gateway (remote session): treat the source as a folder
        is_file = False
    if is_file:
        parent = source.rstrip("/").rsplit("/", 1)[0]
        name = source.rstrip("/").rsplit("/", 1)[1]
        return f"{parent}/{name[:-1]}[{name[-1]}]", parent
    return source, None


def count_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count deliveries as a stream from Parquet files at ``source`` (a folder or one file)."""
    reader = spark.readStream.schema(COUNT_SCHEMA)
    source, base = _source_glob(spark, source)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def utc_day(c: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int"))


def _upsert_sink(dest: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dest}/updates/batch_id={batch_id}")
    return write


def current_table(spark: SparkSession, dest: str, key: list[str], schema: T.StructType, where: Column | None = None) -> DataFrame:
    """The upserted table: per key, the row written by the latest micro-batch among the updates ``where`` holds."""
    try:
        updates = spark.read.schema(T.StructType(schema.fields + [
            T.StructField("batch_id", T.LongType())])).parquet(f"{dest}/updates")
    except AnalysisException:  # nothing committed yet
        return spark.createDataFrame([], schema)
    if where is not None:
        updates = updates.where(where)
    rest = [f.name for f in schema.fields if f.name not in key]
    best = updates.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    return best.select(*key, *[F.col("_row")[c].alias(c) for c in rest])


def _numbered_features(spark: SparkSession, batch: DataFrame, dest: str, batch_id: int) -> DataFrame:
    """``(feature, number)`` of all features seen so far; new ones follow the numbers given out before."""
    path, schema = f"{dest}/features", "feature string, number long, batch_id long"
    try:
        known = spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # the first batch
        known = spark.createDataFrame([], schema)
    new = batch.select("feature").distinct().join(known, "feature", "left_anti")
    listed = new.agg(F.array_sort(F.collect_list("feature")).alias("all")).select(F.posexplode("all").alias("at", "feature"))
    listed.select("feature", (F.col("at") + known.count()).alias("number")).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") <= batch_id).select("feature", "number")


def _totals_sink(dest: str):
    """Add each micro-batch's new rows to the totals of their deliveries.

    Every delivery keeps one bit for each feature it has had, so a repeated row
    is known without its first copy being stored or read. Sums and bits are plain
    numbers, which Spark adds up by hashing, without sorting the batch.
    """
    key = [*SEEN_KEY]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbers = _numbered_features(spark, batch, dest, batch_id)
        before = current_table(spark, dest, key, SEEN_SCHEMA, F.col("batch_id") < batch_id)
        counted = F.when(F.col("feature").startswith("N_"), 0).otherwise(F.col("count"))
        rows = batch.join(F.broadcast(numbers), "feature").select(*SEEN_KEY[:3], "number", counted.alias("counted"))
        rows = rows.repartition(*cn.DELIVERY_KEY).groupBy(*SEEN_KEY[:3], "number").agg(F.max("counted").alias("counted")).withColumns(
            {"bucket": F.floor(F.col("number") / 64), "position": (F.col("number") % 64).cast("int")})
        if batch_id:
            seen = F.coalesce(F.getbit("bits", "position") == 1, F.lit(False))
            rows = rows.join(before.select(*key, "bits"), key, "left").where(~seen).drop("bits")
        added = rows.groupBy(*key).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position"))).alias("bits"),
            F.sum("counted").alias("library_size"), F.count("*").alias("n_features"))
        if batch_id:
            added = added.unionByName(before.join(added.select(*key), key, "left_semi")).groupBy(*key).agg(
                F.bit_or("bits").alias("bits"), F.sum("library_size").alias("library_size"), F.sum("n_features").alias("n_features"))
        added.write.mode("overwrite").parquet(f"{dest}/updates/batch_id={batch_id}")

    return write


def run_delivery_totals(spark: SparkSession, source: str, dest: str, checkpoint: str) -> DataFrame:
    """Process all deliveries available at ``source`` and return the totals of every pair's latest one.

    Calling it again with the same ``checkpoint`` and ``dest`` resumes where the
    previous run stopped: committed batches are neither lost nor doubled.
    """
    query = (count_stream(spark, source).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_totals_sink(dest))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    deliveries = current_table(spark, dest, [*SEEN_KEY], SEEN_SCHEMA).groupBy(*cn.DELIVERY_KEY, "delivered_at").agg(
        F.sum("library_size").alias("library_size"), F.sum("n_features").alias("n_features"))
    latest = deliveries.groupBy(*cn.DELIVERY_KEY).agg(
        F.max("delivered_at").alias("latest_delivered_at"), F.count("*").alias("deliveries"),
        F.max_by(F.struct("library_size", "n_features"), "delivered_at").alias("last"))
    return latest.select(*cn.DELIVERY_KEY, "latest_delivered_at", "deliveries", "last.*")


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("run_id", T.StringType()),
    T.StructField("specimen_id", T.StringType()), T.StructField("delivered_at", T.TimestampType()),
    T.StructField("rows", T.LongType())])


def run_daily_deliveries(spark: SparkSession, source: str, dest: str, checkpoint: str) -> DataFrame:
    """Process all deliveries at ``source``; return rows, deliveries and runs per UTC day.

    The stream keeps one counter per delivery (run, specimen, timestamp); the
    per-day roll-up reads the upserted delivery counters, which are thousands
    of times fewer than count rows.
    """
    stream = count_stream(spark, source)
    per_delivery = (stream.groupBy(utc_day("delivered_at").alias("day"), "run_id", "specimen_id", "delivered_at")
                    .agg(F.count("*").alias("rows")))
    query = (per_delivery.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert_sink(dest))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    deliveries = current_table(spark, dest, ["day", "run_id", "specimen_id", "delivered_at"], DAILY_SCHEMA)
    return deliveries.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("*").alias("deliveries"),
        F.count_distinct("run_id").alias("runs"))


def stream_delivery_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and specimen, totals of the latest delivery, maintained from a stream."""
    root = shared_dir(spark, "streams", "delivery_totals")
    return run_delivery_totals(spark, table_path(base_dir, "gene_counts"), f"{root}/table", f"{root}/checkpoint")


def stream_daily_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, deliveries and runs per UTC delivery day, maintained from a stream."""
    root = shared_dir(spark, "streams", "daily_deliveries")
    return run_daily_deliveries(spark, table_path(base_dir, "gene_counts"), f"{root}/table", f"{root}/checkpoint")
