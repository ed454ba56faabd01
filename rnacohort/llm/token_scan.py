"""Token counts of the documents in flat token files without an index.

A flat file is a row of fixed-width token ids in which one id ends each document.
Files are read in blocks of bounded size; each block lists its separators, and a
running scan over the blocks of a file joins the document that a block boundary
cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize

BLOCK_TOKENS = 1 << 22
#: Tasks that blocks are dealt to, at most.
MAX_TASKS = 20_000


def read_block(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from byte ``start``, less at its end."""
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with system.open_input_file(name) as file:
        file.seek(start)
        return file.read(size)


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, start, tokens, is_complete)`` for every document of the files in ``folder``.

    ``document`` numbers a file's documents from 0, ``start`` is the position of
    the first token, and ``tokens`` leaves the separator out. Tokens after the
    last separator form a document that is not complete. Two separators in a row
    hold an empty document; an empty file holds none.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).cast("long").alias("size"))
    files = files.where("size > 0")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("first"))
    tasks = min(MAX_TASKS, max(1, blocks.count()))

    def scan(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.frombuffer(read_block(path, first * width, block_tokens * width), dtype)
                ends = np.flatnonzero(tokens == separator) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))], ["path", "first", "ends"])

    found = materialize(spark, blocks.repartition(tasks, "path", "first").mapInArrow(
        scan, "path string, first long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    counts = found.select("path", "first", F.size("ends").cast("long").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    before = counts.select("path", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                           (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open_from"))
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda e: e + 1))
    whole = found.join(before, ["path", "first"]).select(
        "path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end")))).select(
        "path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
        (F.col("col.end") - F.col("col.start")).alias("tokens"), F.lit(True).alias("is_complete"))
    rest = files.join(counts.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start")), "path")
    cut = rest.where("start < size").select("path", "document", "start", (F.col("size") - F.col("start")).alias("tokens"),
                                            F.lit(False).alias("is_complete"))
    return whole.unionByName(cut).withColumn("path", F.element_at(F.split("path", "/"), -1)).withColumnRenamed("path", "file")
