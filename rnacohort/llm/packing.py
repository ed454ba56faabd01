"""Packing of tokenised documents into training sequences of one length.

Only the histogram of piece lengths is planned on the driver; it has at most
``max_tokens`` entries however large the corpus is. Shortest-pack-first places
the lengths from the longest down, each into the emptiest sequence pattern that
still has room, and moves whole counts of equal patterns at once. Pieces then
find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rnacohort.llm.token_ids import default_tokenizer, word_ids
from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

MAX_TOKENS = 4096
END_ID = 2
#: Up to so many rank offsets (24 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_OFFSETS = 500_000
#: Token bytes that a task holds before it passes them on.
_OUT_BYTES = 1 << 22


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text and ``end_id``, cut every ``max_tokens`` ids.

    ``task`` and ``nth`` number the pieces of each length within the task that
    made them. They are only stable once the result is written.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "ids", "task", "nth"]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_ids(tokenizer_path), TaskContext.get().partitionId(), Counter()
        end, step = end_id.to_bytes(4, "little"), 4 * max_tokens
        for batch in it:
            rows, pieces, held = [], [], 0
            for row, raw in enumerate(encoder.encode_all(batch.column(1))):
                raw += end
                for at in range(0, len(raw), step):
                    piece = raw[at: at + step]
                    length = len(piece) // 4
                    rows.append((row, at // 4, length, len(raw) // 4, seen[length]))
                    pieces.append(piece)
                    seen[length] += 1
                held += len(raw)
                if held >= _OUT_BYTES or row == len(batch) - 1:
                    of, start, length, total, nth = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), start, length, total, pa.array(pieces, pa.binary()),
                         pa.array([task] * len(rows), pa.int32()), nth], names)
                    rows, pieces, held = [], [], 0

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        batches, f"id {id_type}, start long, length long, doc_tokens long, ids binary, task int, nth long")


def pack_lengths(histogram: Mapping[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """``(count, lengths)`` patterns that hold every length of ``histogram`` as often as it says.

    Lengths go longest first into the shortest open pattern with room for them.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []  # negated, so the emptiest pattern comes first

    def put(room: int, count: int, lengths: tuple[int, ...]) -> None:
        if not open_packs[room]:
            heapq.heappush(rooms, -room)
        open_packs[room].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left, filled = histogram[length], []
        while left:
            if not rooms or -rooms[0] < length:
                each = max_tokens // length
                for count, n in ((left // each, each), (1, left % each)):
                    if count and n:
                        filled.append((max_tokens - n * length, count, (length,) * n))
                break
            room = -rooms[0]
            count, lengths = open_packs[room].pop()
            if count > left:
                open_packs[room].append((count - left, lengths))
            if not open_packs[room]:
                heapq.heappop(rooms)
            taken = min(count, left)
            filled.append((room - length, taken, (*lengths, length)))
            left -= taken
            if room - length >= length:  # the same pattern may take another of this length
                put(*filled.pop())
        for pack in filled:
            put(*pack)
    return [pack for packs in open_packs.values() for pack in packs]


def placements(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``, sorted by length and rank.

    The pieces of one length with ranks from one row's first rank up to the next
    row's lie in consecutive sequences, at the same offset.
    """
    rows, ranks, sequence = [], Counter(), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens, packed: one row for each piece with its ``sequence_id`` and ``offset``.

    Columns: ``id_col, start, length, doc_tokens, ids`` (little-endian unsigned
    32-bit), ``sequence_id, offset``. Null and empty texts are the single id
    ``end_id``. Long texts are cut into full sequences and a rest. Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    made = materialize(spark, token_pieces(docs, tokenizer_path or default_tokenizer(), id_col, text_col, max_tokens, end_id),
                       "token_pieces")
    counts = materialize(spark, made.groupBy("length", "task").count(), "length_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    table = placements(pack_lengths(histogram, max_tokens))
    most = int(max([*histogram.values(), 1])) + 1
    starts = table[:, 0] * most + table[:, 1]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length, rank):
        import pandas as pd

        row = np.searchsorted(starts, length.to_numpy() * most + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table[row, 2] + rank.to_numpy() - table[row, 1], "offset": table[row, 3]})

    ranked = made.join(offsets, ["length", "task"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return ranked.select(F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids", "at.sequence_id", "at.offset")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Place, size and checksum of every packed piece of a table folder's documents."""
    return checksums(pack_documents(spark, spark.read.parquet(table_path(tables, "documents"))))


def checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32`` in place of the ids themselves."""
    first = [c for c in pieces.columns if c not in ("ids", "doc_tokens", "sequence_id", "offset")]
    return pieces.select(*first, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
