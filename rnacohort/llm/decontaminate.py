"""Documents that contain benchmark passages, also lightly edited ones.

Texts are compared as lower-case letters and digits only. By the q-gram lemma an
occurrence of a passage of ``m`` characters with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` q-grams with it, all on neighbouring diagonals
(position in the document minus position in the passage). Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound are
aligned, within the band, to find the true number of edits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.sources.tables import table_path

#: Edits allowed per passage character.
EDIT_RATE = 0.1
#: Passages with fewer letters and digits occur by chance and are not searched for.
MIN_CHARS = 24
#: Shared q-grams a band needs at least; short passages are allowed fewer edits to keep to it.
MIN_SHARED = 4
#: Passage characters indexed at once; a larger benchmark is searched for in several passes.
#: The index takes about 31 bytes for each, in every worker process.
INDEX_CHARS = 4_000_000
#: Shared q-grams of one text that are counted at once.
_PART_ENTRIES = 1 << 20
Q = 8
_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_MIX, _BITS = np.uint64(0x9E3779B97F4A7C15), 22
_ALIGN_CELLS = 1 << 22


def squeezed(text: str | None) -> bytes:
    """Lower-case UTF-8 of a text without ASCII spaces and punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, _OTHER)


def _grams(text: bytes) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, 0, (1,)) if len(text) >= Q else np.empty(0, np.uint64)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


@dataclass
class PassageIndex:
    """Positions of all q-grams of a set of passages."""

    passages: list[bytes]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    passage: np.ndarray
    position: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], edit_rate: float = EDIT_RATE) -> PassageIndex:
        passages = [squeezed(t) for t in texts]
        size = np.array([len(p) for p in passages], np.int64)
        edits = np.clip(np.minimum((size * edit_rate).astype(np.int64), (size - Q + 1 - MIN_SHARED) // Q), 0, None)
        parts = [_grams(p) if len(p) >= MIN_CHARS else _grams(b"") for p in passages]
        grams = np.concatenate([*parts, np.empty(0, np.uint64)])
        passage = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        position = np.concatenate([*(np.arange(len(x)) for x in parts), np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(grams, kind="stable")
        values, first = np.unique(grams[order], return_index=True)
        seen = np.zeros(1 << _BITS, bool)
        seen[_slot(values)] = True
        return cls(passages, edits, size - Q + 1 - Q * edits, values, np.append(first, len(grams)),
                   passage[order], position[order], seen)

    def _entries(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index entries of the q-grams ``row``, and for each the place in ``row`` it belongs to."""
        times = self.first[row + 1] - self.first[row]
        entry = np.repeat(self.first[row] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        return entry, np.repeat(np.arange(len(row)), times)

    def shared(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passage and diagonal of the q-grams that ``text`` has in common with a passage, in parts of bounded size.

        Only passages that share as many as one occurrence needs are listed. A long run
        of one character meets such a run in a passage as often as their lengths multiplied.
        """
        grams = _grams(text)
        at = np.flatnonzero(self.seen[_slot(grams)]) if len(self.grams) else np.empty(0, np.int64)
        row = np.searchsorted(self.grams, grams[at])
        row[row == len(self.grams)] = 0
        same = self.grams[row] == grams[at] if len(at) else np.zeros(0, bool)
        at, row = at[same], row[same]
        distinct, times = np.unique(row, return_counts=True)
        entry, of = self._entries(distinct)
        enough = np.bincount(self.passage[entry], times[of], len(self.passages)) >= self.needed
        so_far = np.cumsum(self.first[row + 1] - self.first[row])
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(so_far // _PART_ENTRIES)) + 1):
            entry, of = self._entries(row[part])
            keep = enough[self.passage[entry]]
            yield self.passage[entry[keep]], at[part][of[keep]] - self.position[entry[keep]]

    def regions(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Passage and lowest diagonal of each band with enough shared q-grams.

        A band is twice as wide as the edits can reach and starts every half
        width, so each occurrence lies wholly within one.
        """
        low = -max(map(len, self.passages), default=0) - 1
        span = len(text) - low + 1
        keys, counts = [], []
        for passage, diagonal in self.shared(text):
            half = np.floor_divide(diagonal, self.edits[passage] + 1)
            key, count = np.unique(np.concatenate((passage * span + half - low, passage * span + half - 1 - low)), return_counts=True)
            keys.append(key)
            counts.append(count)
        key, part_of = np.unique(np.concatenate(keys), return_inverse=True)
        key = key[np.bincount(part_of, np.concatenate(counts), len(key)) >= self.needed[key // span]]
        return key // span, (key % span + low) * (self.edits[key // span] + 1)


def align(passages: list[bytes], windows: list[bytes], bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each passage and a part of its window, and where that part ends.

    Position ``i`` of the passage meets positions ``i`` to ``i + band`` of the
    window only. All pairs advance together, one passage character at a time.
    """
    n, longest, width = len(passages), max(map(len, passages)), int(bands.max()) + 1
    size = np.array([len(p) for p in passages])
    pattern = np.frombuffer(b"".join(p.ljust(longest, b"\0") for p in passages), np.uint8).reshape(n, longest)
    text = np.frombuffer(b"".join(w[: longest + width].ljust(longest + width, b"\1") for w in windows), np.uint8).reshape(n, -1)
    step = np.arange(width, dtype=np.int32)
    outside = np.where(step[None, :] > bands[:, None], 1 << 20, 0).astype(np.int32)
    cost, edits, end = outside.copy(), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(longest):
        new = cost + (pattern[:, i, None] != text[:, i: i + width])
        np.minimum(new[:, :-1], cost[:, 1:] + 1, out=new[:, :-1])
        cost = np.minimum.accumulate(new - step, axis=1) + step
        np.maximum(cost, outside, out=cost)
        done = np.flatnonzero(size == i + 1)
        if len(done):
            best = cost[done].argmin(axis=1)
            edits[done], end[done] = cost[done, best], best + i + 1
    return edits, end


def _occurrences(index: PassageIndex, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
    """``(text, passage, start, end, edits)`` of all occurrences, by squeezed byte positions."""
    found = [(t, int(p), int(d)) for t, text in enumerate(texts) for p, d in zip(*index.regions(text), strict=True)]
    found.sort(key=lambda x: len(index.passages[x[1]]))
    out: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    at = 0
    while at < len(found):
        cells = len(index.passages[found[min(at + 4095, len(found) - 1)][1]])
        part = found[at: at + max(1, min(4096, _ALIGN_CELLS // cells))]
        at += len(part)
        passages = [index.passages[p] for _, p, _ in part]
        bands = np.array([2 * (index.edits[p] + 1) for _, p, _ in part])
        before = np.array([max(0, -d) for _, _, d in part])
        windows = [b"\1" * int(b) + texts[t][max(0, d): d + len(m) + int(w) + 1]
                   for (t, _, d), m, b, w in zip(part, passages, before, bands, strict=True)]
        edits, end = align(passages, windows, bands)
        good = np.flatnonzero(edits <= index.edits[[p for _, p, _ in part]])
        if not len(good):
            continue
        back = [windows[k][: end[k]][::-1] for k in good]
        _, length = align([passages[k][::-1] for k in good], back, bands[good])
        for k, n in zip(good.tolist(), length.tolist(), strict=True):
            t, p, d = part[k]
            stop = d + int(end[k])
            out.setdefault((t, p), []).append((int(edits[k]), max(0, stop - n), min(stop, len(texts[t]))))
    rows = []
    for (t, p), spans in out.items():
        taken: list[tuple[int, int]] = []
        for edits, start, stop in sorted(spans):
            if all(stop <= a or start >= b for a, b in taken):
                taken.append((start, stop))
                rows.append((t, p, start, stop, edits))
    return sorted(rows)


def _positions(text: str, places: list[int]) -> list[int]:
    """Character positions in ``text`` of positions in its squeezed form."""
    lowered = text.lower()
    raw = np.frombuffer(lowered.encode("utf-8", "replace"), np.uint8)
    kept = np.flatnonzero(~np.isin(raw, np.frombuffer(_OTHER, np.uint8)))
    characters = np.cumsum((raw & 0xC0) != 0x80) - 1
    at = characters[kept[places]]
    if len(lowered) != len(text):
        at = np.repeat(np.arange(len(text)), [len(c.lower()) for c in text])[at]
    return at.tolist()


def passage_blocks(spark: SparkSession, passages: DataFrame, item_col: str = "item_id", text_col: str = "text",
                   edit_rate: float = EDIT_RATE) -> list[tuple[pa.Array, Broadcast]]:
    """Ids and broadcast index of every block of passages; a block holds about ``INDEX_CHARS`` characters."""
    items = passages.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("passage")).where(
        "passage is not null")
    blocks = math.ceil((items.agg(F.sum(F.length("passage"))).first()[0] or 0) / INDEX_CHARS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).collect()
        index = PassageIndex.of([r["passage"] for r in rows], edit_rate)
        found.append((pa.array([r["item"] for r in rows]), spark.sparkContext.broadcast(index)))
    return found


def find_passages(spark: SparkSession, docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(id_col, item_col, start, end, edits)`` of every passage found in a document.

    ``start`` and ``end`` are character positions in the text, ``edits`` counts
    changed bytes of letters and digits. Occurrences of one passage in a text do not
    overlap. Null and empty texts and passages match nothing. Passages are cut
    into blocks of bounded size, and each block is looked for in all documents.
    Repeated rows are searched each for themselves; empty tables give no rows.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), passages.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    schema = f"id {id_type}, item {item_type}, start long, end long, edits long"

    def search(names: pa.Array, index: Broadcast) -> DataFrame:
        def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in it:
                texts = batch.column(1).to_pylist()
                hits = _occurrences(index.value, [squeezed(t) for t in texts])
                if not hits:
                    continue
                places = [_positions(texts[t], [a, b - 1]) for t, _, a, b, _ in hits]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([h[0] for h in hits])), names.take(pa.array([h[1] for h in hits])),
                    pa.array([a for a, _ in places], pa.int64()), pa.array([b + 1 for _, b in places], pa.int64()),
                    pa.array([h[4] for h in hits], pa.int64())], ["id", "item", "start", "end", "edits"])

        return texts.mapInArrow(batches, schema)

    blocks = [search(*b) for b in passage_blocks(spark, passages, item_col, item_text_col, edit_rate)]
    found = reduce(DataFrame.unionByName, blocks or [spark.createDataFrame([], schema)])
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "end", "edits")


def _holds_passage(index: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf(T.BooleanType())
    def holds(texts: pd.Series) -> pd.Series:
        hit = {t for t, *_ in _occurrences(index.value, [squeezed(t) for t in texts])}
        return pd.Series([i in hit for i in range(len(texts))], dtype=bool)

    return holds


def drop_leaks(spark: SparkSession, docs: DataFrame, passages: DataFrame, text_col: str = "text",
               edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the rows whose text contains a passage; null and empty texts stay."""
    for _, index in passage_blocks(spark, passages, edit_rate=edit_rate):
        docs = docs.where(~_holds_passage(index)(text_col))
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage found in the documents of a table folder."""
    return find_passages(spark, spark.read.parquet(table_path(tables, "documents")),
                         spark.read.parquet(table_path(tables, "benchmark")))
