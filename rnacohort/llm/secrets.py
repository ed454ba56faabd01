"""Credentials in texts: known shapes, and strings that look random.

Three patterns find assignments, access keys and hexadecimal keys. They also
label samples for two character Markov models: what they matched is random, all
other long words are ordinary identifiers. A string of no known shape is reported
when the random model explains it better than the ordinary one by more than the
odds against a word being a secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.sources.tables import table_path

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_MIN_VALUE = 6
#: Shortest word that the models learn from and judge.
MIN_WORD = 16
_WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % MIN_WORD)
#: Odds against a long word being a secret, before its characters are seen.
ODDS_AGAINST = 1e6
_CHARS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(_CHARS)
_CODE = np.zeros(128, np.int64)
_CODE[np.frombuffer(_CHARS, np.uint8)] = np.arange(_N)
#: Part of random strings, and of ordinary words, in which any character may follow any other.
_FREE_RANDOM, _FREE_ORDINARY = 0.5, 0.1
#: Pairs of belief that an ordinary word goes on as words do in general; few odd strings cannot outweigh them.
_PRIOR_PAIRS = 1000.0


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the three patterns, by start; ``kind`` is a position in ``KINDS``."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_VALUE]
    return sorted(found)


def _words(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[re.Match, bool]]:
    """Long words, and whether a known secret covers part of them; ``known`` is sorted by start."""
    at, reach = 0, 0  # known secrets before the word's end, and where the last of them ends
    for word in _WORD.finditer(text):
        while at < len(known) and known[at][0] < word.end():
            reach = max(reach, known[at][2])
            at += 1
        yield word, word.start() < reach


def _pairs(word: str) -> np.ndarray:
    """Successive characters of a word, as pair numbers; words in capitals count as lower case."""
    word = word.lower() if word.isupper() else word
    codes = _CODE[np.frombuffer(word.encode("ascii"), np.uint8)]
    return codes[:-1] * _N + codes[1:]


def pair_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character pairs in ordinary (row 0) and random (row 1) long words of all texts."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _N * _N), np.int64)
        for batch in it:
            words: tuple[list[np.ndarray], ...] = ([], [])
            for text in batch.column(0).to_pylist():
                for word, covered in _words(text or "", known_secrets(text or "")):
                    words[covered].append(_pairs(word[0]))
            for kind in (0, 1):
                if words[kind]:
                    counts[kind] += np.bincount(np.concatenate(words[kind]), minlength=_N * _N)
        kind, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(counts[kind, pair])], ["kind", "pair", "n"])

    counts = np.zeros((2, _N * _N))
    for row in docs.select(text_col).mapInArrow(batches, "kind long, pair long, n long").groupBy("kind", "pair").agg(
            F.sum("n").alias("n")).collect():
        counts[row["kind"], row["pair"]] = row["n"]
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """For each pair of characters, how much likelier the second follows the first in random words (log)."""
    ordinary, random = (row.reshape(_N, _N) for row in counts)
    overall = (ordinary.sum(axis=0) + 1) / (ordinary.sum() + _N)
    ordinary = (ordinary + _PRIOR_PAIRS * overall) / (ordinary.sum(axis=1, keepdims=True) + _PRIOR_PAIRS)
    random = (random + 1) / (random.sum(axis=1, keepdims=True) + _N)
    return (np.log(_FREE_RANDOM / _N + (1 - _FREE_RANDOM) * random) - np.log(_FREE_ORDINARY / _N + (1 - _FREE_ORDINARY) * ordinary)).ravel()


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, secrets)`` for every row; ``secrets`` lists ``(kind, start, end)`` by start, then kind.

    Positions count characters, ``end`` is exclusive. Null and empty texts have
    none. The models are fitted on all texts given.
    """
    ratios = log_ratios(pair_counts(docs, text_col))
    limit = math.log(ODDS_AGAINST)
    id_type = docs.schema[id_col].dataType.simpleString()
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def secrets(text: str | None) -> list[dict]:
        if not text:
            return []
        known = known_secrets(text)
        more = [(w.start(), 3, w.end()) for w, covered in _words(text, known)
                if not covered and ratios[_pairs(w[0])].sum() > limit]
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(known + more)]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = pa.array([secrets(t) for t in batch.column(1).to_pylist()], listed)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "secrets"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        batches, f"id {id_type}, secrets array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, positions and a checksum of the secrets in every document of a table folder."""
    found = find_secrets(spark, spark.read.parquet(table_path(tables, "documents")))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listing(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(listing(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listing(F.col("secrets")).alias("spans"), count("random"))
