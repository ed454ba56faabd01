"""Quality rules: plain counts of a text, and a classifier of its word and character runs.

Words, pairs of words and runs of four bytes are hashed into buckets. A logistic
regression on labelled documents weighs the buckets, a second one on held-back
labels turns its margins into probabilities. Both are then applied to whole texts
in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

#: A text needs so many words, and at most so many hundredths of them in repeated runs of three words.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Documents at least this likely to be junk are rejected.
REJECT_AT = 0.5
#: Labelled documents that the classifier is fitted on, at most; one in HOLD_BACK of them is kept for calibration.
MAX_LABELLED, HOLD_BACK = 10_000, 4
#: Steps of the optimiser; more no longer change the verdicts.
MAX_STEPS = 20
#: Buckets of each kind of run: words, pairs of words, four bytes.
BUCKETS = 1 << 15
KINDS = 3
_MIX = np.uint32(2654435761)
_SHIFT = np.uint32(32 - 15)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


@dataclass
class TextCounts:
    """What the plain rules look at; words are runs of characters other than ASCII white space."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0

    @classmethod
    def of(cls, text: bytes, words: list[bytes]) -> TextCounts:
        if not words:
            return cls()
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        characters = len(text) - counts[0x80:0xC0].sum() - counts[0x20] - counts[0x09:0x0E].sum()
        lines = [x for x in text.split(b"\n") if x.strip()]
        return cls(len(words), int(characters), int(counts[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words))

    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED * self.n_words


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words which the text holds more than once."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(words) < 4:
        return 0
    _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
    _, runs, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = np.concatenate(([False, False], times[runs] > 1, [False, False]))
    return int((again[:-2] | again[1:-1] | again[2:]).sum())


def buckets(text: bytes, words: list[bytes]) -> list[np.ndarray]:
    """The bucket of every word, pair of words and run of four bytes."""
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    run = np.ndarray((max(0, len(text) - 3),), "<u4", text, 0, (1,)) if len(text) > 3 else np.empty(0, np.uint32)
    return [((codes * _MIX) >> _SHIFT).astype(np.int64) + k * BUCKETS
            for k, codes in enumerate((word, word[:-1] * np.uint32(31) + word[1:], run))]


def gram_vectors(docs: DataFrame) -> DataFrame:
    """``(text, junk)`` rows as ``(features, junk)``: the share of each bucket among a text's runs of one kind."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found, shares, ends = [np.empty(0, np.int64)], [np.empty(0)], [0]
            for text in batch.column(0).to_pylist():
                kinds = [np.unique(b, return_counts=True) for b in buckets(text, text.split())]
                found += [b for b, _ in kinds]
                shares += [n / max(1, n.sum()) for _, n in kinds]
                ends.append(ends[-1] + sum(len(b) for b, _ in kinds))
            n, at = len(batch), pa.array(ends, pa.int32())
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, KINDS * BUCKETS, np.int32)),
                 pa.ListArray.from_arrays(at, pa.array(np.concatenate(found).astype(np.int32))),
                 pa.ListArray.from_arrays(at, pa.array(np.concatenate(shares)))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([vectors, batch.column(1)], ["features", "junk"])

    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("junk", T.DoubleType())])
    return docs.select(F.col("text").cast("binary"), F.col("junk").cast("double")).mapInArrow(batches, schema)


@dataclass
class GramModel:
    """``weights`` of all buckets; ``slope`` and ``shift`` turn a text's margin into log-odds of being junk."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: bytes, words: list[bytes]) -> float:
        return float(sum(self.weights[b].mean() for b in buckets(text, words) if len(b)))

    def junk_probability(self, text: bytes, words: list[bytes]) -> float:
        odds = self.slope * self.margin(text, words) + self.shift
        return 1 / (1 + math.exp(-min(500.0, max(-500.0, odds))))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``(id, text, junk)`` of ``max_labelled`` documents at most; ``docs`` has ``(id, text)``, ``labels`` ``(id, junk)``.

    The labels are drawn first, so no text is moved to choose among them.
    """
    drawn = labels.where("junk in (0, 1)").groupBy("id").agg(F.min("junk").alias("junk")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    return docs.where("text is not null").join(F.broadcast(drawn), "id")


def fit_model(spark: SparkSession, sample: DataFrame) -> GramModel | None:
    """The classifier of ``(id, text, junk)`` rows, which must be few; None without both kinds of labels."""
    back = (F.pmod(F.xxhash64("id", "text"), F.lit(HOLD_BACK)) == 0).alias("back")
    sample = materialize(spark, sample.where("text is not null and junk in (0, 1)").select("text", "junk", back), "labelled_texts")
    vectors = materialize(spark, gram_vectors(sample.where("not back")), "gram_vectors")
    if vectors.select("junk").distinct().count() < 2:
        return None
    fitted = LogisticRegression(featuresCol="features", labelCol="junk", regParam=1e-3, maxIter=MAX_STEPS).fit(vectors)
    model = GramModel(fitted.coefficients.toArray())

    def margins(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = [[model.margin(t, t.split())] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["margin", "junk"])

    back = materialize(spark, sample.where("back").select(F.col("text").cast("binary"), F.col("junk").cast("double")).mapInArrow(
        margins, "margin array<double>, junk double"), "margins")
    if back.select("junk").distinct().count() < 2:
        return GramModel(model.weights, shift=float(fitted.intercept))
    scale = LogisticRegression(featuresCol="margin", labelCol="junk").fit(back.select(array_to_vector("margin").alias("margin"), "junk"))
    return GramModel(model.weights, float(scale.coefficients[0]), float(scale.intercept))


def apply_rules(docs: DataFrame, model: GramModel | None, reject_at: float = REJECT_AT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Counts and verdicts of every row: ``id_col``, the five counts, ``base_failed, kept, junk_probability``.

    Null and empty texts count nothing and fail. Texts that pass the plain rules
    are kept if they are less likely junk than ``reject_at``; without a model all
    of them are. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "junk_probability"]

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or b""
                words = text.split()
                counts = TextCounts.of(text, words)
                chance = shared.value.junk_probability(text, words) if shared.value else 0.0
                rows.append((*astuple(counts), counts.failed(), chance))
            if rows:
                kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        batches, f"id {id_type}, {', '.join(f'{n} long' for n in names[1:6])}, base_failed boolean, junk_probability double")
    kept = ~F.col("base_failed") & (F.col("junk_probability") < reject_at)
    return judged.select(F.col("id").alias(id_col), *names[1:7], kept.alias("kept"), "junk_probability")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document of a table folder."""
    docs, labels = (spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels"))
    sample = labelled_sample(docs.select(F.col("doc_id").alias("id"), "text"),
                             labels.select(F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("junk")))
    return apply_rules(docs, fit_model(spark, sample))
