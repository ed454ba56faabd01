"""Spelling variants: words that one edit parts, grouped under their common form.

A word passes through the nodes of two tries, one of word beginnings and one of
word ends. Each node is numbered by a hash of its path, so all tasks agree on the
numbers without sharing a trie. Leaving out one letter gives a pair of a prefix
node and a suffix node. Words with the same pair differ in that letter alone, and
a word whose own halves are that pair lacks the letter. A pair gathers at most
one word for each letter of the alphabet, so no group grows with the corpus, and
each near word is met in exactly one group.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

MIN_CHARS = 7
MIN_OCCURRENCES = 2
#: A near word must be so many times as frequent to be a word's common form.
FORM_RATIO = 10
#: One in so many distinct words of a document loses a letter when misspellings are simulated.
MISSPELL_ONE_IN = 31
#: Distinct words that a task counts before it passes them on.
_HELD_WORDS = 200_000
_IS_LETTER = frozenset([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)])
#: Latin-1 bytes: capitals A to Z become small, all but letters become spaces.
_LETTERS = bytes((b + 32 if b < 0x5B else b) if b in _IS_LETTER else 0x20 for b in range(256))


def text_words(text: str | None) -> Counter[bytes]:
    """Runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) as Latin-1 bytes; only A to Z are lower-cased."""
    return Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split())


def misspelled(word: bytes, start: int, one_in: int) -> bytes:
    """``word``, or ``word`` without a letter where the checksum begun with ``start`` divides by ``one_in``."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    if check % one_in:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                min_occurrences: int = MIN_OCCURRENCES, misspell_one_in: int | None = None) -> DataFrame:
    """``(word, n)``: occurrences of every word of at least ``min_chars`` letters in all texts.

    ``misspell_one_in`` simulates misspellings: within a document, a word whose
    checksum with the document's id divides by that number loses one letter.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in held], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in it:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                start = zlib.crc32(f"{doc}:".encode())
                for word, n in text_words(text).items():
                    if len(word) < min_chars:
                        continue
                    if misspell_one_in:
                        word = misspelled(word, start, misspell_one_in)
                    if len(word) >= min_chars:
                        held[word] += n
                if len(held) >= _HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    return texts.mapInArrow(batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_occurrences)


def _node_pairs(word: Column) -> Column:
    """Every pair of trie nodes of a word: around each letter, and (``gap``) between letters.

    ``first`` marks the first of several equal letters. Leaving out any of them
    gives the same shorter word, so only that one meets shorter words.
    """
    def prefix(i: Column) -> Column:
        return F.xxhash64(F.substring(word, F.lit(1), i))

    def suffix(i: Column) -> Column:
        return F.xxhash64(F.substring(word, i + 1, F.length(word)), F.lit(1))

    def letter(i: Column) -> Column:
        return F.substring(word, i, F.lit(1))

    places = F.sequence(F.lit(0), F.length(word))
    around = F.transform(F.slice(places, 1, F.length(word)), lambda i: F.struct(
        prefix(i).alias("prefix"), suffix(i + 1).alias("suffix"), F.lit(False).alias("gap"),
        ((i == 0) | (letter(i) != letter(i + 1))).alias("first")))
    between = F.transform(places, lambda i: F.struct(
        prefix(i).alias("prefix"), suffix(i).alias("suffix"), F.lit(True).alias("gap"), F.lit(True).alias("first")))
    return F.concat(around, between)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for every word of ``(word, n)`` with a near word.

    ``best`` is ``(less, word)`` of the most frequent near word, ``less`` being
    its negated count; of equal counts the smaller word.
    """
    rows = words.select("word", (-F.col("n")).alias("less"), F.inline(_node_pairs(F.col("word"))))
    groups = rows.groupBy("prefix", "suffix").agg(F.array_sort(F.collect_list(
        F.struct("less", "word", "gap", "first"))).alias("all")).where(F.size("all") > 1)
    shorter = F.filter("all", lambda x: x["gap"])
    longer = F.filter("all", lambda x: ~x["gap"])
    groups = groups.select("all", shorter.alias("shorter"), longer.alias("same"), F.filter(longer, lambda x: x["first"]).alias("longer"))

    def others(member: Column) -> Column:
        """The near words of a member, most frequent first in each part."""
        none = F.slice("all", 1, 0)
        replaced = F.filter(F.slice("same", 1, 2), lambda x: x["word"] != member["word"])
        return F.when(member["gap"], F.slice("longer", 1, 1)).otherwise(
            F.concat(replaced, F.when(member["first"], F.col("shorter")).otherwise(none)))

    count = F.when(F.col("m.gap"), F.size("longer")).otherwise(
        F.size("same") - 1 + F.when(F.col("m.first"), F.size("shorter")).otherwise(0))
    best = F.array_min(F.transform(others(F.col("m")), lambda x: F.struct(x["less"].alias("less"), x["word"].alias("word"))))
    members = groups.select("*", F.explode("all").alias("m")).select(F.col("m.word").alias("word"), count.alias("near"), best.alias("best"))
    return members.where("near > 0").groupBy("word").agg(F.sum("near").cast("long").alias("n_near"), F.min("best").alias("best"))


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms of each word of ``(word, form)`` ends.

    Each round doubles the distance looked ahead. Forms are ever more frequent,
    so chains are short and have no cycles.
    """
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(spark, roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")


def spelling_variants(spark: SparkSession, words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``(word, n)``; words must be distinct.

    Near words differ by one inserted, deleted or replaced letter. ``form`` is
    the most frequent near word (ties: the smaller one) if it is at least
    ``form_ratio`` times as frequent, ``root`` the end of the chain of forms, or
    the word itself. An empty table gives no rows.
    """
    near = near_words(words)
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    found = materialize(spark, words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "near_words")
    roots = last_forms(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of a table folder's documents, simulated misspellings included.

    Null texts and documents without words add nothing; repeated rows count each time.
    """
    docs = spark.read.parquet(table_path(tables, "documents"))
    words = materialize(spark, word_counts(docs, misspell_one_in=MISSPELL_ONE_IN), "word_counts")
    return spelling_variants(spark, words)
