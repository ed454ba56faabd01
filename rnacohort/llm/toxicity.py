"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Words and word beginnings that set labelled toxic documents apart form a trie.
Levenshtein automata of all its terms run through it at once, so a word is
matched against the whole lexicon letter by letter and dropped as soon as no
term is near. The words around a match tell abuse from quotation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnacohort.sources.outputs import materialize
from rnacohort.sources.tables import table_path

#: Labelled documents the lexicon is learned from, at most.
MAX_LABELLED = 20_000
#: Share of toxic documents, at equal class sizes, that a sure term needs, and a doubtful one.
SURE, DOUBTFUL = 0.95, 0.85
STEM_CHARS = range(4, 9)
#: Toxic documents that a term occurs in at least.
MIN_DOCUMENTS = 3
TOXIC_AT = 0.3
#: Chance of toxicity that one unquoted match gives: of a sure term, and of a doubtful or misspelled one.
MATCH_WEIGHTS = (0.9, 0.25)
#: Factors on that chance for a quoted match and for one that a speech word introduces.
QUOTED, REPORTED = 0.15, 0.5
WINDOW_WORDS = 6
#: In texts above so many words each match counts for less, as abuse recurs and chance finds do not.
DENSITY_WORDS = 400
_BASE_SCORE = 0.01
_OPENING, _CLOSING = "\"'“„«‘‚»", "\"'”“»’‘«"
_SPEECH = frozenset("word term said says say called call wrote quote quoted quotes quoting slur insult insults phrase".split())
_END = "$"
_MAX_KEPT = 500_000


def allowed_edits(term: str) -> int:
    """Misspellings are looked for in whole words only, and more of them in longer ones."""
    return 0 if not term.endswith(_END) or len(term) < 6 else 1 if len(term) < 10 else 2


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    edits: int = -1  # allowed for the term that ends here
    most: int = 0  # allowed for any term below
    stem: int = -1  # what a word beginning that ends here counts as


class Lexicon:
    """Terms as a trie; a term ending in ``$`` is a whole word, any other one a word beginning.

    ``match`` gives the edits between a word and its nearest term, or -1; a
    ``doubtful`` word beginning counts as one edit. States of the automaton are
    made when first reached and kept.
    """

    def __init__(self, terms: list[str], doubtful: frozenset[str] = frozenset(), spared: frozenset[str] = frozenset()):
        self.terms, self.doubtful, self.spared = terms, doubtful, spared
        self._build()

    def __reduce__(self):
        return Lexicon, (self.terms, self.doubtful, self.spared)

    def _build(self) -> None:
        root = _Node()
        for term in self.terms:
            node, edits = root, allowed_edits(term)
            for letter in term.removesuffix(_END):
                node.most = max(node.most, edits)
                node = node.children.setdefault(letter, _Node())
            node.edits, node.most = max(node.edits, edits), max(node.most, edits)
            if not term.endswith(_END):
                node.stem = int(term in self.doubtful)
        self.letters = {x for term in self.terms for x in term}
        self.states: list[dict[int, tuple[_Node, int]]] = []
        self.numbers: dict[frozenset, int] = {}
        self.next: list[dict[str, int]] = []
        self.stem: list[int] = []
        self.kept: dict[str, int] = {}
        self._state({})
        self.start = self._state({id(root): (root, 0)})

    def _state(self, nodes: dict[int, tuple[_Node, int]]) -> int:
        """Number of a set of trie nodes with the edits spent; letters a word may lack are skipped here."""
        open_nodes = list(nodes.values())
        while open_nodes:
            node, spent = open_nodes.pop()
            for child in node.children.values():
                if spent < child.most and nodes.get(id(child), (child, 99))[1] > spent + 1:
                    nodes[id(child)] = (child, spent + 1)
                    open_nodes.append((child, spent + 1))
        key = frozenset((i, spent) for i, (_, spent) in nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.next.append({})
            self.stem.append(max((n.stem for n, spent in nodes.values() if spent == 0), default=-1))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter: matched, replaced, or one too many."""
        after: dict[int, tuple[_Node, int]] = {}

        def reach(node: _Node, spent: int) -> None:
            if spent <= node.most and after.get(id(node), (node, 99))[1] > spent:
                after[id(node)] = (node, spent)

        for node, spent in self.states[state].values():
            reach(node, spent + 1)
            for x, child in node.children.items():
                reach(child, spent + (x != letter))
        self.next[state][letter] = number = self._state(after)
        return number

    def match(self, word: str) -> int:
        state = self.start
        for letter in word:
            if letter not in self.letters:
                letter = ""
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not state:
                return -1
            if self.stem[state] >= 0:
                return self.stem[state]
        spent = min((spent for node, spent in self.states[state].values() if spent <= node.edits), default=-1)
        return -1 if spent > 0 and word in self.spared else spent

    def best(self, token: str) -> int:
        """``match`` of a lower-case token: as it stands without outer marks, else of its parts."""
        known = self.kept.get(token)
        if known is None:
            word = token if token.isalpha() else _OUTER.sub("", token)
            known = self.match(word) if word else -1
            if not word.isalpha() and known:
                parts = [m for m in (self.match(x) for x in _INNER.split(word) if len(x) > 3) if m >= 0]
                known = min(parts + [known] * (known >= 0), default=-1)
            if len(self.kept) >= _MAX_KEPT:
                self.kept.clear()
            self.kept[token] = known
        return known


_OUTER = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[\W\d_]+")


def _context(words: list[str], at: int) -> float:
    """How much a match counts: little inside quotation marks, half when announced as a quoted term."""
    before, after = words[max(0, at - WINDOW_WORDS): at + 1], words[at: at + WINDOW_WORDS + 1]
    opened = next((i for i in range(len(before) - 1, -1, -1) if before[i].startswith(tuple(_OPENING))), None)
    closed_since = opened is not None and any(w.rstrip(".,;:!?")[-1:] in _CLOSING for w in before[opened:-1] if len(w) > 1)
    if opened is not None and not closed_since and any(w.rstrip(".,;:!?")[-1:] in _CLOSING for w in after if len(w) > 1):
        return QUOTED
    return REPORTED if any(w.strip(",:") in _SPEECH for w in before[-4:-1]) else 1.0


def score_words(words: list[str], edits: dict[int, int]) -> tuple[float, int, int]:
    """Score, matches and quoted matches of a text from the edits of its matching words by position."""
    clean, quoted, density = 1.0, 0, min(1.0, DENSITY_WORDS / len(words))
    for at, spent in edits.items():
        weight = _context(words, at)
        quoted += weight < 1
        clean *= 1 - MATCH_WEIGHTS[spent > 0] * weight * density
    return max(_BASE_SCORE, 1 - clean), len(edits), quoted


_LETTERS = re.compile(r"[^\W\d_]+")


def text_terms(text: str) -> tuple[int, list[str]]:
    """The terms of a text (words, marked by ``$``, and word beginnings), and a hash that near copies mostly share.

    The hash is the lowest of those of three successive words.
    """
    words = _LETTERS.findall(text.lower())
    lowest = min((xxhash.xxh3_64_intdigest(" ".join(x)) for x in zip(words, words[1:], words[2:], strict=False)), default=0)
    kept = {w for w in words if len(w) >= STEM_CHARS.start}
    return lowest >> 1, sorted({w + _END for w in kept} | {w[:n] for w in kept for n in STEM_CHARS if len(w) >= n})


def term_counts(judged: DataFrame) -> DataFrame:
    """``(term, toxic, clean)`` documents of ``(text, toxic)`` rows, with near copies counted once.

    A text that was copied often would otherwise make its ordinary words look toxic.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            lowest, terms = zip(*map(text_terms, batch.column(0).to_pylist()), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(lowest, pa.int64()), batch.column(1), pa.array(terms, pa.list_(pa.string()))],
                                             ["lowest", "toxic", "terms"])

    texts = judged.mapInArrow(batches, "lowest long, toxic long, terms array<string>").groupBy("lowest").agg(
        F.min(F.struct("toxic", "terms")).alias("row"))
    return texts.select("row.toxic", F.explode(F.concat(F.array(F.lit("")), "row.terms")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def _surprise(toxic: int, clean: int, rate: float) -> float:
    """Lower bound of -log chance that so many of a term's documents are toxic at the given overall rate."""
    n = toxic + clean
    part = toxic / n
    return n * (part * math.log(part / rate) + ((1 - part) * math.log((1 - part) / (1 - rate)) if clean else 0)) if part > rate else 0.0


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int, seen: int) -> tuple[list[str], frozenset[str]]:
    """Terms that mark toxic documents, and the doubtful ones, from ``(term, toxic documents, clean documents)``.

    A term's documents must be toxic more often than chance gives any of the ``seen`` terms.

    A longer term replaces its beginning where it covers nearly all the same
    documents; otherwise the beginning stands for all words that share it.
    """
    share = {t: n / toxic / (n / toxic + other / clean) for t, n, other in counts
             if _surprise(n, other, toxic / (toxic + clean)) > math.log(seen)}
    covers = {t: n for t, n, _ in counts if share.get(t, 0) >= (SURE if t.endswith(_END) else DOUBTFUL)}
    longer: dict[str, list[str]] = {}
    for term in covers:
        for n in range(STEM_CHARS.start, len(term)):
            if term[:n] in covers:
                longer.setdefault(term[:n], []).append(term)
    chosen, implied = [], set()
    for term in sorted(covers, key=lambda t: (len(t), t)):
        if term not in implied and not any(covers[x] >= 0.98 * covers[term] for x in longer.get(term, ())):
            chosen.append(term)
            implied.update(longer.get(term, ()))
    return chosen, frozenset(t for t in chosen if share[t] < SURE)


def learn_lexicon(spark: SparkSession, judged: DataFrame) -> Lexicon:
    """The lexicon of ``(text, toxic)`` rows. Near misses that clean documents use are spared."""
    counts = materialize(spark, term_counts(judged), "term_counts")
    total = counts.where(F.col("term") == "").first()
    if not total or not total["toxic"] or not total["clean"]:
        return Lexicon([])
    rows = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("clean") <= F.col("toxic")) & (F.col("term") != "")).collect()
    lexicon = Lexicon(*choose_terms([(r["term"], r["toxic"], r["clean"]) for r in rows], total["toxic"], total["clean"],
                                    counts.count()))
    used = counts.where((F.col("clean") > 0) & F.col("term").endswith(_END)).select(F.expr("left(term, length(term) - 1)").alias("word"))

    def near(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column(0).to_pylist() if lexicon.match(w) > 0], pa.string())],
                                             ["word"])

    return Lexicon(lexicon.terms, lexicon.doubtful, frozenset(r["word"] for r in used.mapInArrow(near, "word string").collect()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, matches, quoted)`` for every row; null and empty texts get the lowest score."""
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = shared.value.best
        for batch in it:
            split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(batch.column(1), "")))
            words = split.flatten().dictionary_encode()
            edits = np.array([best(w) for w in words.dictionary.to_pylist()] or [-1])[words.indices.to_numpy()]
            ends = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))
            hits = np.flatnonzero(edits >= 0)
            row = np.searchsorted(ends, hits, side="right") - 1
            result = [(_BASE_SCORE, 0, 0)] * len(batch)
            docs_hit, first = np.unique(row, return_index=True)
            for doc, at in zip(docs_hit.tolist(), np.split(hits, first[1:]), strict=True) if len(hits) else ():
                places = (at - ends[doc]).tolist()
                result[doc] = score_words(split[doc].as_py(), dict(zip(places, edits[at].tolist(), strict=True)))
            score, matches, quoted = zip(*result, strict=True) if result else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64()), pa.array(matches, pa.int64()),
                                              pa.array(quoted, pa.int64())], ["id", "score", "matches", "quoted"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        batches, f"id {id_type}, score double, matches long, quoted long").withColumnRenamed("id", id_col)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and verdict of every document of a table folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels")).where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    sample = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_LABELLED).select("doc_id", "toxic")
    judged = docs.join(F.broadcast(sample), "doc_id").where("text is not null").select("text", F.col("toxic").cast("long").alias("toxic"))
    scored = score_toxicity(docs, learn_lexicon(spark, judged))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "matches", "quoted")
