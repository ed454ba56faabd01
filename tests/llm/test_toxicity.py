from __future__ import annotations

import random

from rnacohort.llm import toxicity

TERMS = ["scum$", "trash$", "idiot$", "worthless$", "disgusting$", "zorgl"]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_automaton_equals_edit_distance():
    lexicon, rng = toxicity.Lexicon(TERMS), random.Random(3)
    for _ in range(5000):
        word = list(rng.choice(TERMS).strip("$"))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "s", "t", "0", "i"])
        text = "".join(word)
        near = [distance(text, t[:-1]) for t in TERMS if t.endswith("$") and distance(text, t[:-1]) <= toxicity.allowed_edits(t)]
        assert lexicon.match(text) == min(near + [0] * text.startswith("zorgl"), default=-1)


def test_quotation_counts_less_than_abuse(spark, documents):
    texts = ["you are an idiot and you know it", 'she was called "an idiot" by the paper', "you worthles idi0t trassh", "id!ot,scum***",
             "a calm text about weather", None, "", "long calm text " * 50_000 + "idiot"]
    out = {r["doc_id"]: r for r in toxicity.score_toxicity(documents(enumerate(texts), extra=["score", "id"]), toxicity.Lexicon(TERMS)).collect()}
    assert out[0]["score"] >= 0.3 > out[1]["score"] and out[1]["quoted"] == 1
    assert out[2]["score"] >= 0.3 and out[2]["matches"] == 3 and out[3]["score"] >= 0.3
    assert all(out[i]["score"] < 0.05 for i in range(4, 8)) and out[7]["matches"] == 1


def test_white_space_around_a_text_does_not_matter(spark, documents):
    texts = ["you idiot", "\n you idiot", " you idiot \t", " \n "]
    scored = toxicity.score_toxicity(documents(enumerate(texts)), toxicity.Lexicon(TERMS))
    out = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert out[0] == out[1] == out[2] >= 0.3 > out[3]
    assert toxicity.score_toxicity(documents([]), toxicity.Lexicon(TERMS)).count() == 0


def test_lexicon_is_learned_from_labels_and_not_from_copies(spark):
    rng = random.Random(4)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]

    def text(*more):
        return " ".join(rng.sample(plain, 30) + list(more))
    rows = [(text(), 0) for _ in range(400)]
    rows += [(text("blarg", "zorg" + rng.choice(["la", "lu", "li", "lo"])), 1) for _ in range(60)]
    copied = text("blarg", "ordinary", "harmless")
    rows += [(copied, 1)] * 50
    lexicon = toxicity.learn_lexicon(spark, spark.createDataFrame(rows, "text string, toxic long"))
    assert sorted(lexicon.terms) == ["blarg$", "zorgl"]
    nothing = spark.createDataFrame(rows, "text string, toxic long").where("toxic = 0")
    assert toxicity.learn_lexicon(spark, nothing).terms == []


def test_held_out_documents_are_scored_well(spark, small_dir):
    base = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").collect()
    found = sum(r["predicted"] == r["toxic"] == 1 for r in rows)
    assert found >= 0.9 * sum(r["toxic"] for r in rows)
    assert found >= 0.9 * sum(r["predicted"] for r in rows)
