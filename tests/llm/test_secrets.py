from __future__ import annotations

import re

import numpy as np

from rnacohort.llm import secrets

# All credentials below are made up for these tests.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "ABCDEFGH12345678"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_shapes_equal_plain_patterns():
    pieces = ["token=", "Api_Key: ", "secret", "=abc", ":", '"', "'", " ", "passWORD = ", "abcdef1", HEX, ACCESS, "AKIA", "Z9", "ſecret=abcdefg", "é", "\n", "toKen=abcdefg"]
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(pieces, rng.integers(0, 9)))
        assert secrets.known_secrets(text) == plain_spans(text)


def test_random_strings_are_told_from_identifiers(spark, documents):
    rng = np.random.default_rng(2)
    words = ["get_user_account_details", "internationalization", "someVeryLongMethodName", "path/to/another/module"]
    rows = [(i, f"{words[i % 4]} token = {''.join(rng.choice(list('0123456789abcdef'), 40))} {words[i % 3]}") for i in range(300)]
    made_up = "xoxq-9fK2mZ7vQ4tLw8RbY3nJ6hXc1"
    rows += [(900, f"key {made_up} end"), (901, "get_account_user_details and internationalization"), (902, None), (903, ""), (903, "")]
    out = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(spark, documents(rows, extra=["id", "secrets"])).collect()}
    assert [tuple(s) for s in out[900]] == [("random", 4, 4 + len(made_up))]
    assert out[901] == out[902] == out[903] == []
    assert all([s["kind"] for s in out[i]] == ["assign", "hex"] for i in range(300))
    assert secrets.find_secrets(spark, documents(rows).limit(0)).count() == 0


def test_words_that_secrets_cover_are_marked():
    text = " ".join([f"token=abcdefgh{'x' * 20}", "a" * 20, HEX, "b" * 20 + "=" + ACCESS, "c" * 20] * 3)
    known = secrets.known_secrets(text)
    marked = [(w.span(), covered) for w, covered in secrets._words(text, known)]
    assert marked == [((a, b), any(s < b and a < e for s, _, e in known)) for (a, b), _ in marked] and len(marked) == 15


def test_very_long_text_is_read_whole():
    assert secrets.known_secrets("word " * 400_000 + HEX) == [(2_000_000, 2, 2_000_032)]
