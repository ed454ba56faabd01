from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rnacohort.llm import packing
from rnacohort.llm.token_ids import WordIds, default_tokenizer

ODD = [None, "", " \n", "It's a<|endoftext|>b x\x1cy", "Straße ÉTÉ Ωσς İstanbul ﬁ", "a b　c\u0085d", "日本語 テスト", "word " * 5000]


def whole_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_those_of_the_whole_text():
    encoder = WordIds(default_tokenizer())
    batch = list(encoder.encode_all(pa.array(ODD)))
    for text, raw in zip(ODD, batch, strict=True):
        assert encoder.encode(text) == raw
        assert memoryview(raw).cast("I").tolist() == whole_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_is_encoded_as_a_whole(text):
    if not hasattr(test_any_text_is_encoded_as_a_whole, "encoder"):
        test_any_text_is_encoded_as_a_whole.encoder = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = test_any_text_is_encoded_as_a_whole.encoder
    assert memoryview(encoder.encode(text)).cast("I").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=40))
def test_patterns_hold_every_length_once(histogram):
    packs = packing.pack_lengths(histogram, 64)
    held = Counter()
    for count, lengths in packs:
        assert sum(lengths) <= 64
        for length in lengths:
            held[length] += count
    assert held == Counter(histogram)
    needed = sum(k * v for k, v in histogram.items()) / 64
    assert sum(count for count, _ in packs) <= 2 * needed + 1


def test_packed_pieces_restore_every_text(spark, documents):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, ODD[3]), (50, "a b c")]
    out = packing.pack_documents(spark, documents(rows, extra=["ids", "start"]), max_tokens=64).collect()
    by_doc: dict[int, list] = {}
    for r in out:
        assert len(r["ids"]) == 4 * r["length"] <= 256
        by_doc.setdefault(r["doc_id"], []).append(r)
    for doc, text in dict(rows).items():
        copies = sum(d == doc for d, _ in rows)
        pieces = sorted(by_doc[doc], key=lambda r: r["start"])[::copies]
        ids = memoryview(b"".join(bytes(r["ids"]) for r in pieces)).cast("I").tolist()
        assert ids == [*whole_ids(text), packing.END_ID] and pieces[0]["doc_tokens"] == len(ids)
    sequences: dict[int, list] = {}
    for r in out:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(spark, documents(rows).limit(0)).count() == 0
