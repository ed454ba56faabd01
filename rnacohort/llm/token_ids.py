"""Token ids of whole texts, as raw little-endian bytes.

Words repeat, so a tokenizer need see each spelling only once: texts are cut at
white space, which no token crosses, and the ids of every piece are kept for the
next time. The result equals encoding the text in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Latin letters of one case mapping each, then plain punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: Separators to str.split that tokenizers take for ordinary characters.
_CONTROLS = re.compile("[\x1c-\x1f]")
MAX_KEPT = 250_000
#: Bytes of text whose words are looked up together.
_SLICE_BYTES = 1 << 23


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids by white-space-free piece of text, encoded when first asked for.

    At most ``MAX_KEPT`` new pieces and as many older ones are kept; pieces that are
    not asked for again leave first.
    """

    def __init__(self, tokenizer_path: str, typecode: str = "I"):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.typecode = Tokenizer.from_file(tokenizer_path), typecode
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.older: dict[str, bytes] = {}
        latin = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.spelled = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in latin})

    def _raw(self, ids: list[int]) -> bytes:
        return array(self.typecode, ids).tobytes()

    def _encoded(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and (plain[2] or not piece.islower()):
            return self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        if plain:
            return self._raw([t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.spelled))])
        return self._raw(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        raw = self.older.get(piece)
        if raw is None:
            raw = self._encoded(piece)
        if len(self) >= MAX_KEPT:
            self.older = dict(self)
            self.clear()
        self[piece] = raw
        return raw

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` without special tokens; null gives none."""
        if not text:
            return b""
        if _CONTROLS.search(text):
            return self._raw(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each text, with each distinct word of a slice looked up once."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _SLICE_BYTES)))
            yield from self._encode_slice(texts.slice(start, end - start))
            start = end

    def _encode_slice(self, texts: pa.Array) -> Iterator[bytes]:
        odd = pc.fill_null(pc.match_substring_regex(texts, "[\\x1c-\\x1f]"), False)
        split = pc.utf8_split_whitespace(pc.if_else(odd, "", pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        raw = pa.array([self[w] if w else b"" for w in words.dictionary.to_pylist()], pa.binary()).take(words.indices)
        ends = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))))
        at = np.frombuffer(raw.buffers()[1], np.int32, len(raw) + 1)[ends] if len(raw) else np.zeros(len(ends), np.int32)
        data = memoryview(raw.buffers()[2] or b"")
        for i, is_odd in enumerate(odd.to_pylist()):
            yield self.encode(texts[i].as_py()) if is_odd else bytes(data[at[i]: at[i + 1]])


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str, typecode: str = "I") -> WordIds:
    """One encoder for each worker process, so that later tasks find its words.

    ``typecode`` is that of Python's array module: I for four bytes an id, H for two.
    """
    return WordIds(tokenizer_path, typecode)
