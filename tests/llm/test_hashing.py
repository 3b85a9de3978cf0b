"""Word and shingle hashes against plain string handling."""

from __future__ import annotations

import re

import pyarrow as pa

from tidemart.llm import hashing


def test_words_follow_their_definition(monkeypatch):
    texts = ["Hello, hello WORLD-World été", None, "", "  ", "x" * 3000, "a b a b a b", "last", "été!", "9 a9 9a"]
    words = [re.findall(r"[0-9a-z\x80-￿]+", (t or "").lower()) for t in texts]
    for block in (1 << 18, 16):
        monkeypatch.setattr(hashing, "BLOCK", block)
        hashes, rows = hashing.word_hashes(*hashing.text_bytes(pa.array(texts)))
        assert list(rows[1:] - rows[:-1]) == [len(w) for w in words]
        names = {}
        for word, value in zip((w for ws in words for w in ws), hashes.tolist(), strict=True):
            assert names.setdefault(value, word) == word
        assert len(names) == len({w for ws in words for w in ws})


def test_shingles_stay_within_rows():
    hashes, rows = hashing.word_hashes(*hashing.text_bytes(pa.array(["a b c d", "", "b c", "a", "c b a b c"])))
    keys, ends = hashing.shingle_hashes(hashes, rows, 3)
    assert ends.tolist() == [0, 2, 2, 3, 4, 7]
    assert keys[6] == keys[0] and len(set(keys.tolist())) == 6
