"""Formatted conversations lead back to the exact turns. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from tidemart.llm.chat_format import conversation_digests, escape, formatted_turns, unescape

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, ids string"


def test_escaping_is_reversible():
    for text in ["", "\\", "\\\\<turn>", "a</turn>\\", "<text><turn", "\\<", "<<turn>>\\\\"]:
        assert unescape(escape(text)) == text


def test_round_trip(spark):
    rows = [(1, 1, "assistant", " b\n<turn>\\</turn> é😀 <|endoftext|>", "x"), (1, 0, "user", "\\<text> hi", "x"),
            (1, 2, "user", None, None), (2, 0, None, "no role", None), (3, 0, "assistant", "", None),
            (3, 1, "assistant", "long </turn> " * 20000, None), (4, 0, "user", "same", None),
            (4, 0, "user", "same", None), (None, None, "assistant", "no id", None)]
    rows += [(5, t, ("user", "assistant")[t % 2], f"turn {t}", None) for t in range(300)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: r for r in conversation_digests(formatted_turns(turns, VOCABULARY), VOCABULARY).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    assert set(got) == set(expected)
    for conv, said in expected.items():
        loss = "".join(t for r, t in said if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in said)
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(said), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert row.formatted_chars == sum(19 + len(escape(r)) + len(escape(t)) for r, t in said)


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_digests(formatted_turns(turns, VOCABULARY), VOCABULARY).count() == 0
