"""Packed pieces hold every id of every document, without gaps, in few sequences."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tidemart.llm.packing import pack_documents, packing_plan

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string, task int"


def sequences(counts):
    """Contents of the planned sequences, by their number."""
    found, plan = {}, packing_plan(counts)
    for at, (length, rank, sequence, each, offset) in enumerate(plan):
        more = at + 1 < len(plan) and plan[at + 1][0] == length
        for r in range(rank, plan[at + 1][1] if more else counts[length]):
            place = offset + length * ((r - rank) % each)
            found.setdefault(int(sequence + (r - rank) // each), []).append((int(place), int(length)))
    return found


def test_plan_is_gapless_and_tight():
    rng = np.random.default_rng(0)
    for capacity, n in ((64, 5000), (64, 40), (1000, 3000)):
        lengths = np.clip(rng.lognormal(np.log(capacity / 6), 1, n).astype(int), 1, capacity)
        counts = np.bincount(lengths, minlength=capacity + 1)
        packed = sequences(counts)
        for parts in packed.values():
            end = 0
            for place, length in sorted(parts):
                assert place == end
                end += length
            assert end <= capacity
        assert np.array_equal(np.bincount([x for p in packed.values() for _, x in p], minlength=capacity + 1), counts)
        assert len(packed) <= np.ceil(lengths.sum() / capacity * 1.01) + 1


def test_ids_of_whole_documents(spark):
    texts = ["Hello world, it's FINE.", None, "", "a\n\n b\t c\x1c!!\x1c? \xa0 é é", "don't <|endoftext|> stop",
             "word " * 3000 + "ünïcode " * 700, "x" * 500, "same", "same"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (7, "same", "x", 1)]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY, capacity=512).collect()
    ids, places = {}, {}
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, len(r.ids)) == (512 * r.piece, 4 * r.length)
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[i] == expected * (2 if i == 7 else 1)
    assert len(ids[None]) == 3
    for parts in places.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
