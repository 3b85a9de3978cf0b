"""Benchmark overlap against a word-by-word search."""

from __future__ import annotations

import random
import re

from tidemart.llm.decontamination import contamination, drop_contaminated

DOCS = "doc_id long, text string, _gone_id string, n_words int"
ITEMS = "item_id long, text string"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for i in range(max(1, len(w) - 12) if w else 0):
            part = w[i:i + 13]
            for at in range(len(doc) - len(part) + 1):
                if doc[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names.add("" if name is None else str(name))
    return len(doc), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(doc)


def test_overlap_equals_brute_force(spark):
    rnd = random.Random(2)
    vocabulary = ["the", "of", "Élan", "x1"] + [f"v{i}" for i in range(60)]
    items = [(i, ", ".join(rnd.choices(vocabulary, k=rnd.choice([3, 13, 14, 40])))) for i in range(12)]
    items += [(12, items[3][1]), (None, "alone"), (13, None), (14, "!!"), (2, "the of the"), (100, "ÉLAN")]
    docs = []
    for i in range(60):
        text = rnd.choices(vocabulary, k=rnd.choice([0, 5, 80, 600]))
        if i % 3 == 0:
            part = words(rnd.choice(items)[1])
            text[i % 7:i % 7] = part[rnd.randrange(3):]
        docs.append((i, " ".join(text).upper() if i % 2 else "  ".join(text), None, None))
    docs += [(100, None, None, None), (101, "", None, None), (None, items[0][1], None, None),
             (102, "alone " * 3000, None, None), docs[0], docs[0]]
    df, held = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    expected = sorted(((i, *brute(t, items)) for i, t, *_ in docs), key=str)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated)
                  for r in contamination(df, held).collect()), key=str)
    assert got == expected
    kept = drop_contaminated(df, held)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((e[0] for e in expected if not e[4]), key=str)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b", None, None)], DOCS)
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert [r.n_hit for r in contamination(df, items.limit(0)).collect()] == [0]
    assert contamination(df.limit(0), items).count() == 0
