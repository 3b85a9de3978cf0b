"""Manifest and proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemart.llm.manifest import verified_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf string, address int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(leaves, fan_out):
    """The root and, for each leaf, its steps (before, after) upwards."""
    nodes, steps, under = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, groups = [], []
        for at in range(0, len(nodes), fan_out):
            run = nodes[at:at + fan_out]
            for k in range(len(run)):
                for i in under[at + k]:
                    steps[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest("".join(run)))
            groups.append(sum(under[at:at + fan_out], []))
        nodes, under = above, groups
    return nodes[0], steps


def expected(rows, changed, fan_out):
    parts = {}
    for r in rows:
        parts.setdefault(r[2], []).append(r)
    langs = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees, leaves = {}, {}
    for lang in langs:
        own = sorted(((-1 if r[0] is None else r[0]), leaf_of(r, r[1]), leaf_of(r, changed(r))) for r in parts[lang])
        leaves[lang] = own
        trees[lang] = tree([x[1] for x in own], fan_out)
    root, above = tree([trees[x][0] for x in langs], fan_out)
    out = []
    for lang, upper in zip(langs, above, strict=True):
        for (doc_id, leaf, held), steps in zip(leaves[lang], trees[lang][1], strict=True):
            folded = held
            for before, after in steps + upper:
                folded = digest(before + folded + after)
            out.append((None if doc_id == -1 else doc_id, leaf, trees[lang][0], root,
                        digest("".join(a + b for a, b in steps + upper)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize(("sizes", "fan_out"), [
    ({"en": 75, "de": 9, "fr": 8, None: 1, "": 2, "zz": 65}, 8), ({"en": 10}, 3), ({"en": 1}, 8), ({None: 2}, 8)])
def test_proofs_equal_plain_trees(spark, sizes, fan_out):
    rows, at = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            at += 1
            text = [None, "", "Ärger Über ALLES", "plain", "A" * 70000][at % 5]
            rows.append((at, text, lang, None if at % 7 == 0 else "s.example", at % 11 or None, None, None))
    rows += rows[:1] * 2 + [(None, "No Id", "en", None, None, None, None)] * (len(rows) > 1)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def changed(row):
        return row[1] if row[1] is None or (row[0] or 1) % 2 else "".join(c.lower() if c.isascii() else c for c in row[1])

    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verified_rows(df, {"text": F.when(F.col("doc_id") % 2 == 0, lowered).otherwise(F.col("text"))}, fan_out=fan_out)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, changed, fan_out)


def test_empty_table(spark):
    assert verified_rows(spark.createDataFrame([], SCHEMA)).collect() == []
