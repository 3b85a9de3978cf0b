"""The trie against one built node by node in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tidemart.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, run int"


def plain_trie(conversations):
    """Rows of all nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    return [(c, i, role, text, None, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("run_rows", [4096, 16, 3, 2])
def test_equals_plain_trie(spark, run_rows):
    # Made-up turns, few enough to recur.
    rng = random.Random(run_rows)
    pool = [(r, t) for r in ("user", "assistant") for t in ("", "ja", "né", "long " * 9000)]
    conversations = {}
    for c in range(-20, 130):
        turns = [rng.choice(pool[:3]) for _ in range(rng.randrange(5))]
        conversations[c] = turns if c % 3 else [pool[1], pool[5]]
    conversations[500] = [rng.choice(pool) for _ in range(300)]
    conversations[501] = conversations[500][:299]
    rows = rows_of(conversations) + [(None, 1, "user", "x", None, None)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, run_rows=run_rows)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", None, None, None), (1, 0, None, "a", None, None), (2, 5, "user", "", None, None),
            (2, 7, "", "a", None, None), (2, 7, "", "a", None, None)]
    conversations = {1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a"), ("", "a")]}
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(conversations)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    alone = prefix_trie(empty, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == plain_trie({7: [], 9: []})
