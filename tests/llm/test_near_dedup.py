"""Near-duplicate classes against all pairs compared by brute force."""

from __future__ import annotations

import random

import numpy as np

from tidemart.llm import near_dedup
from tidemart.llm.near_dedup import dart_signatures, drop_near_duplicates, near_duplicate_classes

SCHEMA = "doc_id long, text string, copy string, bands int"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = sets[a] & sets[b]
            if a < b and both and len(both) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 2**63, 300).astype(np.uint64)
    left, right = rng.uniform(0, 3, 300), rng.uniform(0, 3, 300)
    signature = dart_signatures(np.tile(keys, 2), np.concatenate([left, right]), np.array([0, 300, 600]), 4000)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.04


def test_classes_equal_brute_force(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([4, 30, 200, 900]))
        for copy in range(rnd.choice([1, 2, 9, 25])):
            words = base[:]
            for _ in range(copy % 4 * len(base) // 100):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            rows.append((len(rows) + 100 * group, " ".join(words), "x", None))
    rows += [(5000, None, None, 1), (5001, None, None, 1), (5002, "", None, 1), (5003, "", None, 1), (5004, "word", None, 1)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    expected = brute_classes(rows) | {5003: 5002}
    assert got == expected
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_pairs_within_a_family_on_one_template(spark):
    template = " ".join(f"t{i}" for i in range(350))
    rows = []
    for pair in range(40):  # similar to other pairs by 0.78, to each other by 0.81
        shared = " ".join(f"p{pair}x{i}" for i in range(8))
        rows += [(2 * pair + k, f"{template} {shared} " + " ".join(f"o{pair}x{k}x{i}" for i in range(41)), "x", None)
                 for k in (0, 1)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_classes(rows) == {i: i - i % 2 for i in range(80)}


def family(size, rnd):
    """Documents on one template of 200 words, each with 5 words of its own; every tenth is followed by a near copy."""
    words = [f"t{i}" for i in range(200)]
    rows = []
    for i in range(size):
        if i % 10 != 1:
            own = words[:]
            for at in rnd.sample(range(200), 5):
                own[at] = f"o{i}x{at}"
        else:
            own = own[:-1] + [f"last{i}"]
        rows.append((i, " ".join(own), "x", None))
    return rows


def test_comparisons_grow_with_a_family_and_not_with_its_square(spark, monkeypatch):
    compared = []
    similar = near_dedup.similar_pairs

    def counted(sets, pairs, least):
        compared.append(pairs.count())
        return similar(sets, pairs, least)

    monkeypatch.setattr(near_dedup, "similar_pairs", counted)
    counts = []
    for size in (400, 1600):
        compared.clear()
        rows = family(size, random.Random(3))
        got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == {i: i - (i % 10 == 1) for i in range(size)}
        counts.append(sum(compared))
    assert counts[1] < 5 * counts[0]


def test_shingles_are_counted_in_every_document(spark):
    rare, common = 1 << 50, 1 << 60
    sets = spark.range(12_000, numPartitions=20).selectExpr("id AS doc_id", "id = 7 AS first").rdd.map(
        lambda r: (r.doc_id, bytearray(np.array([rare, common] if r.first else [common], np.uint64).tobytes())))
    counts = near_dedup._shingle_counts(spark.createDataFrame(sets, "doc_id long, shingles binary"))
    shift = 64 - near_dedup.COUNTED_BITS
    assert (counts[rare >> shift], counts[common >> shift], counts.sum()) == (1, 12_000, 12_001)


def test_long_chains_need_few_rounds(spark, monkeypatch):
    labels = []
    monkeypatch.setattr(near_dedup, "stored", lambda df, label, keep=near_dedup.stored: labels.append(label) or keep(df, label))
    order = list(range(1000))
    for ids in (order, random.Random(2).sample(order, 1000)):
        labels.clear()
        links = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)), "a long, b long")
        assert {tuple(r) for r in near_dedup.components(links).collect()} == {(i, 0) for i in order}
        assert labels.count("heard") <= 14


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_duplicate_classes(df).collect()), key=str) == [(1, 1, 1), (1, 1, 1), (None, None, None)]
    assert drop_near_duplicates(df).count() == 3
    assert near_duplicate_classes(df.limit(0)).count() == 0
