"""Toxicity scores on held-out documents. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from tidemart.llm.hashing import text_bytes, word_hashes
from tidemart.llm.toxicity import drop_toxic, fit, held_out, label_model, with_toxicity

SCHEMA = "doc_id long, text string, score string, toxic int"
LABELS = "doc_id long, quality int, toxic int"


def test_label_model_weighs_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    right = np.array([0.9, 0.8, 0.75, 0.55])
    votes = np.where(rng.random((4000, 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    repeated = np.column_stack([votes, votes[:, 3], votes[:, 3], votes[:, 3]])
    belief = label_model(repeated, votes[:, 0] > 0)
    assert ((belief > 0.5) == truth).mean() > 0.9


def test_language_with_few_labelled_rows():
    rnd = random.Random(6)

    def sample(small, large):
        rows = []
        for i in range(small + large):
            name, n = ("s", 16) if i < small else ("l", 6)
            toxic = i % 7 == 0
            words = rnd.choices([f"{name}{k}" for k in range(300)], k=40)
            words += rnd.sample([f"{name}bad{k}" for k in range(n)], 4 if i < small else 2) if toxic else []
            hashes = np.unique(word_hashes(*text_bytes(pa.array([" ".join(words)])))[0])
            rows.append((int(toxic), hashes.tobytes(), [False] * 3))
        return pd.DataFrame(rows, columns=["toxic", "words", "patterns"])

    model, unseen = fit(sample(140, 1500)), sample(350, 0)
    hashes = [np.frombuffer(x, np.uint64) for x in unseen["words"]]
    found = model.scores(np.concatenate(hashes), np.cumsum([0, *map(len, hashes)])) >= 0.3
    toxic = unseen["toxic"] == 1
    assert found[toxic].mean() > 0.8 and found[~toxic].mean() < 0.02


def documents(n=900):
    rnd = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        toxic = rnd.random() < 0.2
        words = [f"w{rnd.randrange(300)}" for _ in range(rnd.choice([10, 60, 400]))]
        for _ in range(rnd.randint(1, 4) if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["Idiot", "moron!", "blargface"]))
        rows.append((i, " ".join(words), "old", 0))
        labels.append((i, 1, int(toxic) if rnd.random() > 0.02 else 1 - int(toxic)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = documents()
    odd = [(5000, None, "old", 0), (5001, "", "old", 0), (5002, "nice " * 50000, "old", 0), (None, "You idiot", "old", 0)]
    df = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    known = spark.createDataFrame(labels + [labels[0], (None, 1, 1), (6000, 1, 1), (1, None, None)], LABELS)
    got = with_toxicity(df, known, usable=~held_out(F.col("doc_id"))).withColumn("out", held_out(F.col("doc_id"))).collect()
    assert len(got) == len(rows) + len(odd) + 3
    score = {r.doc_id: r.score for r in got}
    tested = [(score[i], t) for (i, _, t), r in zip(labels, rows, strict=True) if {x.doc_id: x.out for x in got}[i]]
    assert np.mean([(s >= 0.3) == bool(t) for s, t in tested]) > 0.93
    assert max(score[5000], score[5001], score[5002]) < 0.3 < score[None]
    kept = drop_toxic(df, known)
    assert kept.columns == df.columns and 600 < kept.count() < len(rows)


def test_no_labels_and_no_rows(spark):
    df = spark.createDataFrame([(1, "what an idiot", None, None), (2, "fine", None, None)], SCHEMA)
    none = spark.createDataFrame([], LABELS)
    assert [r.score >= 0.3 for r in with_toxicity(df, none).orderBy("doc_id").collect()] == [True, False]
    assert with_toxicity(df.limit(0), none).count() == 0
