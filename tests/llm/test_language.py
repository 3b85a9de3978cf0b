"""The network's gradients against finite differences, and its accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemart.llm import language
from tidemart.llm.language import Direction, held_out, with_language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_gradients():
    rng = np.random.default_rng(3)
    way = Direction(rng.standard_normal((256, 12)) * 0.5, rng.standard_normal((4, 12)) * 0.5)
    codes, valid = rng.integers(0, 5, (6, 3)).astype(np.uint8), np.ones((6, 3))
    valid[4:, 1] = 0
    slope = rng.standard_normal((6, 3, 4))
    saved = []
    way.read(codes, valid, saved)
    for grad, weights in zip(way.back(codes, valid, saved, slope), (way.inputs, way.state), strict=True):
        for i, j in [(0, 0), (1, 5), (2, 9), (3, 11)]:
            losses = []
            for step in (0.01, -0.01):
                weights[i, j] += step
                losses.append(float((way.read(codes, valid) * slope).sum()))
                weights[i, j] -= step
            assert abs((losses[0] - losses[1]) / 0.02 - grad[i, j]) < 2e-3


def test_languages_of_held_out_documents(spark):
    rnd = random.Random(1)
    words = {"en": "the house is where they found their thing with which that worth", "de": "über straße nicht gemütlich schön zwischen ich auch",
             "fr": "être où la française garçon leçon voilà très chaque"}
    rows = [(i, " ".join(rnd.choices(words[lang].split(), k=rnd.choice([3, 20, 300]))), lang, None)
            for i, lang in enumerate(rnd.choices(list(words), k=300))]
    odd = [(1000, None, "en", None), (1001, "", None, None), (1002, "12 !?", "fr", None), (1003, "the thing " * 9000, None, None)]
    df = spark.createDataFrame(rows + odd + rows[:1], SCHEMA)
    got = with_language(df, usable=~held_out(F.col("doc_id"))).withColumn("out", held_out(F.col("doc_id"))).collect()
    assert len(got) == len(rows) + len(odd) + 1
    found, known = {r.doc_id: r for r in got}, {r[0]: r[2] for r in rows}
    tested = [r for r in found.values() if r.out and r.doc_id < 1000]
    assert len(tested) > 50
    assert np.mean([r.lang_pred == known[r.doc_id] for r in tested]) > 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == [language.UNKNOWN] * 3 + ["en"]


def test_no_labels_and_no_rows(spark):
    df = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [tuple(r) for r in with_language(df).collect()] == [(1, "und", 0.0)]
    assert with_language(df.limit(0)).count() == 0
