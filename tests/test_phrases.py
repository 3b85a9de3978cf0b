"""Phrases of reviews made up for the test."""

from __future__ import annotations

from tidemart.operators.phrases import build_complaint_phrases

REVIEWS = [
    (1, "Não chegou. Não  chegou!"), (2, "NÃO\nCHEGOU nada"), (5, "chegou bem"), (4, "chegou 2 bem, chegou 😀 nada"),
    (6, "não chegou"), (None, "não chegou"), (3, None), (5, ""),
]


def test_phrases(spark):
    rows = spark.createDataFrame(REVIEWS, "review_score int, review_comment_message string")
    got = {r.phrase: (r.reviews, r.low_reviews, r.lift) for r in build_complaint_phrases(rows).collect()}
    assert got == {"não chegou": (2, 2, 2.5), "chegou nada": (1, 1, 2.5), "chegou bem": (1, 0, 0.0)}
    pleased = build_complaint_phrases(rows.where("review_score > 2")).collect()
    assert [(r.phrase, r.lift) for r in pleased] == [("chegou bem", None)]
    assert build_complaint_phrases(rows.limit(0)).count() == 0
