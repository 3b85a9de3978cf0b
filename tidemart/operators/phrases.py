"""Phrases that set bad reviews apart from the others.

A phrase is two neighbouring words with nothing but white space between them. It counts once for each
review, and only (phrase, low) pairs are shuffled, added up in every task before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.analytics import _with_bi
from tidemart.operators.core import core

# Reviews with at most this score are complaints.
LOW_SCORE = 2
SPACE = r"\p{IsWhite_Space}"


def phrases_of(text: Column) -> Column:
    """The distinct phrases of ``text`` in lower case; digits, punctuation and symbols part them."""
    def pairs(part: Column) -> Column:
        words = F.filter(F.split(part, f"{SPACE}+"), lambda word: word != "")
        return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                          F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))

    return F.array_distinct(F.flatten(F.transform(F.split(F.lower(text), rf"[^\p{{L}}\p{{M}}{SPACE}]+"), pairs)))


def build_complaint_phrases(dim_review: DataFrame, low_score: int = LOW_SCORE) -> DataFrame:
    """Per phrase: reviews with it, low ones among them, and how much more often they are low than all reviews.

    Reviews without a message or a score from 1 to 5 are left out. ``lift`` is NULL when no review is low.
    """
    told = (dim_review.where("review_comment_message is not null and review_score between 1 and 5")
            .select((F.col("review_score") <= low_score).alias("low"), "review_comment_message"))
    every = told.agg(F.count_if("low").alias("all_low"), F.count("*").alias("all_reviews"))
    counts = (told.select("low", F.explode(phrases_of(F.col("review_comment_message"))).alias("phrase"))
              .groupBy("phrase").agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews")))
    lift = F.try_divide(F.col("low_reviews") / F.col("reviews"), F.col("all_low") / F.col("all_reviews"))
    return counts.crossJoin(F.broadcast(every)).select("phrase", "reviews", "low_reviews", lift.alias("lift"))


def complaint_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What unhappy buyers write more often than others."""
    return build_complaint_phrases(core(spark, root).dim_review)


# The same result as a DuckDB query; a reference for tests.
PHRASE_SQL = {"complaint_phrases": _with_bi(r"""
    , r AS (SELECT row_number() OVER () AS id, review_score <= 2 AS low, lower(review_comment_message) AS text
            FROM dim_review WHERE review_comment_message IS NOT NULL AND review_score BETWEEN 1 AND 5),
      parts AS (SELECT id, low, unnest(string_split_regex(text, '[^\p{L}\p{M}\s\p{Z}\x0B\x{85}]+')) AS part FROM r),
      w AS (SELECT id, low, list_filter(string_split_regex(part, '[\s\p{Z}\x0B\x{85}]+'), lambda x: x <> '') AS words FROM parts),
      p AS (SELECT id, low, words, unnest(range(1, len(words))) AS i FROM w),
      d AS (SELECT DISTINCT id, low, words[i] || ' ' || words[i + 1] AS phrase FROM p)
    SELECT phrase, count(*), count(*) FILTER (WHERE low),
           count(*) FILTER (WHERE low) / count(*)
               / nullif((SELECT count(*) FILTER (WHERE low) / count(*) FROM r), 0)
    FROM d GROUP BY phrase""")}
