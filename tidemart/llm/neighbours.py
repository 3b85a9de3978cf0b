"""Nearest neighbours by cosine, with distances computed only as far as needed.

Vectors are put into lists around centres, and a query visits the lists with the nearest centres.
Within a list the vectors are rotated at random and read in blocks of columns. After a rotation the
first columns tell how long the whole distance will be, so after each block a hypothesis test
abandons the candidates whose distance is almost surely beyond the best ones known.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.frames import read_table, stored

NEAREST = 5
# The lists are fitted to at most this many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
# A list for so many vectors, up to a number of lists; fewer vectors are all compared.
LIST_ROWS, MAX_LISTS = 400, 256
# Share of the lists that a query visits.
PROBED = 0.8
BLOCK_COLUMNS = 16
# Candidates go when the estimate exceeds the bound by this many deviations.
CERTAINTY = 2.1
# Vectors and queries of one task.
GROUP_ROWS = 4096


@dataclass
class Index:
    """``centres`` of the lists, the ``rotation``, and the ``sample`` that gives queries a first bound."""

    centres: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray


def _unit(rows: pd.Series | list) -> np.ndarray:
    vectors = np.stack([np.asarray(x, np.float64) for x in rows])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, n_lists: int, seed: int = 0) -> Index:
    """Centres by k-means on unit vectors, and a random rotation."""
    rng = np.random.default_rng(seed)
    sample = sample.astype(np.float32)
    centres = sample[rng.choice(len(sample), min(n_lists, len(sample)), replace=False)]
    for _ in range(10):
        of = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-6, sums / np.maximum(length, 1e-6), centres)
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))
    return Index(centres, rotation.astype(np.float32), sample)


def scan(points: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that may be among the ``k`` nearest of a query.

    ``points`` and ``queries`` are rotated unit vectors, ``bounds`` known upper limits of the squared
    distance of a query's k-th neighbour.
    """
    width, k = points.shape[1], min(k, len(points))
    first = min(BLOCK_COLUMNS, width)
    head, own = points[:, :first], queries[:, :first]
    part = np.maximum((own**2).sum(axis=1)[:, None] + (head**2).sum(axis=1) - 2 * own @ head.T, 0)
    # The most promising candidates, measured in full, tighten the bound.
    near = np.argpartition(part, k - 1, axis=1)[:, :k]
    bounds = np.minimum(bounds, ((points[near] - queries[:, None, :])**2).sum(axis=2).max(axis=1) + 1e-5)

    def test(so_far: np.ndarray, limit: np.ndarray, columns: int) -> np.ndarray:
        slack = (1 + CERTAINTY / np.sqrt(columns))**2 if columns < width else 1
        return so_far * (width / columns) <= limit * slack

    query, point = np.nonzero(test(part, bounds[:, None], first))
    so_far = part[query, point]
    for at in range(first, width, BLOCK_COLUMNS):
        end = min(at + BLOCK_COLUMNS, width)
        so_far = so_far + ((points[point, at:end] - queries[query, at:end])**2).sum(axis=1)
        stay = test(so_far, bounds[query] + 1e-5, end)
        query, point, so_far = query[stay], point[stay], so_far[stay]
    return query, point


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _groups(rows: Column) -> Column:
    return F.ceil(rows / GROUP_ROWS).cast("int")


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries``, a condition on ``vec_id``, chooses the
    rows to search for among all others. ``score`` is the cosine in double precision; equal scores
    are ordered by ``vec_id``. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than most, nor rows without a ``vec_id``; rows that repeat
    a ``vec_id`` count once. Equal vectors are searched once: of each, the smallest ids suffice.
    """
    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
             .where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["vec_id"]))
    sizes = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not sizes:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("vector") == sizes[0].width)

    # One point for each distinct vector, named by its smallest id, with the k + 1 smallest ids.
    order = Window.partitionBy("vector").orderBy("vec_id")
    points = stored(valid.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
                    "points")
    total = points.count()
    chosen = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE_ROWS).select("vector").toPandas()
    index = fit_index(_unit(chosen["vector"]), min(MAX_LISTS, -(-total // LIST_ROWS)))
    visits = math.ceil(probed * len(index.centres))

    sample_lists = (index.sample @ index.centres.T).argmax(axis=1)

    @F.pandas_udf("int")
    def list_of(column: pd.Series) -> pd.Series:
        if column.empty:
            return pd.Series([], dtype="int32")
        return pd.Series((_unit(column).astype(np.float32) @ index.centres.T).argmax(axis=1).astype("int32"))

    @F.pandas_udf("lists array<int>, bound double")
    def lists_near(column: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(column), 256):
            own = _unit(column.iloc[at:at + 256]).astype(np.float32)
            lists = np.argsort(-(own @ index.centres.T), axis=1, kind="stable")[:, :visits]
            # The bound holds for the visited lists alone, so that enough of their vectors stay within it.
            visited = np.zeros((len(own), len(index.centres)), bool)
            np.put_along_axis(visited, lists, True, axis=1)
            close = np.where(visited[:, sample_lists], own @ index.sample.T, -1.0)
            # The query itself may be in the sample, and a test may err now and then.
            rank = k + 3
            kth = -np.partition(-close, rank - 1, axis=1)[:, rank - 1] if close.shape[1] >= rank else np.full(len(own), -1.0)
            out += zip(lists.astype("int32"), np.maximum(2 - 2 * kth, 0) + 1e-5, strict=True)
        return pd.DataFrame(out, columns=["lists", "bound"])

    placed = stored(points.withColumn("list", list_of("vector")), "lists")
    asked = valid.where(queries).select(F.col("vec_id").alias("query_id"), "vector")
    asked = stored(asked.join(points.select("vector", "point"), "vector").select("query_id", "vector", F.col("point").alias("query")), "queries")
    wanted = asked.groupBy("query").agg(F.first("vector").alias("vector"))
    probes = stored(wanted.select("query", "vector", lists_near("vector").alias("near"))
                    .select("query", "vector", "near.bound", F.explode("near.lists").alias("list")), "probes")

    # A list with many points or queries is dealt out as a grid of groups; there are few lists.
    grid = F.broadcast(stored(placed.groupBy("list").agg(_groups(F.count("*")).alias("rows"))
                              .join(probes.groupBy("list").agg(_groups(F.count("*")).alias("columns")), "list"), "grid"))
    left = (placed.join(grid, "list")
            .select("list", F.pmod(F.hash("point"), "rows").alias("row"),
                    F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "point", "ids", "vector"))
    right = (probes.join(grid, "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
                     F.pmod(F.hash("query"), "columns").alias("column"), "query", "vector", "bound"))

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(questions):
            points_, queries_ = _unit(candidates["vector"]), _unit(questions["vector"])
            turned = points_.astype(np.float32) @ index.rotation
            bounds = questions["bound"].to_numpy(np.float32)
            for at in range(0, len(questions), 256):
                own = queries_[at:at + 256].astype(np.float32) @ index.rotation
                q, p = scan(turned, own, bounds[at:at + 256], k + 1)
                score = (queries_[at + q] * points_[p]).sum(axis=1)
                best = np.lexsort([candidates["point"].to_numpy()[p], -score, q])
                q, p, score = q[best], p[best], score[best]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                keep = place <= k
                found.append(pd.DataFrame({"query": questions["query"].to_numpy()[at + q[keep]],
                                           "ids": candidates["ids"].to_numpy()[p[keep]], "score": score[keep]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "ids": [], "score": []})

    keys = ["list", "row", "column"]
    pairs = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query long, ids array<long>, score double"))
    by_score = [F.desc("score"), "vec_id"]
    best = (pairs.select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*by_score)))
            .where(F.col("place") <= k + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    return (asked.select("query_id", "query").join(best, "query").where("query_id != vec_id")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, found among all vectors."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
