"""Exact search for the highest inner products, over groups around pivots.

Queries and vectors are grouped by their nearest pivot. For a query q in a cell with pivot p and radius u,
the inner product with a vector x lies within u * |x| of p * x. The best lower ends over all vectors bound
what the k-th result of every query in the cell reaches, so a vector goes only to the groups of queries with a
cell where its upper end gets that far. Groups are then searched block by block, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.frames import read_table, small, stored

NEAREST = 5
# Components are measured in steps of 1 / 256.
STEPS = 256
# A pivot for so many vectors, up to a number of pivots. They steer the work and don't change the result.
PIVOT_ROWS, MAX_PIVOTS = 1000, 256
# Vectors, or queries, of one task.
BLOCK_ROWS = 32_768
CHUNK = 64


def in_steps(rows: pd.Series | list, steps: int) -> np.ndarray:
    """Vectors as whole numbers of steps, exact in double precision."""
    return np.floor(np.stack([np.asarray(x, np.float64) for x in rows]) * steps)


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest 64-bit number."""
    def length(rows: np.ndarray) -> float:
        return np.sqrt((rows**2).sum(axis=1).max(initial=0))
    if length(queries) * length(points) < 2.0**53:
        return (queries @ points.T).astype(np.int64)
    as_int = np.frompyfunc(int, 1, 1)
    found = as_int(queries).dot(as_int(points).T)
    return np.clip(found, -2**63, 2**63 - 1).astype(np.int64)


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    k = min(k, len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def packed_cells(pivots: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cell its first block and how many it spreads over, so that blocks hold about ``most`` rows.

    Neighbouring cells share a block; a cell larger than a block has blocks of its own.
    """
    centred = pivots - pivots.mean(axis=0)
    order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable")
    first, parts, block, filled = np.zeros(len(sizes), int), np.ones(len(sizes), int), 0, 0
    for cell in order:
        if filled and filled + sizes[cell] > most:
            block, filled = block + 1, 0
        first[cell], parts[cell] = block, max(1, -(-int(sizes[cell]) // most))
        if parts[cell] > 1:
            block, filled = block + parts[cell], 0
        else:
            filled += sizes[cell]
    return first, parts


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def top_inner_products(vectors: DataFrame, queries: Column, k: int = NEAREST, steps: int = STEPS,
                       block_rows: int = BLOCK_ROWS, pivot_rows: int = PIVOT_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest scores of each query, none missed.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries``, a condition on ``vec_id``, chooses the rows to
    search for among all others. ``score`` is the inner product of the vectors in whole ``steps``; equal scores are
    ordered by ``vec_id``. Vectors that are null, empty, or hold null or non-finite components take no part, nor do
    those of another length than most, nor rows without a ``vec_id``; of rows that repeat one the smallest vector
    counts. Equal vectors are searched once: of each, the smallest ids suffice.
    """
    spark = vectors.sparkSession
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
             .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & _finite(F.col("vector")))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    valid = stored(valid, "valid")
    widths = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    valid = valid.where(F.size("vector") == widths[0].width)

    # One point for each distinct vector, named by its smallest id, with the k + 1 smallest ids.
    order = Window.partitionBy("vector").orderBy("vec_id")
    points = stored(valid.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
                    "points")
    n_pivots = min(MAX_PIVOTS, -(-points.count() // pivot_rows))
    chosen = points.orderBy(F.xxhash64("point"), "point").limit(n_pivots).select("vector").toPandas()
    pivots = in_steps(chosen["vector"], steps)

    @F.pandas_udf("cell int, distance double")
    def nearest_pivot(column: pd.Series) -> pd.DataFrame:
        own = in_steps(column, steps) if len(column) else np.zeros((0, pivots.shape[1]))
        squares = (own**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * own @ pivots.T
        cell = squares.argmin(axis=1)
        exact = np.sqrt(((own - pivots[cell])**2).sum(axis=1))
        return pd.DataFrame({"cell": cell.astype("int32"), "distance": exact})

    placed = stored(points.withColumn("near", nearest_pivot("vector")).select("point", "ids", "vector", "near.*"), "placed")
    asked = stored(valid.where(queries).withColumnRenamed("vec_id", "query_id")
                   .join(placed.select("vector", "point", "cell", "distance"), "vector"), "asked")
    wanted = asked.groupBy(F.col("point").alias("query")).agg(*(F.first(c).alias(c) for c in ("vector", "cell", "distance")))

    def sizes_of(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Rows and radius of each cell."""
        found = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
        size, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
        size[found["cell"]], radius[found["cell"]] = found["n"], found["radius"]
        return size, radius

    query_sizes, radius = sizes_of(wanted)
    point_sizes, _ = sizes_of(placed)
    cells = np.flatnonzero(query_sizes)
    if not len(cells):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def reach(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper ends of the scores of each row with the queries of each cell, widened by rounding."""
        lengths = np.sqrt((rows**2).sum(axis=1))[:, None]
        middle = rows @ pivots[cells].T
        slack = lengths * (radius[cells] + 1e-9 * (radius[cells] + np.sqrt((pivots[cells]**2).sum(axis=1)))) + 1
        return middle - slack, middle + slack

    def best_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((0, len(cells)))
        for batch in batches:
            best = np.concatenate([best, reach(in_steps(batch["vector"], steps))[0]]) if len(batch) else best
            best = -np.sort(-best, axis=0)[:k + 1]
        yield pd.DataFrame({"cell": np.tile(np.arange(len(cells)), len(best)), "low": best.reshape(-1)})

    # The query itself is among the vectors, hence k + 1.
    place = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("low")))
    ends = (placed.select("vector").mapInPandas(best_ends, "cell int, low double").withColumn("place", place)
            .where(F.col("place") == k + 1).select("cell", "low").toPandas())
    bound = np.full(len(cells), -np.inf)
    bound[ends["cell"]] = ends["low"]

    first_group, groups = packed_cells(pivots, query_sizes, block_rows)
    first_block, blocks = packed_cells(pivots, point_sizes, block_rows)

    def dealt(first: np.ndarray, parts: np.ndarray, name: str) -> Column:
        start, spread = (F.element_at(F.lit(x.tolist()), F.col("cell") + 1) for x in (first, parts))
        return (start + F.pmod(F.hash(name), spread)).cast("int")

    @F.pandas_udf("array<int>")
    def groups_reached(column: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(column), 4096):
            near = reach(in_steps(column.iloc[at:at + 4096], steps))[1] >= bound
            for row in near:
                hit = cells[row]
                out.append(np.unique(np.concatenate([np.arange(first_group[c], first_group[c] + groups[c]) for c in hit]
                                                    or [np.zeros(0, int)])).astype("int32"))
        return pd.Series(out, dtype=object)

    left = stored(placed.select("point", "ids", "vector", dealt(first_block, blocks, "point").alias("block"),
                                F.explode(groups_reached("vector")).alias("group")), "sent")
    meeting = small(stored(left.select("group", "block").distinct(), "meeting"))
    right = wanted.select("query", "vector", dealt(first_group, groups, "query").alias("group")).join(meeting, "group")

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(questions):
            candidates = candidates.sort_values("point")
            points_, queries_ = in_steps(candidates["vector"], steps), in_steps(questions["vector"], steps)
            ids, names = candidates["ids"].to_numpy(), questions["query"].to_numpy()
            for at in range(0, len(queries_), CHUNK):
                for name, scores in zip(names[at:at + CHUNK], inner_products(queries_[at:at + CHUNK], points_), strict=True):
                    best = highest(scores, k + 1)
                    found.append(pd.DataFrame({"query": name, "ids": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "ids": [], "score": []})

    pairs = (left.groupBy("group", "block").cogroup(right.groupBy("group", "block"))
             .applyInPandas(search, "query long, ids array<long>, score long"))
    by_score = [F.desc("score"), "vec_id"]
    best = (pairs.select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*by_score)))
            .where(F.col("place") <= k + 1).drop("place"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    return (asked.select("query_id", F.col("point").alias("query")).join(best, "query").where("query_id != vec_id")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
