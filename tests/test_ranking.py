"""Distributed global positions equal a plain sort, including with a very common sort value."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemart.operators.ranking import global_positions, quantile_group


def test_positions_match_sorted_order(spark):
    # Made-up rows: most share the value 1, so one sort value dominates.
    rows = [(f"id{i:04d}", 1 if i % 10 else i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order, partitions=6).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected)}


def test_quantile_groups_follow_ntile(spark):
    for n in [1, 4, 5, 7, 12, 23]:
        df = spark.range(n).select(F.col("id").alias("p"), F.lit(n).alias("n"))
        got = [r[0] for r in df.select(quantile_group(F.col("p"), F.col("n"), 5))
               .orderBy("p").collect()] if n else []
        q, r = divmod(n, 5)
        sizes = [q + 1 if g < r else q for g in range(5)]
        want = [g for g, s in enumerate(sizes) for _ in range(s)]
        assert got == want, n
