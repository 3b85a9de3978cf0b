"""Load volumes that differ from what is usual for their weekday.

An export can pass every check on its columns and still be half empty, missing or loaded twice. The
number of rows of a day is therefore compared with the same weekday of the eight weeks before. The
median and the median distance from it stay as they are when one of those weeks was itself unusual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.sources.tables import DATASET_TABLES, RawTables

WEEKS = 8
TOLERANCE = 3.0
# Scales a median distance to the standard deviation of a normal distribution.
DEVIATION = 1.4826


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    return (ordered[(WEEKS - 1) // 2] + ordered[WEEKS // 2]) / F.lit(2.0)


def build_unusual_loads(tables: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """One row per dataset and calendar date, from its first ``load_date`` to the latest of all datasets.

    ``expected_rows`` and ``unusual`` are NULL in the first eight weeks of a dataset. A date without an
    export has 0 rows. Each table is read once, and only its ``load_date``; everything after that works
    on one row per dataset and date.
    """
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(F.to_date("load_date").alias("landed")).agg(F.count("*").alias("n"))
        .select(F.lit(name).alias("dataset"), "landed", "n") for name, rows in tables.items()])
    # Each landed date also stands for the empty dates up to the next one.
    following = F.lead("landed").over(Window.partitionBy("dataset").orderBy("landed"))
    until = F.coalesce(F.date_sub(following, 1), F.max("landed").over(Window.partitionBy()))
    daily = (counts.withColumn("until", until)
             .select("dataset", "landed", "n", F.explode(F.sequence("landed", "until")).alias("day"))
             .select("dataset", "day", F.when(F.col("day") == F.col("landed"), F.col("n"))
                     .otherwise(0).alias("rows_loaded")))
    earlier = (Window.partitionBy("dataset", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1))
    known = daily.withColumn("usual", F.collect_list("rows_loaded").over(earlier))
    known = known.withColumn("expected_rows", F.when(F.size("usual") == WEEKS, _median(F.col("usual"))))
    spread = _median(F.transform("usual", lambda n: F.abs(n - F.col("expected_rows"))))
    allowed = tolerance * F.greatest(F.lit(1.0), F.sqrt("expected_rows"), DEVIATION * spread)
    unusual = F.when(F.col("expected_rows").isNotNull(),
                     F.abs(F.col("rows_loaded") - F.col("expected_rows")) > allowed)
    return known.select("dataset", F.col("day").cast("string").alias("load_date"), "rows_loaded", "expected_rows",
                        unusual.alias("unusual"))


def unusual_load_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per dataset and date beside the usual number for the weekday."""
    raw = RawTables(spark, root)
    return build_unusual_loads({name: raw.table(table) for name, table in DATASET_TABLES.items()})


# The same result as a DuckDB query that looks up the eight earlier dates one by one.
UNUSUAL_LOADS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, CAST(load_date AS DATE) AS d, count(*) AS n FROM {table} GROUP BY ALL"
    for name, table in DATASET_TABLES.items()) + """),
    s AS (SELECT dataset, min(d) AS first FROM c GROUP BY 1),
    days AS (SELECT dataset, first, CAST(unnest(generate_series(first, (SELECT max(d) FROM c), INTERVAL 1 DAY)) AS DATE) AS d
             FROM s),
    r AS (SELECT days.*, coalesce(n, 0) AS n FROM days LEFT JOIN c USING (dataset, d)),
    e AS (SELECT r.dataset, r.d, r.n, x.n AS earlier, median(x.n) OVER (PARTITION BY r.dataset, r.d) AS expected
          FROM r JOIN r x ON x.dataset = r.dataset AND r.d - x.d IN (7, 14, 21, 28, 35, 42, 49, 56)
          WHERE r.d - 56 >= r.first),
    m AS (SELECT dataset, d, any_value(expected) AS expected, median(abs(earlier - expected)) AS spread
          FROM e GROUP BY ALL)
    SELECT dataset, CAST(d AS VARCHAR), n, expected,
           CASE WHEN expected IS NOT NULL
                THEN abs(n - expected) > 3 * greatest(1, sqrt(expected), 1.4826 * spread) END
    FROM r LEFT JOIN m USING (dataset, d)"""
