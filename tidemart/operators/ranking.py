"""Exact global positions without funnelling a table through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a single partition.
Here the table is range-partitioned on the sort order instead (sampled bounds, so partitions are
balanced even when one sort value is very common, because the sort key ends in a unique
tie-breaker). Each partition numbers its own rows, the per-partition counts (one row per
partition) give each partition's offset, and position = offset + local number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import checkpoint_root


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column: the row's place in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result to be exact and
    repeatable. The range-partitioned frame is checkpointed to the shared checkpoint folder so
    that partition ids stay fixed between counting and numbering, also when executors are lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # One range per available core by default: balanced ranges, and the per-partition count
    # table stays as small as the cluster.
    n_parts = partitions or spark.sparkContext.defaultParallelism
    # The id holds the partition above bit 33 and the row's place in the sorted partition below.
    row_id = F.monotonically_increasing_id()
    local = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
             .withColumn("_id", row_id)
             .withColumn("_part", F.shiftright("_id", 33))
             .withColumn("_local", F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id")
             .checkpoint(eager=True))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def quantile_group(position: Column, total: Column, groups: int) -> Column:
    """0-based group of a 0-based position when ``total`` rows are cut into ``groups`` runs of
    sizes differing by at most one, larger runs first (the ``ntile`` rule)."""
    size = F.floor(total / groups)
    big = total % groups
    head = big * (size + 1)
    return (F.when(position < head, F.floor(position / (size + 1)))
            .otherwise(big + F.floor((position - head) / F.greatest(size, F.lit(1))))
            .cast("int"))
