"""Dated landing: one folder per dataset and load date, the basis for replay.

Rows are stored under ``<root>/<dataset>/load_date=<D>/``. Writing uses dynamic partition
overwrite, so a rerun for a date replaces only that date's folder and leaves every other date as
it was. Reading a date is a partition-pruned scan that lists only that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def land_snapshot(df: DataFrame, root: str, dataset: str,
                  load_date: str | None = None) -> DataFrame:
    """Store ``df`` (which has a ``load_date`` column) under its load dates.

    With ``load_date`` given, only that date's rows are written. Returns one row per date
    written: dataset, load_date, row_count.
    """
    rows = df if load_date is None else df.where(F.col("load_date") == load_date)
    # Rows of a date meet in few tasks, and a large date is split between several.
    (rows.hint("rebalance", "load_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(dataset_path(root, dataset)))
    # With its schema given, a dataset without any rows can be read too.
    landed = rows.sparkSession.read.schema(landed_schema(df)).parquet(dataset_path(root, dataset))
    if load_date is not None:
        landed = landed.where(F.col("load_date") == load_date)
    else:
        dates = rows.select("load_date").distinct()
        landed = landed.join(dates, "load_date", "left_semi")
    return landed.groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"), "load_date", "row_count")


def land_tables(tables: dict[str, DataFrame], root: str,
                load_date: str | None = None) -> DataFrame:
    """Land several datasets; the union of their reports."""
    reports = [land_snapshot(df, root, name, load_date) for name, df in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_snapshot(spark: SparkSession, root: str, dataset: str, load_date: str,
                  schema: StructType | None = None) -> DataFrame:
    """Exactly the rows landed for ``dataset`` on ``load_date``; no folder gives no rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    landed = reader.parquet(dataset_path(root, dataset))
    # Partition values may have been typed as dates by the reader; they are text here.
    landed = landed.withColumn("load_date", F.col("load_date").cast("string"))
    return landed.where(F.col("load_date") == load_date)


def landed_schema(df: DataFrame) -> StructType:
    """Schema of landed files: the table's columns with ``load_date`` text and last."""
    fields = [f for f in df.schema.fields if f.name != "load_date"]
    return StructType(fields + [StructField("load_date", StringType(), True)])
