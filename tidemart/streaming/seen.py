"""What a stream has seen, kept as a stored table instead of in operator state.

Landed files may arrive in any order and a repeat may come much later than its original, so no
watermark can say when a row may be forgotten. Seen rows are therefore stored, split by month, and
a micro-batch is compared only with the months it holds itself. Every write goes to a folder named
by the batch id and replaces that folder alone: a batch that runs again after a failure ignores its
own earlier rows and writes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Store ``rows`` as those of ``batch_id``, replacing what the batch wrote before."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions)
     .parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored in ``path`` by all batches; none if there was no batch yet."""
    written = spark.createDataFrame([], f"{schema}, batch_id bigint")
    written.write.mode("append").partitionBy("batch_id").parquet(path)  # the folder exists from now on
    return spark.read.schema(schema).parquet(path)


def remember(batch: DataFrame, day: str, path: str, batch_id: int) -> DataFrame:
    """The distinct rows of ``batch`` that no other batch has stored in ``path``; stores them.

    ``day`` is the column whose month splits the stored rows.
    """
    spark = batch.sparkSession
    month = F.date_format(day, "yyyy-MM")
    rows = batch.withColumn("month", month)
    write_batch(rows.limit(0), path, batch_id, "month")  # the folder exists from now on
    schema = StructType([*rows.schema.fields, StructField("batch_id", LongType())])
    months = [r[0] for r in rows.select("month").distinct().collect()]
    known = (spark.read.schema(schema).parquet(path)
             .where((F.col("batch_id") != batch_id) & F.col("month").isin(months)))
    write_batch(rows.subtract(known.select(*rows.columns)), path, batch_id, "month")
    return (spark.read.schema(schema).parquet(path).where(F.col("batch_id") == batch_id)
            .select(*batch.columns))


def run_batches(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
                process: Callable[[DataFrame, int], None],
                max_files_per_trigger: int | None = None) -> None:
    """Pass every landed file not processed yet to ``process`` in micro-batches."""
    reader = spark.readStream.schema(schema).option("basePath", landing)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(process).trigger(availableNow=True).start())
    query.awaitTermination()
