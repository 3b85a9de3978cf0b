"""Erasing the personal data of persons, in the raw tables and in their landed history.

Orders, amounts and scores stay, so that revenue and ratings don't change. Only the partitions that hold
something to erase are written anew; all other files stay as they are. Reviews go first and customers last: as
long as an account still names its person, a run that was stopped can be repeated and finds the same rows.

Tables of the warehouse are rebuilt from the erased rows. Their replaced versions stay on storage until the
retention job removes them, as after every rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.plans.warehouse import Warehouse, rebuild
from tidemart.session import work_dir
from tidemart.sources import warehouse as store
from tidemart.sources.snapshots import dataset_path
from tidemart.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_REVIEWS

# What is erased, by raw table.
PERSONAL = {
    RAW_REVIEWS: ["review_comment_title", "review_comment_message"],
    RAW_CUSTOMERS: ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
}
# Stored models that hold such columns.
HOLDERS = ["dim_customer", "dim_review", "mart_customer_360"]


@dataclass
class Erased:
    rows_total: int
    rows_erased: int
    partitions: list[str]


def erase_columns(spark: SparkSession, path: str, partition: str, keys: DataFrame, columns: list[str]) -> Erased:
    """Set ``columns`` to NULL in the rows of a partitioned folder whose key is in ``keys`` (one column, distinct).

    Counts all rows with such a key, also those with nothing left to erase, and rewrites the partitions where
    something was.
    """
    rows = spark.read.parquet(path)
    rows = rows.withColumn(partition, F.col(partition).cast("string"))
    key = keys.columns[0]
    hit = rows.join(keys, key, "left_semi")
    filled = F.coalesce(*(F.col(c) for c in columns)).isNotNull()
    found = hit.groupBy(partition).agg(F.count("*").alias("n"), F.count_if(filled).alias("left")).collect()
    touched = sorted(r[0] for r in found if r.left)
    total = rows.count()
    if touched:
        marked = rows.where(F.col(partition).isin(touched)).join(keys.withColumn("to_erase", F.lit(True)), key, "left")
        (marked.withColumns({c: F.when(F.col("to_erase").isNull(), F.col(c)) for c in columns}).select(rows.columns)
         .hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(path, compression=store.CODEC))
    return Erased(total, sum(r.n for r in found), touched)


def erase_persons(wh: Warehouse, persons: DataFrame, landing: str | None = None) -> DataFrame:
    """Erase ``persons`` (one column of ids, compared as exact text) from the warehouse and its landed history.

    The raw tables of customers and reviews must be partitioned; ``landing`` is the root of the landed
    datasets, if they are kept apart from the raw tables. Affected are all rows of an account that any of its
    versions ties to a person, and the reviews of all orders of such accounts. Returns for each of the two raw
    tables: table_name, rows_total and rows_erased. Running again changes nothing.
    """
    spark = wh.spark
    stores: dict[str, list[tuple[str, str]]] = {}
    for table, dataset in ((RAW_CUSTOMERS, "customers"), (RAW_REVIEWS, "order_reviews")):
        stores[table] = [store.partitioned_location(spark, wh.namespace("raw"), table)]
        if landing:
            stores[table].append((dataset_path(landing, dataset), "load_date"))
    ids = persons.select(F.col(persons.columns[0]).alias("customer_unique_id")).distinct()
    held = [spark.read.parquet(path).select("customer_id", "customer_unique_id") for path, _ in stores[RAW_CUSTOMERS]]
    named = held[0] if len(held) == 1 else held[0].union(held[1])

    def kept(df: DataFrame, label: str) -> DataFrame:
        """The keys as they are now; the tables they come from are about to change."""
        path = work_dir(spark, "erase", label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    accounts = kept(named.join(ids, "customer_unique_id", "left_semi").select("customer_id").distinct(), "accounts")
    orders = kept(wh.read(RAW_ORDERS).join(accounts, "customer_id", "left_semi").select("order_id").distinct(), "orders")
    report = []
    for table, keys in ((RAW_REVIEWS, orders), (RAW_CUSTOMERS, accounts)):
        # The raw table comes last, so that its landed history never outlives it.
        done = [erase_columns(spark, path, partition, keys, PERSONAL[table]) for path, partition in reversed(stores[table])]
        spark.sql(f"REFRESH TABLE {store.qualified(wh.namespace('raw'), table)}")
        report.append((table, done[-1].rows_total, done[-1].rows_erased))
    present = [name for name in HOLDERS if wh.exists(name)]
    if present:
        rebuild(spark, wh.location, present, wh.prefix)
    return spark.createDataFrame(report, "table_name string, rows_total bigint, rows_erased bigint")
