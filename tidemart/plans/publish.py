"""Landing, publishing and text clean-up jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.text import blanks_to_null, is_overlong, utf8_prefix
from tidemart.operators.core import core
from tidemart.operators.staging import MESSAGE_WIDTH, TITLE_WIDTH, staging_view_sql
from tidemart.session import work_dir
from tidemart.sources import warehouse as store
from tidemart.sources.snapshots import land_tables
from tidemart.sources.tables import DATASET_TABLES, RawTables, table_path


def land_snapshot(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Land the seven raw tables under ``<dataset>/load_date=<D>``; rows per dataset and date."""
    raw = RawTables(spark, root)
    return land_tables({d: raw.table(t) for d, t in DATASET_TABLES.items()},
                       work_dir(spark, "landing"), load_date)


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact as table ``core.fact_order_items`` and read it back."""
    fact = core(spark, root).fact_order_items
    stored = store.replace_table(spark, fact, "core", "fact_order_items",
                                 work_dir(spark, "warehouse"))
    return stored.select("order_item_key", "order_id", "order_item_id", "gross_item_amount")


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staged orders as view ``staging.stg_orders`` over the registered raw table."""
    store.register_external(spark, "raw", "raw_orders", table_path(root, "raw_orders"))
    view = store.publish_view(spark, "staging", "stg_orders",
                              staging_view_sql("stg_orders", "raw", "staging"))
    return view.select("order_id", "order_status", "order_purchase_ts")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """The raw customers with empty and whitespace-only values as NULL, all else untouched."""
    return blanks_to_null(RawTables(spark, root).customers)


def truncate_overlong(spark: SparkSession, root: str) -> DataFrame:
    """Review titles and messages cut to their byte widths, with flags for cut values."""
    reviews = RawTables(spark, root).reviews
    return reviews.select(
        "review_id", "order_id", "load_date",
        utf8_prefix("review_comment_title", TITLE_WIDTH).alias("review_comment_title"),
        utf8_prefix("review_comment_message", MESSAGE_WIDTH).alias("review_comment_message"),
        is_overlong("review_comment_title", TITLE_WIDTH).alias("title_cut"),
        is_overlong("review_comment_message", MESSAGE_WIDTH).alias("message_cut"))
