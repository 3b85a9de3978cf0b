"""The warehouse refresh and selective rebuild jobs.

A refresh registers the raw tables, publishes the staging views, writes the core tables and the
marts, publishes the dashboard views, runs the quality suite against what was published and
stores its report. It starts from stored raw tables or from CSV exports, which it ingests first. The
core tables are written once and read back by every mart: the fact is computed a single time
per refresh rather than once per consumer, which is what keeps the job linear in the data.

A rebuild refreshes chosen models only, in layer order, from their stored upstream tables, and
runs the rules of those models. Unselected tables are not touched, even when stale.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import bi, core, marts, quality
from tidemart.operators import staging as stg
from tidemart.plans.ingest import ingest_exports
from tidemart.session import work_dir
from tidemart.sources import warehouse as store
from tidemart.sources.csv import load_seed
from tidemart.sources.tables import CATEGORY_LOOKUP, SOURCE_TABLES, table_path

LAYERS = ["staging", "core", "marts", "bi"]


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    kind: str          # "view" or "table"
    inputs: tuple[str, ...]
    reported: bool = True


def _t(layer: str, name: str, *inputs: str, reported: bool = True) -> Model:
    return Model(name, layer, "table", inputs, reported)


def _v(layer: str, name: str, *inputs: str) -> Model:
    return Model(name, layer, "view", inputs)


# Every object the refresh builds, in build order.
MODELS: list[Model] = [
    _v("staging", "stg_orders", "raw_orders"),
    _v("staging", "stg_order_items", "raw_order_items"),
    _v("staging", "stg_customers", "raw_customers"),
    _v("staging", "stg_sellers", "raw_sellers"),
    _v("staging", "stg_payments", "raw_order_payments"),
    _v("staging", "stg_reviews", "raw_order_reviews"),
    _v("staging", "stg_category_translation", "category_translation"),
    _v("staging", "stg_products", "raw_products", "stg_category_translation"),
    _t("core", "dim_customer", "stg_customers"),
    _t("core", "dim_seller", "stg_sellers"),
    _t("core", "dim_product", "stg_products"),
    _t("core", "dim_date", "stg_orders"),
    _t("core", "dim_payment", "stg_payments"),
    _t("core", "dim_review", "stg_reviews"),
    _t("core", "fact_order_items", "stg_order_items", "stg_orders"),
    _t("marts", "review_per_order", "dim_review", reported=False),
    _t("marts", "mart_daily_sales", "fact_order_items"),
    _t("marts", "mart_product_performance", "fact_order_items", "dim_product"),
    _t("marts", "mart_customer_360", "fact_order_items", "dim_customer"),
    _t("marts", "mart_seller_performance", "fact_order_items", "dim_seller",
       "review_per_order"),
    _v("bi", "bi_daily_sales_overview", "mart_daily_sales"),
    _v("bi", "bi_product_performance", "mart_product_performance"),
    _v("bi", "bi_customer_360", "mart_customer_360"),
    _v("bi", "bi_seller_performance", "mart_seller_performance"),
]
MODEL_BY_NAME = {m.name: m for m in MODELS}
REPORTED_MODELS = [m.name for m in MODELS if m.reported]


class Warehouse:
    """Catalog namespaces ``<prefix>raw``, ``<prefix>staging``, ... backed by ``location``."""

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def layer_of(self, name: str) -> str:
        return "raw" if name in SOURCE_TABLES else MODEL_BY_NAME[name].layer

    def read(self, name: str) -> DataFrame:
        return store.read_stored(self.spark, self.namespace(self.layer_of(name)), name)

    def exists(self, name: str) -> bool:
        return store.exists_any(self.spark, self.namespace(self.layer_of(name)), name)

    def register_sources(self, source_root: str) -> None:
        for name in SOURCE_TABLES:
            store.register_external(self.spark, self.namespace("raw"), name,
                                    table_path(source_root, name))

    def build(self, name: str) -> DataFrame:
        """Rebuild one model from its stored inputs and store or publish it."""
        model = MODEL_BY_NAME[name]
        ns = self.namespace(model.layer)
        if model.layer == "staging":
            sql = stg.staging_view_sql(name, self.namespace("raw"), ns)
            return store.publish_view(self.spark, ns, name, sql)
        if model.layer == "bi":
            return store.publish_view(self.spark, ns, name,
                                      bi.bi_view_sql(name, self.namespace("marts")))
        df = TABLE_BUILDERS[name](self.read)
        return store.replace_table(self.spark, df, ns, name, self.location)


# How each stored table is computed from its (already stored) inputs.
TABLE_BUILDERS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "dim_customer": lambda r: core.build_dim_customer(r("stg_customers")),
    "dim_seller": lambda r: core.build_dim_seller(r("stg_sellers")),
    "dim_product": lambda r: core.build_dim_product(r("stg_products")),
    "dim_date": lambda r: core.build_dim_date(r("stg_orders")),
    "dim_payment": lambda r: core.build_dim_payment(r("stg_payments")),
    "dim_review": lambda r: core.build_dim_review(r("stg_reviews")),
    "fact_order_items": lambda r: core.build_fact_order_items(r("stg_order_items"),
                                                              r("stg_orders")),
    "review_per_order": lambda r: marts.build_review_per_order(r("dim_review")),
    "mart_daily_sales": lambda r: marts.build_mart_daily_sales(r("fact_order_items")),
    "mart_product_performance": lambda r: marts.build_mart_product_performance(
        r("fact_order_items"), r("dim_product")),
    "mart_customer_360": lambda r: marts.build_mart_customer_360(
        r("fact_order_items"), r("dim_customer")),
    "mart_seller_performance": lambda r: marts.build_mart_seller_performance(
        r("fact_order_items"), r("dim_seller"), r("review_per_order")),
}


def row_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """layer, name, row_count of the listed models, computed in one job."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(MODEL_BY_NAME[n].layer).alias("layer"), F.lit(n).alias("name"), "row_count")
        for n in names]
    return reduce(DataFrame.unionByName, parts)


def run_quality_suite(wh: Warehouse, names: list[str] | None = None) -> DataFrame:
    """Evaluate the rules of the listed models (default all) over the published objects."""
    chosen = names or [m.name for m in MODELS]
    rules = [r for r in quality.rules_for(chosen)
             if r.parent is None or wh.exists(r.parent)]
    needed = {r.model for r in rules} | {r.parent for r in rules if r.parent}
    models = {n: wh.read(n) for n in needed}
    return quality.evaluate_rules(models, rules)


@dataclass
class RefreshResult:
    built: DataFrame
    quality: DataFrame


class IngestError(RuntimeError):
    """Raised when an export could not be loaded; the warehouse stays as it was."""


def build_and_check(wh: Warehouse, names: list[str], strict: bool) -> RefreshResult:
    """Build the models in the given order, then check them and store the report."""
    for name in names:
        wh.build(name)
    built = row_counts(wh, [n for n in names if MODEL_BY_NAME[n].reported])
    report = store.replace_table(wh.spark, run_quality_suite(wh, names).coalesce(1),
                                 wh.namespace("quality"), "report", wh.location)
    if strict:
        quality.raise_on_failure(report)
    return RefreshResult(built, report)


def refresh(spark: SparkSession, source_root: str, location: str, prefix: str = "",
            strict: bool = False) -> RefreshResult:
    """Register the raw tables of ``source_root`` and build every model into ``location``.

    Returns the built objects with their row counts and the quality report, which is also stored
    as ``quality.report``. In strict mode a failed rule raises
    :class:`~tidemart.operators.quality.QualityError` after publishing.
    """
    wh = Warehouse(spark, location, prefix)
    wh.register_sources(source_root)
    return build_and_check(wh, [m.name for m in MODELS], strict)


def refresh_from_exports(spark: SparkSession, exports: str, load_date: str | dict[str, str],
                         location: str, prefix: str = "", strict: bool = False,
                         append: bool = False) -> RefreshResult:
    """Ingest the CSV exports in ``exports`` and build every model from them.

    The folder holds ``<dataset>.csv`` for each dataset and the lookup ``category_translation.csv``.
    ``append`` keeps the rows of earlier exports. A faulty export stops the job before any model
    is built.
    """
    wh = Warehouse(spark, location, prefix)
    loads = ingest_exports(spark, exports, load_date, f"{wh.location}/landing", wh.location,
                           wh.namespace("raw"), append=append).collect()
    failed = [r.dataset for r in loads if r.status != "loaded"]
    if failed:
        raise IngestError(f"exports not loaded: {', '.join(failed)}")
    load_seed(spark, f"{exports.rstrip('/')}/{CATEGORY_LOOKUP}.csv", wh.namespace("raw"),
              CATEGORY_LOOKUP, wh.location)
    return build_and_check(wh, [m.name for m in MODELS], strict)


def rebuild(spark: SparkSession, location: str, names: list[str] | None = None,
            prefix: str = "", strict: bool = False) -> RefreshResult:
    """Rebuild the chosen models (default all) from their stored inputs, in layer order.

    Unknown names fail before anything is written.
    """
    chosen = list(names) if names else [m.name for m in MODELS]
    unknown = sorted(set(chosen) - set(MODEL_BY_NAME))
    if unknown:
        raise ValueError(f"unknown models: {', '.join(unknown)}")
    wh = Warehouse(spark, location, prefix)
    return build_and_check(wh, [m.name for m in MODELS if m.name in set(chosen)], strict)


def audit_objects(wh: Warehouse) -> DataFrame:
    """layer, table_name, exists and row_count of every source table and refresh object."""
    spark = wh.spark
    expected = [("raw", n) for n in SOURCE_TABLES] + [
        (m.layer, m.name) for m in MODELS if m.reported]
    present = [(layer, n) for layer, n in expected if wh.exists(n)]
    counts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for _, n in present]
    listing = spark.createDataFrame(
        [(layer, n, (layer, n) in present) for layer, n in expected],
        "layer string, table_name string, exists boolean")
    if not counts:
        return listing.withColumn("row_count", F.lit(None).cast("bigint"))
    return listing.join(reduce(DataFrame.unionByName, counts), "table_name", "left").select(
        "layer", "table_name", "exists", "row_count")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a warehouse from the raw tables in ``root``; the built objects and row counts."""
    return refresh(spark, root, work_dir(spark, "warehouse")).built


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 107-rule quality report of a warehouse refreshed from ``root``."""
    return refresh(spark, root, work_dir(spark, "warehouse")).quality


def audit_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Existence and row count of every raw, staging, core, mart and dashboard object."""
    location = work_dir(spark, "warehouse")
    refresh(spark, root, location)
    return audit_objects(Warehouse(spark, location))


def rebuild_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Rebuild the chosen models (default all) of a warehouse over ``root``'s raw tables."""
    location = work_dir(spark, "warehouse")
    wh = Warehouse(spark, location)
    wh.register_sources(root)
    return rebuild(spark, location, names).built
