"""Data-quality checks for every layer.

Two forms are offered:

* check functions (``find_*``) that return the offending rows of one table, for inspection;
* a rule suite: rules are plain data (:class:`Rule`), and :func:`evaluate_rules` turns a list
  of them into one report DataFrame. It scans each model twice, however many rules it has: once
  to count the rows that break row-level rules, and once for the keys that uniqueness and
  relationship rules compare, which all meet in one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.keys import date_key
from tidemart.operators.staging import ORDER_STATUSES


class QualityError(RuntimeError):
    """Raised in strict mode when an error-severity rule fails."""


# ---------------------------------------------------------------------------------------------
# Check functions: offending rows of one table.


def find_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def find_duplicate_values(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def find_duplicate_combinations(df: DataFrame, columns: list[str],
                                count_name: str = "n") -> DataFrame:
    """Composite values held by two or more rows; NULL parts group like values."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def find_unaccepted_values(df: DataFrame, column: str, accepted: list,
                           count_name: str = "n") -> DataFrame:
    """Non-NULL values outside ``accepted``, with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def find_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 null_is_orphan: bool = False) -> DataFrame:
    """Child rows whose key has no parent row (an anti join, never a left join + IS NULL).

    NULL keys pass unless ``null_is_orphan``.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    rows = child if null_is_orphan else child.where(F.col(column).isNotNull())
    return rows.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def blank_condition(column: str) -> Column:
    """NULL, or empty once leading and trailing spaces are removed."""
    return F.col(column).isNull() | (F.trim(F.col(column)) == "")


def find_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is NULL or empty after trimming."""
    return df.where(blank_condition(column))


def negative_condition(columns: list[str]) -> Column:
    """Any listed measure below zero; NULL and zero pass."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def find_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with any listed measure below zero."""
    return df.where(negative_condition(columns))


def out_of_range_condition(column: str, low, high) -> Column:
    """Non-NULL value outside the inclusive range."""
    c = F.col(column)
    return c.isNotNull() & ((c < low) | (c > high))


def find_out_of_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL value lies outside ``[low, high]``."""
    return df.where(out_of_range_condition(column, low, high))


def reversed_condition(earlier: str, later: str) -> Column:
    """Both times present and the later one strictly before the earlier one."""
    return (F.col(earlier).isNotNull() & F.col(later).isNotNull()
            & (F.col(later) < F.col(earlier)))


def find_reversed_events(df: DataFrame, id_column: str,
                         pairs: list[tuple[str, str, str]]) -> DataFrame:
    """One row per row and failing (rule, earlier, later) pair."""
    parts = [df.where(reversed_condition(earlier, later)).select(
        id_column, F.lit(rule).alias("rule"), F.col(earlier).alias("earlier_ts"),
        F.col(later).alias("later_ts")) for rule, earlier, later in pairs]
    return reduce(DataFrame.unionByName, parts)


def date_key_mismatch_condition(key: str, date: str) -> Column:
    """Key differs from the date's ``yyyymmdd``, or exactly one of them is NULL."""
    return ~F.col(key).eqNullSafe(date_key(F.col(date)))


def find_date_key_mismatch(df: DataFrame, key: str, date: str) -> DataFrame:
    """Rows whose integer date key disagrees with their date."""
    return df.where(date_key_mismatch_condition(key, date))


def count_failures(df: DataFrame, checks: dict[str, Column], name_column: str) -> DataFrame:
    """One row per named condition with the number of rows meeting it; one scan of ``df``."""
    agg = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    stack = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {stack}) AS ({name_column}, failures)")


# ---------------------------------------------------------------------------------------------
# Rule suite.


@dataclass(frozen=True)
class Rule:
    """One quality rule over a named model.

    ``kind`` is ``not_null``, ``unique``, ``unique_combination``, ``accepted_values``,
    ``relationships`` or ``condition``; a condition rule's ``broken`` gives the condition that
    offending rows meet. Failures count offending rows, or offending groups for the
    uniqueness kinds.
    """

    name: str
    model: str
    kind: str
    columns: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = ()
    broken: Callable[[], Column] | None = None
    severity: str = "error"


def _nn(model: str, *cols: str) -> list[Rule]:
    return [Rule(f"not_null_{model}_{c}", model, "not_null", (c,)) for c in cols]


def _uq(model: str, *cols: str) -> list[Rule]:
    return [Rule(f"unique_{model}_{c}", model, "unique", (c,)) for c in cols]


def _rel(model: str, col: str, parent: str, parent_col: str) -> Rule:
    return Rule(f"relationships_{model}_{col}__{parent}", model, "relationships", (col,),
                parent=parent, parent_column=parent_col)


def _combo(model: str, *cols: str) -> Rule:
    return Rule(f"unique_combination_{model}_{'_'.join(cols)}", model, "unique_combination",
                tuple(cols))


def _accepted(model: str, col: str, values: list) -> Rule:
    return Rule(f"accepted_values_{model}_{col}", model, "accepted_values", (col,),
                values=tuple(values))


def _rule(theme: str, model: str, columns: list[str], broken: Callable[[], Column],
          about: str | None = None) -> Rule:
    """A condition rule named by its theme, model and what it is about, by default its first column."""
    return Rule(f"{theme}_{model}_{about or columns[0]}", model, "condition", tuple(columns), broken=broken)


# Declared column and table rules of the staging, core and mart models (85).
DECLARED_RULES: list[Rule] = [
    *_nn("stg_orders", "order_id"), *_uq("stg_orders", "order_id"),
    *_nn("stg_orders", "customer_id", "order_status"),
    _accepted("stg_orders", "order_status", ORDER_STATUSES),
    *_nn("stg_orders", "order_purchase_ts"),
    *_nn("stg_order_items", "order_id"),
    _rel("stg_order_items", "order_id", "stg_orders", "order_id"),
    *_nn("stg_order_items", "order_item_id", "product_id"),
    _rel("stg_order_items", "product_id", "stg_products", "product_id"),
    *_nn("stg_order_items", "seller_id"),
    _rel("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    _combo("stg_order_items", "order_id", "order_item_id"),
    *_nn("stg_customers", "customer_id"), *_uq("stg_customers", "customer_id"),
    *_nn("stg_customers", "customer_unique_id"),
    *_nn("stg_products", "product_id"), *_uq("stg_products", "product_id"),
    *_nn("stg_sellers", "seller_id"), *_uq("stg_sellers", "seller_id"),
    *_nn("stg_payments", "order_id"),
    _rel("stg_payments", "order_id", "stg_orders", "order_id"),
    *_nn("stg_reviews", "order_id"),
    _rel("stg_reviews", "order_id", "stg_orders", "order_id"),
    *_nn("stg_category_translation", "product_category_name"),
    *_uq("stg_category_translation", "product_category_name"),
    *_nn("stg_category_translation", "product_category_name_english"),

    *_nn("dim_customer", "customer_key"), *_uq("dim_customer", "customer_key"),
    *_nn("dim_customer", "customer_id"), *_uq("dim_customer", "customer_id"),
    *_nn("dim_customer", "customer_unique_id"),
    *_nn("dim_product", "product_key"), *_uq("dim_product", "product_key"),
    *_nn("dim_product", "product_id"), *_uq("dim_product", "product_id"),
    *_nn("dim_seller", "seller_key"), *_uq("dim_seller", "seller_key"),
    *_nn("dim_seller", "seller_id"), *_uq("dim_seller", "seller_id"),
    *_nn("dim_date", "date_key"), *_uq("dim_date", "date_key"),
    *_nn("dim_date", "date_day"), *_uq("dim_date", "date_day"),
    *_nn("dim_payment", "payment_key"), *_uq("dim_payment", "payment_key"),
    *_nn("dim_payment", "order_id", "payment_sequential"),
    _combo("dim_payment", "order_id", "payment_sequential"),
    *_nn("dim_review", "review_key"), *_uq("dim_review", "review_key"),
    *_nn("dim_review", "review_id", "order_id"),
    _combo("dim_review", "review_id", "order_id"),
    *_nn("fact_order_items", "order_item_key"), *_uq("fact_order_items", "order_item_key"),
    *_nn("fact_order_items", "order_id", "order_item_id", "customer_key"),
    _rel("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    *_nn("fact_order_items", "product_key"),
    _rel("fact_order_items", "product_key", "dim_product", "product_key"),
    *_nn("fact_order_items", "seller_key"),
    _rel("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    *_nn("fact_order_items", "order_date_key"),
    _rel("fact_order_items", "order_date_key", "dim_date", "date_key"),
    *_nn("fact_order_items", "order_status"),
    _accepted("fact_order_items", "order_status", ORDER_STATUSES),
    _combo("fact_order_items", "order_id", "order_item_id"),

    *_nn("mart_daily_sales", "order_date_key"), *_uq("mart_daily_sales", "order_date_key"),
    *_nn("mart_product_performance", "product_id", "product_key"),
    *_uq("mart_product_performance", "product_key"),
    _rel("mart_product_performance", "product_key", "dim_product", "product_key"),
    *_nn("mart_customer_360", "customer_unique_id"),
    *_uq("mart_customer_360", "customer_unique_id"),
    *_nn("mart_customer_360", "total_orders", "first_order_date", "last_order_date",
         "lifetime_value"),
    *_nn("mart_seller_performance", "seller_key"), *_uq("mart_seller_performance", "seller_key"),
    *_nn("mart_seller_performance", "seller_id"),
]

# What tables measure, in the order of their columns; none of it can be below zero. Rules are named for it.
MEASURES: list[tuple[str, str, list[str]]] = [
    ("amounts", "stg_order_items", ["price", "freight_value"]),
    ("freight", "stg_order_items", ["freight_value"]),
    ("value", "stg_payments", ["payment_value"]),
    ("payments", "stg_payments", ["payment_installments", "payment_value"]),
    ("sizes", "stg_products", ["product_photos_qty", "product_weight_g", "product_length_cm",
                               "product_height_cm", "product_width_cm"]),
    ("payments", "dim_payment", ["payment_installments", "payment_value"]),
    ("amounts", "fact_order_items", ["price", "freight_value", "gross_item_amount"]),
    ("totals", "mart_daily_sales", ["order_count", "line_item_count", "product_revenue",
                                    "freight_revenue", "gross_revenue", "avg_order_value"]),
    ("totals", "mart_product_performance", ["order_count", "line_item_count", "product_revenue",
                                            "freight_revenue", "gross_revenue"]),
    ("totals", "mart_seller_performance", ["order_count", "line_item_count", "gross_revenue"]),
]

# Names without which a row is of no use.
NAMES: list[tuple[str, list[str]]] = [
    ("stg_customers", ["customer_unique_id"]),
    ("dim_customer", ["customer_unique_id"]),
    ("stg_category_translation", ["product_category_name", "product_category_name_english"]),
]

# Events (earlier, later) that cannot happen the other way round.
EVENTS: list[tuple[str, str, str]] = [
    ("stg_orders", "order_purchase_ts", "order_delivered_customer_ts"),
    ("stg_orders", "order_purchase_ts", "order_estimated_delivery_ts"),
]

# Review scores run from 1 to 5, and so do their means.
SCORES: list[tuple[str, str]] = [
    ("stg_reviews", "review_score"),
    ("dim_review", "review_score"),
    ("mart_seller_performance", "avg_review_score"),
]

# Integer date keys and the dates they stand for.
DATE_KEYS: list[tuple[str, str, str]] = [
    ("dim_date", "date_key", "date_day"),
    ("fact_order_items", "order_date_key", "order_date"),
]


def _unusable_customer() -> Column:
    """A buyer without a sound period of activity or with a measure below zero."""
    first, last = "first_order_date", "last_order_date"
    return (F.col(first).isNull() | F.col(last).isNull() | reversed_condition(first, last)
            | negative_condition(["total_orders", "total_items", "lifetime_value",
                                  "avg_order_value"]))


# Business rules over single rows (22).
BUSINESS_RULES: list[Rule] = [
    *(_rule("negative", m, cols, lambda cols=cols: negative_condition(cols), about)
      for about, m, cols in MEASURES),
    *(_rule("unnamed", m, cols, lambda cols=cols: reduce(lambda a, b: a | b,
                                                         map(blank_condition, cols)))
      for m, cols in NAMES),
    *(_rule("too_early", m, [later, earlier],
            lambda earlier=earlier, later=later: reversed_condition(earlier, later))
      for m, earlier, later in EVENTS),
    *(_rule("score_range", m, [c], lambda c=c: out_of_range_condition(c, 1, 5))
      for m, c in SCORES),
    _accepted("stg_reviews", "review_score", [1, 2, 3, 4, 5]),
    *(_rule("date_key", m, [key, day],
            lambda key=key, day=day: date_key_mismatch_condition(key, day))
      for m, key, day in DATE_KEYS),
    _rule("activity", "mart_customer_360", ["first_order_date", "last_order_date"],
          _unusable_customer),
]

ALL_RULES: list[Rule] = DECLARED_RULES + BUSINESS_RULES

REPORT_COLUMNS = ["rule_name", "model", "rule_type", "column_names", "failures", "severity",
                  "status"]


def _row_condition(rule: Rule) -> Column:
    if rule.kind == "not_null":
        return F.col(rule.columns[0]).isNull()
    if rule.kind == "accepted_values":
        c = F.col(rule.columns[0])
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "condition":
        return F.coalesce(rule.broken(), F.lit(False))
    raise ValueError(f"not a row-level rule: {rule.kind}")


def _key_entry(number: int, columns: tuple[str, ...], parent: bool, nulls: bool) -> Column:
    """What a row says to a rule: the digest of its key, and whether the row is a parent. NULL keys say
    nothing unless ``nulls``.

    A digest has 16 bytes however long the key is. The length in front of each part keeps ("a,b", "c") apart
    from ("a", "b,c"), and NULL from any text.
    """
    parts = [F.col(c).cast("string") for c in columns]
    if len(parts) > 1:
        parts = [F.coalesce(F.concat(F.length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]
    entry = F.struct(F.lit(number).alias("rule"), F.unhex(F.md5(F.concat(*parts))).alias("key"),
                     F.lit(parent).alias("parent"))
    return entry if nulls else F.when(F.col(columns[0]).isNotNull(), entry)


def count_key_failures(models: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """``rule_name`` and ``failures`` of uniqueness and relationship rules that met any key.

    Rows of all models are taken apart into (rule, key) entries, which are counted together: a key
    met twice breaks a uniqueness rule, and one without a parent row breaks a relationship with
    each of its rows. Tasks add up equal entries first, so a key that very many rows share reaches
    the shuffle once from each.
    """
    entries: dict[str, list[Column]] = {}
    for number, rule in enumerate(rules):
        if rule.kind not in ("unique", "unique_combination", "relationships"):
            raise ValueError(f"not a rule about keys: {rule.kind}")
        entries.setdefault(rule.model, []).append(
            _key_entry(number, rule.columns, False, rule.kind == "unique_combination"))
        if rule.kind == "relationships":
            entries.setdefault(rule.parent, []).append(
                _key_entry(number, (rule.parent_column,), True, False))
    met = reduce(DataFrame.unionByName, [
        models[model].select(F.explode(F.array(*said)).alias("entry"))
        .where("entry is not null").select("entry.*") for model, said in entries.items()])
    keys = met.groupBy("rule", "key").agg(F.count_if(~F.col("parent")).alias("n"),
                                          F.bool_or("parent").alias("known"))
    related = F.col("rule").isin([i for i, r in enumerate(rules) if r.kind == "relationships"])
    broken = (F.when(related, F.when(F.col("known"), 0).otherwise(F.col("n")))
              .otherwise((F.col("n") > 1).cast("bigint")))
    names = F.array(*(F.lit(r.name) for r in rules))
    return (keys.groupBy("rule").agg(F.sum(broken).alias("failures"))
            .select(names[F.col("rule")].alias("rule_name"), "failures"))


def evaluate_rules(models: Mapping[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Report with one row per rule: rule_name, model, rule_type, column_names, failures,
    severity and status (``pass`` or ``fail``; ``info`` rules never fail)."""
    spark = next(iter(models.values())).sparkSession
    row_rules: dict[str, list[Rule]] = {}
    key_rules: list[Rule] = []
    for rule in rules:
        if rule.kind in ("not_null", "accepted_values", "condition"):
            row_rules.setdefault(rule.model, []).append(rule)
        else:
            key_rules.append(rule)
    parts = [count_key_failures(models, key_rules)] if key_rules else []
    for model, model_rules in row_rules.items():
        parts.append(count_failures(models[model],
                                    {r.name: _row_condition(r) for r in model_rules},
                                    "rule_name"))
    failures = reduce(DataFrame.unionByName, parts)
    meta = spark.createDataFrame(
        [(r.name, r.model, r.kind, ",".join(r.columns), r.severity) for r in rules],
        "rule_name string, model string, rule_type string, column_names string, "
        "severity string")
    # A rule about keys that no row has is missing among the counts.
    report = meta.join(F.broadcast(failures), "rule_name", "left").fillna(0, "failures")
    status = (F.when(F.col("severity") == "info", F.lit("info"))
              .when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))
    return report.select("rule_name", "model", "rule_type", "column_names",
                         F.col("failures").cast("bigint").alias("failures"), "severity",
                         status.alias("status"))


def rules_for(models: list[str], rules: list[Rule] | None = None) -> list[Rule]:
    """The rules whose model (and parent, if any) is among ``models``."""
    chosen = set(models)
    return [r for r in (rules or ALL_RULES) if r.model in chosen]


def raise_on_failure(report: DataFrame) -> None:
    """Raise :class:`QualityError` when any error-severity rule failed."""
    failed = [r.rule_name for r in report.where(F.col("status") == "fail")
              .select("rule_name").collect()]
    if failed:
        raise QualityError(f"{len(failed)} quality rules failed: {', '.join(sorted(failed))}")
