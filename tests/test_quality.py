"""The rule report against the functions that find offending rows one rule at a time."""

from __future__ import annotations

from tidemart.operators import quality
from tidemart.operators.quality import Rule

PARENTS = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (5, None)]
CHILDREN = [("1", 1, 1), ("2", 2, 1), ("2", 2, 1), ("3", 9, 1), ("4", 9, None), ("4", 9, None), (None, None, None),
            (None, None, None), ("1,2", 3, 4), ("1", 2, 3)]
RULES = [
    Rule("one id", "children", "unique", ("id",)),
    Rule("one pair", "children", "unique_combination", ("id", "place")),
    Rule("has parent", "children", "relationships", ("parent",), parent="parents", parent_column="key"),
    Rule("one key", "parents", "unique", ("key",)),
    Rule("key", "parents", "not_null", ("key",)),
    Rule("own parent", "parents", "relationships", ("key",), parent="parents", parent_column="key"),
]


def _models(spark, folder):
    """Stored tables, so that a plan shows how often each is read."""
    spark.createDataFrame(PARENTS, "key int, name string").write.parquet(f"{folder}/parents")
    spark.createDataFrame(CHILDREN, "id string, parent bigint, place int").write.parquet(f"{folder}/children")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("parents", "children")}


def _expected(rule, models):
    df = models[rule.model]
    if rule.kind == "unique":
        return quality.find_duplicate_values(df, rule.columns[0]).count()
    if rule.kind == "unique_combination":
        return quality.find_duplicate_combinations(df, list(rule.columns)).count()
    if rule.kind == "not_null":
        return quality.find_nulls(df, list(rule.columns)).count()
    return quality.find_orphans(df, rule.columns[0], models[rule.parent], rule.parent_column).count()


def test_report_equals_single_rules(spark, tmp_path):
    models = _models(spark, tmp_path)
    report = {r.rule_name: r.failures for r in quality.evaluate_rules(models, RULES).collect()}
    assert report == {rule.name: _expected(rule, models) for rule in RULES}
    assert report["one id"] == 3 and report["one pair"] == 3 and report["has parent"] == 4


def test_keys_of_a_table_are_read_once(spark, tmp_path, capsys):
    rules = [r for r in RULES if r.kind != "not_null"]
    quality.count_key_failures(_models(spark, tmp_path), rules).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_long_keys_are_compared_by_short_digests(spark):
    rows = spark.createDataFrame([("k" * 500, "a"), ("k" * 500, None), ("k" * 499, "ka")], "id string, place string")
    keys = [r.key for columns in (("id",), ("id", "place"))
            for r in rows.select(quality._key_entry(0, columns, False, True).alias("entry")).select("entry.key").collect()]
    assert {len(key) for key in keys} == {16}
    assert keys[0] == keys[1] and len(set(keys)) == 5


def test_tables_without_rows_pass(spark, tmp_path):
    models = {name: df.limit(0) for name, df in _models(spark, tmp_path).items()}
    assert {(r.failures, r.status) for r in quality.evaluate_rules(models, RULES).collect()} == {(0, "pass")}
