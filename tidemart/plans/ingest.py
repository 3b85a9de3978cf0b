"""Daily ingestion of the seven CSV exports.

For each export: check the source contract, parse it and land it under its load date (the
landing write is where parsing happens, so a bad file fails before the raw table is touched),
load the landed rows into the raw table (replacing or appending), and reconcile the loaded row
count with the file's record count. One report row per dataset; a failed dataset stops the run
after its row is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources import csv as csv_source
from tidemart.sources import warehouse as store
from tidemart.sources.snapshots import land_snapshot, read_snapshot
from tidemart.sources.tables import DATASET_TABLES

MISSING_POLICIES = ("fail", "skip")
REPORT_SCHEMA = "dataset string, load_date string, rows_loaded bigint, status string"


class LoadCountMismatch(RuntimeError):
    """Raised when a raw table does not hold the expected number of rows."""


def export_path(source_dir: str, dataset: str) -> str:
    return f"{source_dir.rstrip('/')}/{dataset}.csv"


def _table_rows(spark: SparkSession, namespace: str, table: str) -> int:
    if not store.table_exists(spark, namespace, table):
        return 0
    return store.read_stored(spark, namespace, table).count()


def ingest_exports(spark: SparkSession, source_dir: str, load_date: str | dict[str, str],
                   landing_root: str,
                   location: str, namespace: str = "raw", missing: str = "fail",
                   append: bool = False, sep: str = ",", encoding: str = "UTF-8",
                   datasets: dict[str, str] | None = None) -> DataFrame:
    """Ingest the exports found as ``<source_dir>/<dataset>.csv`` for ``load_date`` (one date
    for all datasets, or a date per dataset).

    ``missing`` is the missing-file policy (``fail`` or ``skip``); ``append`` keeps earlier
    rows of the raw table instead of replacing them. Returns dataset, load_date, rows_loaded
    (records in the file) and status (loaded, skipped or failed).
    """
    if missing not in MISSING_POLICIES:
        raise ValueError(f"missing-file policy must be one of {MISSING_POLICIES}")
    report: list[tuple[str, str, int, str]] = []
    for dataset, table in (datasets or DATASET_TABLES).items():
        day = load_date[dataset] if isinstance(load_date, dict) else load_date
        path = export_path(source_dir, dataset)
        required = csv_source.REQUIRED_COLUMNS.get(dataset, [])
        status = csv_source.check_export(spark, path, required, sep, encoding)
        if status == "missing_file" and missing == "skip":
            report.append((dataset, day, 0, "skipped"))
            continue
        if status != "pass":
            report.append((dataset, day, 0, "failed"))
            break
        rows = csv_source.read_export(spark, path, sep, encoding)
        records = rows.count()
        land_snapshot(rows.withColumn("load_date", F.lit(day)), landing_root, dataset, day)
        landed = read_snapshot(spark, landing_root, dataset, day)
        before = _table_rows(spark, namespace, table) if append else 0
        if append:
            stored = store.append_table(spark, landed, namespace, table, location)
        else:
            stored = store.replace_table(spark, landed, namespace, table, location)
        loaded = stored.count() - before
        ok = loaded == records
        report.append((dataset, day, records, "loaded" if ok else "failed"))
        if not ok:
            break
    return spark.createDataFrame(report, REPORT_SCHEMA)


def reconcile_counts(spark: SparkSession, expected: dict[str, int], loaded: dict[str, int],
                     strict: bool = True) -> DataFrame:
    """One row per dataset: expected_rows, loaded_rows and PASS or FAIL.

    In strict mode a FAIL raises :class:`LoadCountMismatch` after the report is built.
    """
    rows = [(name, int(expected[name]), int(loaded.get(name, 0)),
             "PASS" if int(expected[name]) == int(loaded.get(name, 0)) else "FAIL")
            for name in expected]
    report = spark.createDataFrame(
        rows, "dataset string, expected_rows bigint, loaded_rows bigint, status string")
    failed = [r[0] for r in rows if r[3] == "FAIL"]
    if strict and failed:
        raise LoadCountMismatch(f"row counts differ for: {', '.join(failed)}")
    return report
