"""Catching up after an outage: all waiting exports in a few jobs, then one refresh.

Exports wait as ``<inbox>/<dataset>/load_date=<D>/*.csv``. Those of a dataset are checked and read
together, grouped by header, so hundreds of missed days cost a handful of Spark jobs and files. The rows of
sound ones become a batch of the raw table; faulty ones are set aside with their reason and their lines. A
batch belongs to the table once the journal names it. A run that stops earlier leaves a folder that nobody
reads and that the next run writes anew, so a restart loads nothing twice.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemart.functions.text import blanks_to_null, normalize_name
from tidemart.plans.ingest import reconcile_counts
from tidemart.plans.warehouse import MODELS, RefreshResult, Warehouse, build_and_check
from tidemart.sources import csv as csv_source
from tidemart.sources import warehouse as store
from tidemart.sources.journal import LOADED, Entry, ExportJournal
from tidemart.sources.tables import CATEGORY_LOOKUP, DATASET_TABLES

# Exports that are loaded between two entries of the journal.
BATCH_EXPORTS = 500
BATCH = "export_batch"
LOAD_DATE = r"load_date=([^/]+)/"


def waiting_files(spark: SparkSession, inbox: str, dataset: str) -> dict[str, list[str]]:
    """The files of each load date of a dataset; only names are listed."""
    try:
        names = spark.read.option("recursiveFileLookup", "true").text(f"{inbox.rstrip('/')}/{dataset}").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found: dict[str, list[str]] = {}
    for name in sorted(names):
        day = re.search(LOAD_DATE, name)
        if day:
            found.setdefault(day[1], []).append(name)
    return found


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", F.regexp_extract(F.col("_metadata.file_path"), LOAD_DATE, 1))


def _counts(df: DataFrame) -> dict[str, int]:
    return {r.load_date: r["count"] for r in df.groupBy("load_date").count().collect()}


def load_exports(spark: SparkSession, dataset: str, files: dict[str, list[str]], landing: str,
                 rejected: str, batch: int) -> list[Entry]:
    """Store the sound exports among ``files`` (by load date) as a batch and set the faulty ones aside."""
    days = {name: day for day, names in files.items() for name in names}
    groups = csv_source.export_files(spark, list(days))
    # A file without any line has no header.
    faults = dict.fromkeys(files.keys() - {days[p] for g in groups for p in g.paths}, "no_header")
    for group in groups:
        fault = csv_source.header_fault(group.header, csv_source.REQUIRED_COLUMNS[dataset])
        faults |= {days[p]: fault for p in group.paths if fault}
    scans = [_dated(csv_source.scan_files(spark, g)) for g in groups]
    records = _counts(reduce(DataFrame.union, (s.select("load_date") for s in scans))) if scans else {}
    faults |= {day: "no_records" for day in files if day not in records and day not in faults}

    sound = sorted(files.keys() - faults.keys())
    parts = [blanks_to_null(scan.where(F.col("load_date").isin(sound)).toDF(*map(normalize_name, group.header), "load_date"))
             for group, scan in zip(groups, scans, strict=True) if any(days[p] not in faults for p in group.paths)]
    loaded: dict[str, int] = {}
    if parts:
        path = _batch_path(landing, dataset, batch)
        # Each file is read by one task, which also writes it: nothing is shuffled.
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).write.mode("overwrite").parquet(path, compression=store.CODEC)
        loaded = _counts(spark.read.parquet(path))
        reconcile_counts(spark, {day: records[day] for day in sound}, loaded)
    if faults:
        reason = F.element_at(F.create_map(*(F.lit(x) for pair in sorted(faults.items()) for x in pair)), F.col("load_date"))
        (_dated(spark.read.option("lineSep", "\n").text([p for d in faults for p in files[d]]))
         .select("load_date", reason.alias("reason"), F.col("value").alias("line"))
         .write.mode("overwrite").parquet(_batch_path(rejected, dataset, batch)))
    return [Entry(dataset, day, records.get(day, 0), loaded.get(day, 0), faults.get(day, LOADED)) for day in sorted(files)]


def _batch_path(root: str, dataset: str, batch: int) -> str:
    return f"{root}/{dataset}/{BATCH}={batch}"


def register_batches(wh: Warehouse, landing: str, batches: dict[str, list[int]]) -> None:
    """Make the batches of each dataset readable as its raw table."""
    for dataset, numbers in batches.items():
        paths = [_batch_path(landing, dataset, n) for n in numbers]
        columns = wh.spark.read.option("mergeSchema", "true").parquet(*paths).columns
        store.register_partitioned(wh.spark, wh.namespace("raw"), DATASET_TABLES[dataset], f"{landing}/{dataset}",
                                   columns, BATCH, numbers)


def catch_up(spark: SparkSession, inbox: str, location: str, prefix: str = "", strict: bool = False,
             batch: int = BATCH_EXPORTS, retry: bool = False) -> tuple[DataFrame, RefreshResult | None]:
    """Load every waiting export of ``inbox``, then refresh and check the warehouse once.

    The lookup is read from ``<inbox>/category_translation.csv``. Returns one row for each export ever seen
    (dataset, load_date, file_records, rows_loaded, and status: loaded or the rule it breaks), and the result of the
    refresh, or None if no rows were loaded since the last one. Exports set aside are left alone until a run with
    ``retry``, for when they have been corrected. Loaded rows that differ in number from their files' records
    stop the job before their batch counts.
    """
    wh = Warehouse(spark, location, prefix)
    journal, landing = ExportJournal(spark, f"{wh.location}/journal"), f"{wh.location}/landing"
    done = {key for key, entry in journal.latest().items() if entry.status == LOADED or not retry}
    for dataset in DATASET_TABLES:
        files = waiting_files(spark, inbox, dataset)
        waiting = sorted(day for day in files if (dataset, day) not in done)
        for at in range(0, len(waiting), batch):
            chosen = {day: files[day] for day in waiting[at:at + batch]}
            number = journal.next_batch()
            journal.enter(number, load_exports(spark, dataset, chosen, landing, f"{wh.location}/rejected", number))
    result = None
    if journal.needs_refresh():
        register_batches(wh, landing, journal.batches())
        csv_source.load_seed(spark, f"{inbox.rstrip('/')}/{CATEGORY_LOOKUP}.csv", wh.namespace("raw"), CATEGORY_LOOKUP, wh.location)
        result = build_and_check(wh, [m.name for m in MODELS], strict)
        journal.refreshed()
    return journal.report(), result
