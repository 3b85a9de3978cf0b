"""Journal of exports: what became of each one, so that a stopped run resumes where it was.

Entries are small Parquet files that are only ever added; the latest entry of an export counts. The
exports loaded together form a numbered batch and are entered together, after their rows are stored.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

SCHEMA = "dataset string, load_date string, file_records bigint, rows_loaded bigint, status string"
LOADED = "loaded"


@dataclass(frozen=True)
class Entry:
    dataset: str
    load_date: str
    file_records: int
    rows_loaded: int
    status: str


class ExportJournal:
    """Entries under ``<location>/entries`` and, for each refresh they went into, under ``<location>/refreshes``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _read(self, part: str) -> list:
        try:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.location}/{part}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable journal is not an empty one
            return []

    def _add(self, part: str, sequence: int, rows: list[tuple], schema: str) -> None:
        frame = self.spark.createDataFrame([(sequence, *r) for r in rows], f"sequence bigint, {schema}")
        frame.coalesce(1).write.parquet(f"{self.location}/{part}/{sequence:08d}-{uuid.uuid4().hex}")

    def latest(self) -> dict[tuple[str, str], Entry]:
        """The latest entry of each export; one small row per export ever seen."""
        rows = sorted(self._read("entries"), key=lambda r: r.sequence)
        return {(r.dataset, r.load_date): Entry(*r[1:]) for r in rows}

    def _last(self, part: str) -> int:
        return max((r.sequence for r in self._read(part)), default=0)

    def next_batch(self) -> int:
        return self._last("entries") + 1

    def enter(self, batch: int, entries: list[Entry]) -> None:
        self._add("entries", batch, [astuple(e) for e in entries], SCHEMA)

    def batches(self) -> dict[str, list[int]]:
        """The batches with rows of each dataset."""
        found: dict[str, set[int]] = {}
        for r in self._read("entries"):
            if r.rows_loaded:
                found.setdefault(r.dataset, set()).add(r.sequence)
        return {dataset: sorted(numbers) for dataset, numbers in found.items()}

    def needs_refresh(self) -> bool:
        """Whether rows were loaded that no completed refresh has seen."""
        seen = self._last("refreshes")
        return any(r.sequence > seen and r.rows_loaded for r in self._read("entries"))

    def refreshed(self) -> None:
        self._add("refreshes", self._last("entries"), [("refreshed",)], "status string")

    def report(self) -> DataFrame:
        rows = sorted(map(astuple, self.latest().values()))
        return self.spark.createDataFrame(rows, SCHEMA)
