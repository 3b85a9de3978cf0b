"""Incrementally maintained tables: state in parts plus a log of applied load dates.

The state of a table lies in parts, such as one for each month, and a key stays in the part where it
was first stored. A batch looks up the parts of its keys, merges with those parts alone, writes them
to a fresh folder and then records a commit: a small Parquet file naming the new folders and the load
dates they cover. All other parts keep their files. A folder without a commit is ignored, so a job
stopped at any point resumes from the last commit without losing or double counting rows, and
re-running an applied date finds nothing to do.

The commit log holds one row per batch, so listing it is metadata, not data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

PART = "state_part"


class IncrementalTable:
    """State folders under ``<location>/state`` and commits under ``<location>/log``.

    ``keys`` name a row, and ``part`` is the text by which rows with new keys are stored apart. Choose
    one that most later changes share, like the month: then a batch rewrites few parts.
    """

    def __init__(self, spark: SparkSession, location: str, keys: list[str], part: Column):
        self.spark, self.location = spark, location.rstrip("/")
        # A part names a folder, so it keeps only plain characters.
        plain = F.regexp_replace(part, "[^0-9A-Za-z-]", "")
        self.keys, self.part = keys, F.coalesce(F.nullif(plain, F.lit("")), F.lit("none"))

    @property
    def log_path(self) -> str:
        return f"{self.location}/log"

    def commits(self) -> list[Row]:
        """``sequence``, ``load_dates``, ``parts`` (name to folder) and ``schema`` of each commit, in order."""
        try:
            rows = (self.spark.read.option("recursiveFileLookup", "true")
                    .parquet(self.log_path).collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # an unreadable log is not an empty one
            return []
        return sorted(rows, key=lambda r: r["sequence"])

    def applied_dates(self) -> set[str]:
        return {d for c in self.commits() for d in c["load_dates"]}

    def parts(self) -> dict[str, str]:
        """The folder that holds each part now."""
        return {part: path for c in self.commits() for part, path in c["parts"].items()}

    def state(self) -> DataFrame | None:
        """All rows, or None before the first commit."""
        commits = self.commits()
        return self._read(self.parts(), commits[-1]["schema"]) if commits else None

    def _read(self, parts: dict[str, str], schema: str) -> DataFrame:
        kind = StructType.fromJson(json.loads(schema))
        if not parts:
            return self.spark.createDataFrame([], kind)
        return self.spark.read.schema(kind).parquet(*parts.values())

    def _with_part(self, parts: dict[str, str], schema: str) -> DataFrame:
        name = F.regexp_extract("_metadata.file_path", f"/{PART}=([^/]*)/[^/]*$", 1)
        return self._read(parts, schema).withColumn(PART, name)

    def _placed(self, rows: DataFrame, parts: dict[str, str], schema: str) -> DataFrame:
        """``rows`` with the part that holds their key, or the one for new keys."""
        if not parts:
            return rows.withColumn(PART, self.part)
        homes = self._with_part(parts, schema).select(*self.keys, F.col(PART).alias("home"))
        wanted = rows.select(*self.keys).distinct()
        homes = homes.join(wanted, self.keys, "left_semi").groupBy(*self.keys).agg(F.min("home").alias("home"))
        return rows.join(homes, self.keys, "left").withColumn(PART, F.coalesce("home", self.part)).drop("home")

    def merge(self, rows: DataFrame, load_dates: list[str],
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``rows`` into the parts that hold their keys and record the commit; returns the state.

        ``combine(old, new)`` gets all rows of those parts and the new ones. It keeps their columns and
        decides which rows remain. Where there are no old rows, the new ones are stored as they are.
        """
        commits, parts = self.commits(), self.parts()
        schema = commits[-1]["schema"] if commits else rows.schema.json()
        sequence = commits[-1]["sequence"] + 1 if commits else 1
        placed = self._placed(rows, parts, schema)
        touched = {r[0] for r in placed.select(PART).distinct().collect()}  # at most one row per part
        path = f"{self.location}/state/v-{sequence:08d}-{uuid.uuid4().hex}"
        old = {p: parts[p] for p in touched & set(parts)}
        merged = combine(self._with_part(old, schema), placed) if old else placed
        if touched:
            # Large parts are written by several tasks, small ones by one.
            merged.hint("rebalance", F.col(PART)).write.partitionBy(PART).mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame(
            [(sequence, sorted(load_dates), {p: f"{path}/{PART}={p}" for p in sorted(touched)}, schema)],
            "sequence long, load_dates array<string>, parts map<string, string>, schema string")
        entry.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.log_path}/commit-{sequence:08d}-{uuid.uuid4().hex}")
        return self.state()


def pending_dates(source: DataFrame, applied: set[str]) -> list[str]:
    """Load dates present in ``source`` and not applied yet, ascending (a small list)."""
    dates = [r[0] for r in source.select("load_date").distinct().collect()]
    return sorted(d for d in dates if d is not None and d not in applied)
