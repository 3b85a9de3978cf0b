"""Stored tables and views in the session catalog.

Tables are Parquet folders registered in the catalog as external tables, so a namespace maps to
shared storage. Replacing a table never rewrites it in place: the new contents are written to a
fresh folder first and the catalog entry is then pointed at it. If the write fails (a parse
error, a lost job) the old contents stay readable under the name, and readers never see a
half-written table. Old folders are left for a retention job; nothing here deletes data.

Tables made here carry a property that says so. A table of the same name without it belongs to
someone else and is never dropped, repointed or replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


OWNER_PROPERTY = "tidemart.owned"
# Most of what tables hold are hexadecimal keys, which this codec stores in half the bytes of the default one.
CODEC = "zstd"


class ForeignTable(ValueError):
    """Raised instead of replacing a table that this library did not create."""


class SchemaMismatch(ValueError):
    """Raised when an append brings a column set that differs from the table's."""


def qualified(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def _require_own(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether the table exists; raises :class:`ForeignTable` if it exists and is not ours."""
    if not table_exists(spark, namespace, name):
        return False
    properties = {r[0]: r[1] for r in
                  spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, name)}").collect()}
    if properties.get(OWNER_PROPERTY) != "true":
        raise ForeignTable(f"{namespace}.{name} exists and was not created by this library")
    return True


def _point_at(spark: SparkSession, namespace: str, name: str, path: str,
              fmt: str = "parquet") -> None:
    """Make the catalog entry an external table over ``path``; only metadata is replaced."""
    table = qualified(namespace, name)
    if _require_own(spark, namespace, name):
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{path}' "
              f"TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')")


def register_external(spark: SparkSession, namespace: str, name: str, path: str,
                      fmt: str = "parquet") -> DataFrame:
    """Register existing files as a catalog table (metadata only; the files stay as they are)."""
    ensure_namespace(spark, namespace)
    _point_at(spark, namespace, name, path, fmt)
    return spark.table(qualified(namespace, name))


def register_partitioned(spark: SparkSession, namespace: str, name: str, path: str, columns: list[str],
                         partition: str, values: list) -> DataFrame:
    """Register the folders ``<partition>=<value>`` of ``path``, all text, as a table of these ``columns``.

    Rows are neither copied nor read, and other folders there are no part of the table.
    """
    ensure_namespace(spark, namespace)
    table = qualified(namespace, name)
    if _require_own(spark, namespace, name):
        spark.sql(f"DROP TABLE {table}")
    fields = ", ".join(f"`{c}` STRING" for c in [*(c for c in columns if c != partition), partition])
    spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY (`{partition}`) "
              f"LOCATION '{path}' TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')")
    parts = " ".join(f"PARTITION (`{partition}` = '{v}') LOCATION '{path}/{partition}={v}'" for v in values)
    spark.sql(f"ALTER TABLE {table} ADD {parts}")
    return spark.table(table)


def _location(spark: SparkSession, namespace: str, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def register_columns(spark: SparkSession, namespace: str, name: str, path: str,
                     schema: StructType) -> DataFrame:
    """Register existing Parquet files as a table of the columns in ``schema``; they may hold more."""
    ensure_namespace(spark, namespace)
    table = qualified(namespace, name)
    if _require_own(spark, namespace, name):
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION '{path}' "
              f"TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')")
    return spark.table(table)


def partitioned_location(spark: SparkSession, namespace: str, name: str) -> tuple[str, str]:
    """The folder of a partitioned table of this library and its partition column."""
    if not _require_own(spark, namespace, name):
        raise ValueError(f"{namespace}.{name} does not exist")
    parts = [c.name for c in spark.catalog.listColumns(f"{namespace}.{name}") if c.isPartition]
    if len(parts) != 1:
        raise ValueError(f"{namespace}.{name} is not partitioned by one column")
    return _location(spark, namespace, name), parts[0]


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
                  location: str) -> DataFrame:
    """Create the namespace and table when missing and replace the table's contents in full.

    ``location`` is the shared folder that holds the table's data versions. Returns the stored
    table read back.
    """
    ensure_namespace(spark, namespace)
    exists = _require_own(spark, namespace, name)
    version = f"{location.rstrip('/')}/{namespace}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version, compression=CODEC)
    table = qualified(namespace, name)
    new_schema = spark.read.parquet(version).schema
    if exists and spark.table(table).schema == new_schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        _point_at(spark, namespace, name, version)
    return spark.table(table)


def append_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
                 location: str) -> DataFrame:
    """Append rows to a table, binding columns by name; create it when missing.

    An input whose column set differs from the table's is rejected before anything is written.
    """
    table = qualified(namespace, name)
    if not table_exists(spark, namespace, name):
        return replace_table(spark, df, namespace, name, location)
    current = spark.table(table)
    if sorted(c.lower() for c in df.columns) != sorted(c.lower() for c in current.columns):
        raise SchemaMismatch(f"{namespace}.{name} has columns {current.columns}; "
                             f"the input has {df.columns}")
    aligned = df.select(*current.columns)
    aligned.write.mode("append").parquet(_location(spark, namespace, name), compression=CODEC)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace a catalog view from SQL text; it is re-read from its inputs on use."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(namespace, name)} AS {select_sql}")
    return spark.table(qualified(namespace, name))


def read_stored(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    return spark.table(qualified(namespace, name))


def exists_any(spark: SparkSession, namespace: str, name: str) -> bool:
    """True when a table or view of that name is present."""
    try:
        return table_exists(spark, namespace, name)
    except AnalysisException:
        return False
