"""CSV exports: scanning, header checks, profiling and the category seed.

One set of options is used everywhere, so validation, profiling and loading always agree on
what a record is: a header row, ``"`` as quote and as escape (inner quotes doubled), quoted
line breaks inside a value (``multiLine``), and FAILFAST so a ragged record fails the read
instead of being padded. Every value is read as text; nothing is trimmed. An empty unquoted
field is NULL while a quoted empty field stays the empty string. Invalid UTF-8 bytes are
replaced by U+FFFD by the decoder, so such records load rather than fail.

A multi-line CSV file cannot be split between tasks; exports arrive as many files (one or more
per dataset and day), and files are read in parallel. Each file is read by its own header: files
may list the same columns in different orders and end records in LF or CR LF.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tidemart.functions.text import blanks_to_null, normalize_name

# Marker for an empty unquoted field; it keeps NULL apart from a quoted empty string.
NULL_MARKER = "\u0000"


class MixedColumns(ValueError):
    """Raised when the files of one export do not hold the same columns."""


def csv_options(sep: str = ",", encoding: str = "UTF-8", line_end: str = "\n") -> dict[str, str]:
    """Reader options. Pinning the record end keeps CR and CR LF inside quoted values exactly as
    written; with separator detection the parser would rewrite them as LF."""
    return {"sep": sep, "encoding": encoding, "quote": '"', "escape": '"',
            "multiLine": "true", "mode": "FAILFAST", "nullValue": NULL_MARKER,
            "lineSep": line_end,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class ExportFiles:
    """Files of an export that start with the same line."""

    paths: list[str]
    header: list[str]
    line_end: str


def export_files(spark: SparkSession, path: str | list[str], sep: str = ",",
                 encoding: str = "UTF-8") -> list[ExportFiles]:
    """The files of one or more exports by their first line, empty ones left out."""
    lines = spark.read.option("lineSep", "\n").text(path)
    names = lines.inputFiles()
    if len(names) == 1:
        firsts = [(names[0], r.value) for r in lines.limit(1).collect()]
    else:
        firsts = (lines.where("_metadata.file_block_start = 0")
                  .select(F.input_file_name().alias("file"), "value",
                          F.monotonically_increasing_id().alias("place"))
                  .groupBy("file").agg(F.min_by("value", "place")).collect())
    groups: dict[str, list[str]] = {}
    for name, line in sorted(firsts):
        groups.setdefault(line, []).append(name)
    found = []
    for line, paths in groups.items():
        # A line break within quotes belongs to a column name and does not end the record.
        line_end = "\r\n" if line.endswith("\r") and line.count('"') % 2 == 0 else "\n"
        record = (spark.read.options(**csv_options(sep, encoding, line_end))
                  .option("header", "false").csv(paths[0]).limit(1).collect())
        header = ["" if v is None else v for v in record[0]] if record else []
        found.append(ExportFiles(paths, header, line_end))
    return found


def read_header(spark: SparkSession, path: str, sep: str = ",",
                encoding: str = "UTF-8") -> list[str] | None:
    """The header fields as written (duplicates kept), or None for an empty export."""
    files = export_files(spark, path, sep, encoding)
    return files[0].header if files else None


def scan_files(spark: SparkSession, files: ExportFiles, sep: str = ",",
               encoding: str = "UTF-8") -> DataFrame:
    """The records of files with one header as ``_c0``, ``_c1``, ... in the order of the files' columns."""
    schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(files.header))])
    return (spark.read.options(**csv_options(sep, encoding, files.line_end))
            .option("header", "true").option("enforceSchema", "true").schema(schema).csv(files.paths))


def scan_csv(spark: SparkSession, path: str, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """All-text table of the export's records, columns named by the header as written.

    Columns of several files are matched by name, in the order of the first file. The schema is
    given explicitly (every column a string), so nothing is inferred.
    """
    files = export_files(spark, path, sep, encoding)
    if not files:
        raise ValueError(f"{path} is empty: no header")
    names, parts = files[0].header, []
    for same in files:
        if sorted(same.header) != sorted(names):
            raise MixedColumns(f"{same.paths[0]} has columns {same.header}; others have {names}")
        df = scan_files(spark, same, sep, encoding)
        order = range(len(names)) if same.header == names else map(same.header.index, names)
        parts.append(df.select(*(f"_c{i}" for i in order)).toDF(*names))
    return reduce(DataFrame.union, parts)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to safe lower-case names (see :func:`normalize_name`)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def normalize_name_list(names: DataFrame, column: str = "original") -> DataFrame:
    """For a table of header names: original and normalized, computed by Spark."""
    from tidemart.functions.text import normalize_name_col
    return names.select(column).distinct().select(
        F.col(column).alias("original"), normalize_name_col(column).alias("normalized"))


# Columns each export must carry (compared after normalisation).
REQUIRED_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"],
    "customers": ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
    "products": ["product_id", "product_category_name"],
    "sellers": ["seller_id", "seller_city", "seller_state"],
    "order_payments": ["order_id", "payment_type", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score"],
}

CONTRACT_RULES = ["missing_file", "no_header", "empty_column_name", "duplicate_columns",
                  "missing_required_columns", "no_records"]


def header_fault(header: list[str] | None, required: list[str]) -> str | None:
    """The first rule that a header breaks, if any."""
    if header is None:
        return "no_header"
    names = [normalize_name(h) for h in header]
    if any(n == "" for n in names):
        return "empty_column_name"
    if len(set(names)) != len(names):
        return "duplicate_columns"
    if any(r not in set(names) for r in required):
        return "missing_required_columns"
    return None


def check_export(spark: SparkSession, path: str, required: list[str], sep: str = ",",
                 encoding: str = "UTF-8") -> str:
    """``pass`` or the first failing rule, in the order of :data:`CONTRACT_RULES`."""
    try:
        header = read_header(spark, path, sep, encoding)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return "missing_file"
        raise
    fault = header_fault(header, required)
    if fault:
        return fault
    if scan_csv(spark, path, sep, encoding).isEmpty():
        return "no_records"
    return "pass"


def validate_exports(spark: SparkSession, exports: dict[str, str],
                     required: dict[str, list[str]] | None = None, sep: str = ",",
                     encoding: str = "UTF-8") -> DataFrame:
    """One row per dataset: dataset and status (``pass`` or the first failing rule)."""
    rules = required or REQUIRED_COLUMNS
    rows = [(name, check_export(spark, path, rules.get(name, []), sep, encoding))
            for name, path in exports.items()]
    return spark.createDataFrame(rows, "dataset string, status string")


def profile_exports(spark: SparkSession, exports: dict[str, str], sep: str = ",",
                    encoding: str = "UTF-8") -> DataFrame:
    """One row per dataset: column count, record count (quoted line breaks do not end a
    record; the header is not counted) and the header names joined with commas."""
    parts = []
    for name, path in exports.items():
        header = read_header(spark, path, sep, encoding) or []
        records = scan_csv(spark, path, sep, encoding) if header else None
        count = (records.agg(F.count(F.lit(1)).alias("record_count")) if records is not None
                 else spark.createDataFrame([(0,)], "record_count long"))
        parts.append(count.select(F.lit(name).alias("dataset"),
                                  F.lit(len(header)).cast("int").alias("column_count"),
                                  F.col("record_count").cast("bigint"),
                                  F.lit(",".join(header)).alias("headers")))
    return reduce(DataFrame.unionByName, parts)


def read_export(spark: SparkSession, path: str, sep: str = ",",
                encoding: str = "UTF-8") -> DataFrame:
    """An export as loaded into a raw table: normalized names, blanks as NULL, all text."""
    return blanks_to_null(normalize_columns(scan_csv(spark, path, sep, encoding)))


def load_seed(spark: SparkSession, path: str, namespace: str, name: str,
              location: str) -> DataFrame:
    """Load the category lookup (its file starts with a byte-order mark, which the decoder
    drops) and store it as a table; returns the stored table."""
    from tidemart.sources.warehouse import replace_table
    seed = scan_csv(spark, path)
    return replace_table(spark, seed, namespace, name, location)
