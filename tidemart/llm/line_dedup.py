"""Removal of lines that a host repeats on many of its pages.

A line is boilerplate on a host when the share of the host's pages that contain it exceeds a ratio.
The same line may be boilerplate on one host and content on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.frames import free_names, read_table, stored

# Headers and footers stand on about a tenth of a host's pages or more, other lines on less than a twentieth.
MAX_SHARE = 0.06
# Two pages may be versions of one text; what a third one repeats belongs to the host.
MIN_PAGES = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, text: str = "text", host: str = "source",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host with boilerplate: ``host`` and ``line_keys``, the 64-bit keys of its boilerplate lines.

    A page counts once for each distinct line, surrounding blanks ignored; blank lines never count.
    A line needs ``min_pages`` pages besides its share: on a host of up to ``min_pages / max_share`` pages (50 by
    default) this decides, on larger ones the share. So two versions of a text on a small host keep their lines.
    The keys of a host number at most its mean distinct lines a page divided by ``max_share``.
    """
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    keys = F.array_distinct(F.transform(lines, _line_key))
    pages = docs.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_pages"))
    counts = (docs.select(F.col(host).alias("line_host"), F.explode(keys).alias("line_key"))
              .groupBy("line_host", "line_key").agg(F.count("*").alias("n_with_line"))
              .where(F.col("n_with_line") >= min_pages))
    return (counts.join(pages, F.col("line_host").eqNullSafe(F.col("host")))
            .where(F.col("n_with_line") > max_share * F.col("n_pages"))
            .groupBy("host").agg(F.collect_set("line_key").alias("line_keys")))


def drop_boilerplate_lines(docs: DataFrame, text: str = "text", host: str = "source",
                           max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES,
                           counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each host cut out of ``text``.

    All rows and columns stay, also repeated rows. A null text stays null; a text made only of
    boilerplate becomes empty. Texts count whole, however long; rows without a host form one host of their own. ``counts`` names two
    more columns for the lines of the text and those dropped, replacing columns of these names.
    The boilerplate keys are stored first, so that Spark knows their size and shuffles the texts
    only when the keys are too many to broadcast.
    """
    host_name, keys_name, lines_name, kept_name = free_names(docs, "_host", "_keys", "_lines", "_kept")
    found = stored(boilerplate_lines(docs, text, host, max_share, min_pages), "boilerplate").select(
        F.col("host").alias(host_name), F.col("line_keys").alias(keys_name))
    joined = docs.join(found, F.col(host).eqNullSafe(F.col(host_name)), "left")
    lines, keys = F.col(lines_name), F.col(keys_name)
    kept = F.when(keys.isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(keys, _line_key(x))))
    marked = (joined.withColumn(lines_name, F.split(F.col(text), "\n"))
              .withColumn(kept_name, kept))
    out = {text: F.array_join(kept_name, "\n")}
    if counts:
        n_lines, n_dropped = F.size(lines_name), F.size(lines_name) - F.size(kept_name)
        has_text = F.col(text).isNotNull()
        out |= {counts[0]: F.when(has_text, n_lines).otherwise(0),
                counts[1]: F.when(has_text, n_dropped).otherwise(0)}
    return marked.withColumns(out).drop(host_name, keys_name, lines_name, kept_name)


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, with line counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, counts=("n_lines", "n_dropped"))
