"""Text column expressions used from ingestion to staging.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that count as blank: space, tab, carriage return, line feed.
BLANK_CHARS = " \t\r\n"


def blank_to_null(col: Column | str) -> Column:
    """NULL when the text is empty or holds only spaces, tabs, CR or LF; else unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("[^ \\t\\r\\n]"), c)


def blanks_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column (or the listed ones)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select([blank_to_null(F.col(c)).alias(c) if c in targets else F.col(c)
                      for c in df.columns])


def clean_lower(col: Column | str) -> Column:
    """Leading and trailing spaces removed, then lower-cased (Unicode rules)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def clean_upper(col: Column | str) -> Column:
    """Leading and trailing spaces removed, then upper-cased (Unicode rules)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


# Latin letters that Unicode takes apart into a letter and marks.
_ACCENTED = [chr(c) for block in (range(0xC0, 0x250), range(0x1E00, 0x1F00)) for c in block
             if len(unicodedata.normalize("NFD", chr(c))) > 1]


def without_accents(col: Column | str) -> Column:
    """Latin letters without their accents, whether these are part of the letter or marks after it."""
    c = F.col(col) if isinstance(col, str) else col
    plain = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
    return F.regexp_replace(F.translate(c, "".join(_ACCENTED), plain), "\\p{M}+", "")


def utf8_prefix(col: Column | str, max_bytes: int) -> Column:
    """The longest prefix of whole characters whose UTF-8 encoding fits ``max_bytes``.

    A byte cut that splits a character leaves an invalid tail; a UTF-8 character is at most four
    bytes long, so the first valid prefix among the cuts at n, n-1, n-2 and n-3 bytes is the
    answer. Values that already fit are returned unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = F.encode(c, "UTF-8")
    cuts = []
    for width in range(max_bytes, max(max_bytes - 4, 0), -1):
        piece = F.substring(raw, 1, width).cast("string")
        cuts.append(F.when(F.is_valid_utf8(piece), piece))
    if max_bytes < 4:
        cuts.append(F.lit(""))
    return F.when(F.octet_length(c) <= max_bytes, c).when(c.isNotNull(), F.coalesce(*cuts))


def is_overlong(col: Column | str, max_bytes: int) -> Column:
    """True when the value's UTF-8 encoding exceeds ``max_bytes``; False for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.octet_length(c) > max_bytes, F.lit(False))


_NOT_NAME_CHAR = re.compile(r"[^a-z0-9_]")
_UNDERSCORES = re.compile(r"_+")


def normalize_name(name: str) -> str:
    """Safe column name: trimmed, lower-cased, other characters to ``_``, runs collapsed,
    ``_`` stripped at both ends, and ``col_`` before a leading digit. Idempotent."""
    text = _NOT_NAME_CHAR.sub("_", name.strip().lower())
    text = _UNDERSCORES.sub("_", text).strip("_")
    if text[:1].isdigit():
        text = "col_" + text
    return text


def normalize_name_col(col: Column | str) -> Column:
    """:func:`normalize_name` as a Spark expression, for name lists held in a DataFrame."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.lower(F.btrim(c)), "[^a-z0-9_]", "_")
    text = F.regexp_replace(F.regexp_replace(text, "_+", "_"), "^_+|_+$", "")
    return F.when(text.rlike("^[0-9]"), F.concat(F.lit("col_"), text)).otherwise(text)
