"""Surrogate keys and integer date keys.

Keys are hashed in place rather than looked up, so building the fact never joins a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns joined by ``-``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: a NULL part must give a NULL key so that
    the not-NULL checks can see the broken key.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.md5(parts[0] if len(parts) == 1 else F.concat(*parts))


def date_key(col: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
