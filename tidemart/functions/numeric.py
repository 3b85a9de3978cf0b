"""Exact decimal arithmetic for averages and ratios.

A decimal division in Spark is rounded to the result type's scale before an outer ``round`` is
applied, which can round twice on very large groups. These helpers work on integer hundredths
instead, so an average is the exact quotient rounded half up (away from zero) to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, as ``decimal(38,scale)``.

    NULL when either side is NULL or the denominator is zero. The numerator may be an integer or
    a decimal with at most ``scale`` places.
    """
    factor = 10 ** scale
    units = (numerator.cast(f"decimal(38,{scale})") * F.lit(factor)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    # floor((2|u| + d) / 2d) without an inexact division: subtract the remainder first.
    top = (F.abs(units) * 2 + den).cast("decimal(38,0)")
    bottom = (den * 2).cast("decimal(38,0)")
    rounded = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return F.when(den != 0, (signed / F.lit(factor)).cast(f"decimal(38,{scale})"))
