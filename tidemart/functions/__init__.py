"""Column expressions shared by all layers: text clean-up, hashed keys, exact ratios."""

from tidemart.functions.keys import date_key, hash_key
from tidemart.functions.numeric import MONEY, TOTAL, ratio_half_up
from tidemart.functions.text import (
    blank_to_null,
    blanks_to_null,
    clean_lower,
    clean_upper,
    is_overlong,
    normalize_name,
    normalize_name_col,
    utf8_prefix,
)

__all__ = [
    "MONEY", "TOTAL", "blank_to_null", "blanks_to_null", "clean_lower", "clean_upper",
    "date_key", "hash_key", "is_overlong", "normalize_name", "normalize_name_col",
    "ratio_half_up", "utf8_prefix",
]
