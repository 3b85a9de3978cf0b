"""Column functions against plain-Python brute force on small made-up values."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tidemart.functions import (blank_to_null, hash_key, normalize_name, normalize_name_col,
                                ratio_half_up, utf8_prefix)


def _prefix(text: str, width: int) -> str:
    out = ""
    for ch in text:
        if len((out + ch).encode("utf-8")) > width:
            break
        out += ch
    return out


def test_utf8_prefix_matches_brute_force(spark):
    values = ["", "abc", "aé€😀" * 3, "€€€", "x" * 10, "ü\r\nü", "�x", " lead", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for width in [1, 2, 3, 4, 5, 7, 10]:
        got = [r[0] for r in df.select(utf8_prefix("s", width)).collect()]
        assert got == [None if v is None else _prefix(v, width) for v in values], width


def test_blank_to_null(spark):
    values = ["", "   ", "\t\r\n ", " x ", "a", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == [None, None, None, " x ", "a", None]


def test_normalize_name_rules_and_idempotence(spark):
    cases = {"Order ID": "order_id", "order-id": "order_id", "2nd Col": "col_2nd_col",
             "!!!": "", "Preço (R$)": "pre_o_r", "  price  ": "price", "__a__b__": "a_b"}
    for raw, want in cases.items():
        assert normalize_name(raw) == want
        assert normalize_name(normalize_name(raw)) == normalize_name(raw)
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    got = {r[0]: r[1] for r in df.select("n", normalize_name_col("n")).collect()}
    assert got == cases


def test_ratio_half_up_matches_decimal(spark):
    pairs = [(Decimal("49.01"), 2), (Decimal("14.00"), 3), (Decimal("-5.005"), 1),
             (Decimal("10"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2),
             (Decimal("123456789012.35"), 7), (None, 2), (Decimal("1.00"), 0)]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(20,3), d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    want = []
    for n, d in pairs:
        if n is None or d == 0:
            want.append(None)
            continue
        n2 = n.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n.as_tuple().exponent < -2 else n
        q = (abs(n2) / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(q if n2 >= 0 else -q)
    assert got == want


def test_hash_key_propagates_null(spark):
    df = spark.createDataFrame([("o1", 1), ("o1", None), (None, 2)], "a string, b int")
    got = [r[0] for r in df.select(hash_key("a", "b")).collect()]
    assert got[0] == hashlib.md5(b"o1-1").hexdigest()
    assert got[1] is None and got[2] is None
