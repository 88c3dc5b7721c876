"""Typing rules checked against direct Python statements of them on many random strings."""

from __future__ import annotations

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from tillroll.functions import parsing

ALPHABET = ["0", "1", "2", "5", "7", "9", ".", "-", "+", "e", "E", " ", "\t", "x", "in", "f",
            "na", "n"]


def _samples(n=3000, seed=7):
    rng = random.Random(seed)
    out = ["", " ", "0", "-0", ".", "1e3", "3.7", "-3.7", "12.0", "2.675", "99.995", "inf",
           "nan", "-inf", "1e400", "3000000000", "2147483647", "-2147483648", "2147483648"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 8))))
    return out


def tolerant_int(text, bits=32):
    t = text.strip(" \t\n\x0b\x0c\r")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = re.match(r"[+-]?(\d*)", t).group(1) or "0"
    value = sign * int(digits)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def tolerant_decimal(text, precision=10, scale=2):
    t = text.strip(" \t\n\x0b\x0c\r")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def stream_int(text, bits=32):
    """A per-message loader's integer: float parse, truncate; (value, violation)."""
    t = text.strip()
    if not (re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t)
            or re.fullmatch(r"(?i)[+-]?(inf|infinity|nan)", t)):
        return None, False
    d = float(t)
    if math.isnan(d):
        return None, False
    if math.isinf(d):
        return None, True
    value = int(d)
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        return None, True
    return value, False


def test_tolerant_rules_match_python(spark):
    texts = _samples()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", parsing.tolerant_integer("s", "int").alias("i"),
        parsing.tolerant_decimal("s", 10, 2).alias("d"),
    ).collect()
    for r in rows:
        assert r["i"] == tolerant_int(r["s"]), r["s"]
        assert r["d"] == tolerant_decimal(r["s"]), r["s"]


def test_stream_integer_rule_matches_python(spark):
    texts = _samples(seed=11)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    stripped = df.select("s", parsing.strip_all_space("s").alias("t"))
    parsed = stripped.select("s", "t", parsing.stream_float("t").alias("d"))
    value, bad = parsing.stream_number("sale_quantity", F.col("t"), F.col("d"))
    rows = parsed.select("s", value.alias("v"), bad.alias("bad")).collect()
    for r in rows:
        assert (r["v"], r["bad"]) == stream_int(r["s"]), r["s"]
