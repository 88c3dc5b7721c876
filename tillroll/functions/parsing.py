"""Column expressions that type and clean the text of the sales feed.

Everything here returns a ``Column`` built from Spark's own functions, so typing runs inside
whole-stage code generation and never calls back into Python. Three profiles exist because the
three ways of loading the feed treat dirty text differently:

* tolerant: bad numbers and dates become NULL, text is untouched;
* strict: every value must type, anything else fails the job;
* stream: values are cleaned the way a per-message loader cleans them (whitespace stripped,
  numbers parsed as floating point and truncated, ids of 0 treated as missing).

The expressions never depend on the session's ANSI setting: they use ``try_cast`` and
``try_to_date``, which return NULL instead of failing in both modes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schema

# Java regular expressions. ``\z`` anchors the true end of the text (``$`` would also match
# before a trailing newline).
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"   # decimal number, optional exponent
PLAIN_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"             # sign, digits, optional fraction
INTEGER_TEXT = r"^[+-]?\d+\z"                                  # sign and digits only
SPECIAL_FLOAT_TEXT = r"(?i)^[+-]?(inf|infinity|nan)\z"         # spellings a float parser accepts
DATE_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"                        # month/day/4-digit year
DATE_FORMAT = "M/d/yyyy"

# Characters a per-message loader strips from both ends of a value: Python's str.strip() set,
# that is Unicode White_Space plus the ASCII file, group, record and unit separators.
PY_WHITESPACE = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])
# ASCII whitespace a numeric cast ignores around a number.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
STREAM_TEXT_MAX = 500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_space(c) -> Column:
    """Removes leading and trailing ASCII whitespace (space, tab, newline, CR, FF, VT)."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def strip_all_space(c) -> Column:
    """Removes leading and trailing whitespace the way Python's ``str.strip()`` does."""
    return F.trim(_col(c), F.lit(PY_WHITESPACE))


def _type_name(column: str) -> str:
    return schema.typed_type(column).simpleString()


def parse_date(c) -> Column:
    """Month/day/4-digit-year text with 1 or 2 digit month and day to a date; else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_TEXT), F.call_function("try_to_date", c, F.lit(DATE_FORMAT))
    ).cast("date")


# ---------------------------------------------------------------- tolerant profile

def tolerant_integer(c, type_name: str = "int") -> Column:
    """Optional sign, digits and optional fraction, truncated toward zero; else NULL.

    Surrounding whitespace is ignored. Exponents, junk, blanks and values beyond the type are NULL.
    """
    t = strip_ascii_space(c)
    whole = F.concat(
        F.regexp_extract(t, r"^([+-]?)", 1), F.lit("0"), F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    )
    return F.when(t.rlike(PLAIN_DECIMAL_TEXT), whole.try_cast(type_name)).cast(type_name)


def tolerant_decimal(c, precision: int, scale: int) -> Column:
    """Decimal number (optional exponent) rounded half away from zero; junk or overflow NULL."""
    t = strip_ascii_space(c)
    type_name = f"decimal({precision},{scale})"
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name)).cast(type_name)


def tolerant_value(column: str, c=None) -> Column:
    """Tolerant typing of one staging column by its declared warehouse type."""
    c = _col(column if c is None else c)
    if column in schema.ID_COLUMNS:
        return tolerant_integer(c, "bigint")
    if column in schema.INT_COLUMNS:
        return tolerant_integer(c, "int")
    if column in schema.DECIMAL_COLUMNS:
        return tolerant_decimal(c, *schema.DECIMAL_COLUMNS[column])
    if column in schema.DATE_COLUMNS:
        return parse_date(c)
    return c


# ---------------------------------------------------------------- strict profile

def strict_ok(column: str, c=None) -> Column:
    """True when a staging value types strictly (NULL and '' always do)."""
    c = _col(column if c is None else c)
    empty = c.isNull() | (c == "")
    if column in schema.ID_COLUMNS or column in schema.INT_COLUMNS:
        t = strip_ascii_space(c)
        return empty | (t.rlike(INTEGER_TEXT) & t.try_cast(_type_name(column)).isNotNull())
    if column in schema.DECIMAL_COLUMNS:
        t = strip_ascii_space(c)
        return empty | (t.rlike(DECIMAL_TEXT) & t.try_cast(_type_name(column)).isNotNull())
    if column in schema.DATE_COLUMNS:
        return empty | parse_date(c).isNotNull()
    return F.lit(True)


def strict_value(column: str, c=None) -> Column:
    """Strict typing of one staging column; an untypeable value raises an error when evaluated."""
    c = _col(column if c is None else c)
    if column not in schema.NUMERIC_COLUMNS and column not in schema.DATE_COLUMNS:
        return c
    type_name = _type_name(column)
    if column in schema.DATE_COLUMNS:
        value = parse_date(c)
    else:
        value = strip_ascii_space(c).try_cast(type_name)
    message = F.concat(
        F.lit(f"untypeable {column} value '"), F.coalesce(c, F.lit("")), F.lit("'")
    )
    return (
        F.when((c.isNull()) | (c == ""), F.lit(None).cast(type_name))
        .when(strict_ok(column, c), value)
        .otherwise(F.raise_error(message).cast(type_name))
    )


# ---------------------------------------------------------------- stream profile
#
# The stream profile works on text already stripped with ``strip_all_space`` (see
# ``plans.profiles.stream_clean``), so the stripping runs once per value however often the
# stripped text is used.

def stream_text(t, limit: int = STREAM_TEXT_MAX) -> Column:
    """Stripped text cut to ``limit`` characters, empty as NULL."""
    s = F.substring(_col(t), 1, limit)
    return F.when(s != "", s)


def stream_float(t) -> Column:
    """Stripped text parsed as a double the way a float parser reads it; junk is NULL.

    Accepts decimal numbers with an optional exponent and the spellings inf, infinity and nan.
    """
    t = _col(t)
    ok = t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_FLOAT_TEXT)
    return F.when(ok, t.try_cast("double"))


def stream_number(column: str, t, d) -> tuple[Column, Column]:
    """(value, violation) of a numeric column from its stripped text ``t`` and parsed double ``d``.

    Integers are truncated toward zero; ``nan`` is NULL; infinities and values beyond the column
    type are NULL and flagged as a domain violation. Ids of 0 are missing. Decimals round half
    away from zero to their scale.
    """
    t, d = _col(t), _col(d)
    type_name = _type_name(column)
    finite = d.isNotNull() & ~F.isnan(d) & ~d.isin(float("inf"), float("-inf"))
    if column in schema.DECIMAL_COLUMNS:
        value = F.when(finite, t.try_cast(type_name))
    elif column in schema.ID_COLUMNS:  # a double would round ids beyond 2**53
        value = F.when(finite, t.try_cast("decimal(38,18)").try_cast(type_name))
    else:
        value = F.when(finite, d.try_cast(type_name))
    violation = d.isNotNull() & ~F.isnan(d) & (~finite | value.isNull())
    if column in schema.ID_COLUMNS:
        value = F.when(value != 0, value)
    return value.cast(type_name), F.coalesce(violation, F.lit(False))


def stream_value(column: str, t, d=None) -> tuple[Column, Column]:
    """(value, violation) of one column under the stream profile, from its stripped text."""
    if column in schema.NUMERIC_COLUMNS:
        return stream_number(column, t, d)
    if column in schema.DATE_COLUMNS:
        return parse_date(t), F.lit(False)
    value = stream_text(t)
    limit = schema.text_limit(column)
    if limit is None or limit >= STREAM_TEXT_MAX:
        return value, F.lit(False)
    return value, F.coalesce(F.length(value) > limit, F.lit(False))


# ---------------------------------------------------------------- arrival order

FILE_NUMBER_TEXT = r"\((\d+)\)\.csv\z"


def file_number(load_file="load_file") -> Column:
    """Position of a feed file in load order: 0 for 'MOCK_DATA.csv', k for 'MOCK_DATA (k).csv'."""
    f = _col(load_file)
    return F.coalesce(
        F.regexp_extract(f, FILE_NUMBER_TEXT, 1).try_cast("int"), F.lit(0)
    )


def batch_arrival_order() -> list[Column]:
    """Sort keys that put staged feed rows in arrival order: file number, file, line."""
    return [file_number().asc(), F.col("load_file").asc(), F.col("load_line").asc()]
