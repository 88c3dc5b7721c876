"""Typing the staged text feed under each load profile.

``type_tolerant`` and ``type_strict`` keep one row per staged row with the warehouse types;
``clean_stream`` applies the per-message cleaning and admission rules of the streaming load to a
staged feed, so the batch and streaming paths can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import parsing


class StrictTypingError(ValueError):
    """A staged value does not type under the strict profile; nothing was written."""


def type_tolerant(staging: DataFrame) -> DataFrame:
    """Tolerant typing: bad numbers and dates are NULL, text untouched."""
    return staging.select(
        "load_file", "load_line",
        *[parsing.tolerant_value(c).alias(c) for c in schema.STAGING_COLUMNS],
    )


def strict_violations(staging: DataFrame) -> DataFrame:
    """Staged rows with at least one value that does not type strictly, and which columns."""
    checked = [c for c in schema.STAGING_COLUMNS if c in schema.NUMERIC_COLUMNS
               or c in schema.DATE_COLUMNS]
    bad = F.filter(
        F.array(*[F.when(~parsing.strict_ok(c), F.lit(c)) for c in checked]),
        lambda x: x.isNotNull(),
    )
    return (
        staging.select("load_file", "load_line", bad.alias("columns"))
        .where(F.size("columns") > 0)
    )


def validate_strict(staging: DataFrame) -> None:
    """Raises StrictTypingError naming the first bad value found; returns when all values type."""
    first = strict_violations(staging).limit(1).collect()
    if first:
        row = first[0]
        raise StrictTypingError(
            f"{row['load_file']} line {row['load_line']}: untypeable value in "
            + ", ".join(row["columns"])
        )


def type_strict(staging: DataFrame, validate: bool = True) -> DataFrame:
    """Strict typing; with ``validate`` the whole feed is checked before anything is returned.

    The returned expressions also raise on an untypeable value, so a feed that changes between
    the check and the use still cannot load a partial result.
    """
    if validate:
        validate_strict(staging)
    return staging.select(
        "load_file", "load_line",
        *[parsing.strict_value(c).alias(c) for c in schema.STAGING_COLUMNS],
    )


def stream_clean(df: DataFrame, value_of, keep: list[str]) -> DataFrame:
    """``keep`` columns, the 50 stream-cleaned fields and ``_tr_bad`` (any domain violation).

    ``value_of(name)`` gives the raw text column of one field (a staged column or a field decoded
    from a message). The work runs as three projections: strip every value once, parse the
    numeric ones once, then derive values and violation flags, which keeps each generated
    expression small.
    """
    fields = [c for c in schema.STAGING_COLUMNS if c != "id"]
    stripped = df.select(
        *keep, value_of("id").alias("id"),
        *[parsing.strip_all_space(value_of(c)).alias(f"_t_{c}") for c in fields],
    )
    numeric = [c for c in fields if c in schema.NUMERIC_COLUMNS]
    parsed = stripped.select(
        "*", *[parsing.stream_float(f"_t_{c}").alias(f"_d_{c}") for c in numeric]
    )
    values, violations = [], []
    for c in fields:
        d = f"_d_{c}" if c in schema.NUMERIC_COLUMNS else None
        value, violation = parsing.stream_value(c, f"_t_{c}", d)
        values.append(value.alias(c))
        violations.append(violation)
    out = parsed.select(
        *keep, *values, F.array_contains(F.array(*violations), True).alias("_tr_bad"),
        "id",
    )
    return out.select(*keep, *schema.STAGING_COLUMNS, "_tr_bad")


def admission_reason(product_id: Column, sale_date: Column, any_violation: Column) -> Column:
    """Reason a cleaned record is rejected, NULL when it is accepted."""
    return (
        F.when(product_id.isNull() | sale_date.isNull(), F.lit("missing_product_or_date"))
        .when(any_violation, F.lit("domain_violation"))
    )


def clean_stream(staging: DataFrame) -> DataFrame:
    """The streaming profile's cleaning and admission applied to every staged row."""
    cleaned = stream_clean(staging, lambda c: F.col(c), ["load_file", "load_line"])
    reason = admission_reason(F.col("sale_product_id"), F.col("sale_date"), F.col("_tr_bad"))
    return (
        cleaned.withColumn("reason", reason)
        .withColumn("admitted", F.col("reason").isNull())
        .select("load_file", "load_line", *schema.STAGING_COLUMNS, "admitted", "reason")
    )
