"""Data-quality checks: the constraints a relational warehouse enforces on write, run as jobs.

Parquet enforces no keys or domains, so each check returns the rows that break one; an empty
result means the constraint holds. Checks aggregate before they join, so a value held by millions
of rows costs one row after the map-side combine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import parsing

# Declared keys of the warehouse tables: primary keys and unique natural keys.
UNIQUE_KEYS = [
    ("dim_supplier", ["supplier_id"]),
    ("dim_supplier", ["supplier_name", "supplier_city"]),
    ("dim_customer", ["customer_id"]),
    ("dim_seller", ["seller_id"]),
    ("dim_product", ["product_id"]),
    ("dim_store", ["store_id"]),
    ("dim_store", ["store_name", "store_city"]),
    ("dim_date", ["date_id"]),
    ("dim_date", ["full_date"]),
    ("fact_sales", ["sale_id"]),
]

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part never violate."""
    filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(filled).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "row_count",
        )
    )


def check_unique_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """All declared primary and unique keys of the warehouse."""
    return _union([check_unique(wh[t], t, keys) for t, keys in UNIQUE_KEYS])


def check_reference(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                    name: str) -> DataFrame:
    """Non-NULL references without a parent member, with the number of child rows holding each."""
    held = (child.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")))
    members = parent.select(F.col(parent_column).alias(column))
    return held.join(members, column, "left_anti").select(
        F.lit(name).alias("reference"), F.col(column).cast("bigint").alias("key_value"),
        "row_count",
    )


def check_foreign_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """All declared references of the warehouse."""
    return _union([
        check_reference(wh[child], col, wh[parent], pcol, f"{child}.{col}")
        for child, col, parent, pcol in FOREIGN_KEYS
    ])


def domain_rule(column: str) -> Column | None:
    """The rule a staged text value breaks in its warehouse column, NULL when none."""
    c = F.col(column)
    present = c.isNotNull() & (c != "")
    if column in schema.DATE_COLUMNS:
        return F.when(present & parsing.parse_date(c).isNull(), F.lit("bad_date"))
    if column in schema.NUMERIC_COLUMNS:
        t = parsing.strip_ascii_space(c)
        type_name = schema.typed_type(column).simpleString()
        if column in schema.DECIMAL_COLUMNS:
            fits = t.try_cast(type_name).isNotNull()
        else:
            exact = t.try_cast("decimal(38,18)")
            whole = exact == F.floor(exact)
            fits = whole & exact.try_cast(type_name).isNotNull()
        return (
            F.when(present & ~t.rlike(parsing.DECIMAL_TEXT), F.lit("not_a_number"))
            .when(present & ~F.coalesce(fits, F.lit(False)), F.lit("out_of_range"))
        )
    limit = schema.text_limit(column)
    if limit is None:
        return None
    return F.when(F.length(c) > limit, F.lit("too_long"))


def check_domains(staging: DataFrame) -> DataFrame:
    """One row per staged (file, line, column) whose value breaks its warehouse domain.

    Rules: too_long, not_a_number, out_of_range and bad_date. NULL and '' never break a rule.
    """
    rules = [(c, domain_rule(c)) for c in schema.STAGING_COLUMNS if c != "id"]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), r.alias("rule")) for c, r in rules if r is not None
    ])
    broken = F.filter(cells, lambda x: x["rule"].isNotNull())
    return (
        staging.select("load_file", "load_line", F.explode(broken).alias("v"))
        .select("load_file", "load_line", "v.column_name", "v.rule")
        .distinct()
    )


def profile_columns(staging: DataFrame) -> DataFrame:
    """One row for each text column of the feed: gaps, padding, variety and the most common value.

    Values are taken as they are. Equal ones are counted before anything else, so a value that fills
    a column costs one row after the map-side combine. The first of equally common values in binary
    order is reported; a column without values has NULL for it and for ``longest``.
    """
    cells = F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in schema.STAGING_COLUMNS)))
    counted = (staging.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value")
               .agg(F.count("*").alias("rows")))
    value, rows = F.col("value"), F.col("rows")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))

    top = F.min(F.when(value.isNotNull(), F.struct((-rows).alias("falling"), "value")))
    columns = staging.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, schema.STAGING_COLUMNS))).alias("column_name"))
    return columns.join(counted, "column_name", "left").groupBy("column_name").agg(
        rows_where(value.isNull()).alias("null_count"),
        rows_where(value == "").alias("empty_count"),
        rows_where(value.rlike(r"\A[\x09-\x0D\x20]|[\x09-\x0D\x20]\z")).alias("padded_count"),
        F.count("value").alias("distinct_count"),
        top["value"].alias("top_value"),
        F.coalesce(-top["falling"], F.lit(0)).alias("top_count"),
        F.max(F.length("value")).alias("longest"))
