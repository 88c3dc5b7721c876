"""Surrogate keys: gapless numbering of rows in a global order.

``row_number().over(Window.orderBy(...))`` moves every row into one partition. Instead the rows are
range-partitioned and sorted on the order, each row takes its position inside its partition, and the per-partition row counts (one
small row per partition) give each partition's offset. The ranged rows are checkpointed first, so
both the counting pass and the numbering pass read the same partitions even if an executor is lost
in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id() keeps the row position in the low 33 bits


def _order_columns(order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def dense_keys(
    df: DataFrame,
    order,
    key: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``key`` numbering the rows start+1, start+2, ... in ``order``.

    ``order`` lists column names (ascending, NULLs first) or sort expressions. Rows that tie on the
    order receive consecutive numbers in an unspecified order among themselves, so the order should
    be unique up to identical rows. ``start`` may be a literal or a scalar column, such as the
    current maximum key of a table being appended to.
    """
    sort = _order_columns(order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, n), *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_tr_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_tr_pos", _POSITION_BITS)
    offsets = (
        ranged.groupBy(part.alias("_tr_part"))
        .agg(F.count(F.lit(1)).alias("_tr_rows"))
        .withColumn(
            "_tr_offset",
            F.coalesce(
                F.sum("_tr_rows").over(
                    Window.orderBy("_tr_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_tr_part", "_tr_offset")
    )
    local = F.col("_tr_pos") - F.shiftleft(F.col("_tr_part"), _POSITION_BITS)
    # One offset row per range partition: a bounded, broadcast-sized table.
    return (
        ranged.withColumn("_tr_part", part)
        .join(F.broadcast(offsets), "_tr_part")
        .withColumn(key, (start_col + F.col("_tr_offset") + local + 1).cast("bigint"))
        .drop("_tr_pos", "_tr_part", "_tr_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` in ``df``, 0 when empty (one aggregate row to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)
