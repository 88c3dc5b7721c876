"""Relational building blocks of the warehouse loads and reports.

All are plain DataFrame transformations: filters that push down to the scan, shuffles only on the
keys that need them, and aggregations that combine map-side before shuffling so a hot key (one
product in a tenth of all sales, say) never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_key(df: DataFrame, column: str) -> DataFrame:
    """Rows whose key is neither NULL nor '' (no trimming: '  ' is a key)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))


def first_per_key(df: DataFrame, keys: list, order: list[Column]) -> DataFrame:
    """One whole row per key: the first in ``order``. NULL keys form a group of their own.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task keeps
    only its first row per key before anything moves.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn("_tr_rank", F.row_number().over(w)).where("_tr_rank = 1").drop("_tr_rank")


def null_safe_condition(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition where NULL equals NULL on every column."""
    return reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns]
    )


def unique_lookup(dim: DataFrame, natural: list[str], key: str) -> DataFrame:
    """(natural key..., surrogate key) with one row per natural key: the smallest surrogate.

    A dimension exported without constraint checks may hold one natural key under several ids;
    taking one keeps every lookup from multiplying facts.
    """
    return dim.groupBy(*natural).agg(F.min(key).alias(key))


def lookup_key(df: DataFrame, dim: DataFrame, natural: list[str], key: str,
               blank_safe: bool = False) -> DataFrame:
    """Left join fetching ``key`` by exact natural-key equality; a NULL part never matches.

    With ``blank_safe`` a NULL and an empty last part compare equal on both sides (a missing city
    and a blank city are one city).
    """
    lookup = unique_lookup(dim, natural, key)
    if blank_safe:
        last = natural[-1]
        probe = "_tr_" + last
        lookup = (
            lookup.withColumn(probe, F.coalesce(F.col(last), F.lit("")))
            .groupBy(*natural[:-1], probe).agg(F.min(key).alias(key))
        )
        joined = df.withColumn(probe, F.coalesce(F.col(last), F.lit(""))).join(
            lookup, [*natural[:-1], probe], "left"
        )
        return joined.drop(probe)
    return df.join(lookup, natural, "left")


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose key is not yet in ``existing``; NULL key parts compare equal."""
    present = existing.select(*keys).distinct()
    return incoming.join(present, null_safe_condition(incoming, present, keys), "left_anti")


def top_k(df: DataFrame, measure: str, k: int, tie_key: str, descending: bool = True,
          nulls_last_tie: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``measure``; NULL measures last, ties by key."""
    m = F.col(measure)
    primary = m.desc_nulls_last() if descending else m.asc_nulls_last()
    tie = F.col(tie_key).asc_nulls_last() if nulls_last_tie else F.col(tie_key).asc()
    return df.orderBy(primary, tie).limit(k)


def money(c) -> Column:
    """An exact decimal sum returned as double, the report type of money."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def mean_of(total: str, count: str) -> Column:
    """total / count as double; NULL when count is 0."""
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
