"""Warehouse rows created by one batch of accepted messages, set-based.

A per-message loader looks each member up and inserts it when absent. Here one batch of accepted
messages is handled at once with the same outcome as handling them one by one in arrival order:

* suppliers and stores: get-or-create on cleaned (name, city), NULL city equal to NULL city; a NULL
  name creates nothing; new members are numbered in order of their first message;
* products, customers, sellers: insert-if-absent by id; the first accepted message wins;
* dates: get-or-create on the sale date, numbered in order of first message;
* facts: one per accepted message, numbered in arrival order, keyed to the members above.

``existing`` holds the tables as committed before this batch; new keys continue above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.operators.keys import dense_keys, max_key
from tillroll.operators.relational import first_per_key, insert_if_absent
from tillroll.plans.warehouse import date_parts
from tillroll.streaming.decode import ARRIVAL_COLUMNS, arrival_order

Materialize = Callable[[str, DataFrame], DataFrame]


def _start(existing: DataFrame, key: str, start: int | None) -> int:
    return max_key(existing, key) if start is None else start


def _named(accepted: DataFrame, existing: DataFrame, name: str, city: str, attrs: list[str],
           key: str, start: int | None = None) -> DataFrame:
    rows = accepted.where(F.col(name).isNotNull()).select(*ARRIVAL_COLUMNS, *attrs)
    firsts = first_per_key(rows, [name, city], arrival_order())
    fresh = insert_if_absent(existing, firsts, [name, city])
    numbered = dense_keys(fresh, arrival_order(), key, start=_start(existing, key, start))
    return numbered.select(key, *attrs)


def _by_id(accepted: DataFrame, existing: DataFrame, source_id: str, key: str,
           attrs: list[str]) -> DataFrame:
    rows = accepted.where(F.col(source_id).isNotNull()).select(
        *ARRIVAL_COLUMNS, F.col(source_id).alias(key), *attrs)
    firsts = first_per_key(rows, [key], arrival_order())
    return insert_if_absent(existing, firsts, [key]).select(key, *attrs)


def _lookup_null_safe(df: DataFrame, dim: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Left join fetching ``key`` by natural key with NULL equal to NULL (smallest key wins)."""
    lookup = dim.groupBy(*natural).agg(F.min(key).alias(key))
    renamed = lookup.select(*[F.col(c).alias(f"_tr_{c}") for c in natural], key)
    cond = None
    for c in natural:
        part = df[c].eqNullSafe(renamed[f"_tr_{c}"])
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "left").drop(*[f"_tr_{c}" for c in natural])


def new_suppliers(accepted: DataFrame, existing: DataFrame, start: int | None = None) -> DataFrame:
    """Suppliers first named by this batch, keyed above ``start`` (default: the existing maximum)."""
    return _named(accepted, existing, "supplier_name", "supplier_city",
                  schema.SUPPLIER_ATTRS, "supplier_id", start)


def new_stores(accepted: DataFrame, existing: DataFrame, start: int | None = None) -> DataFrame:
    """Stores first named by this batch, keyed above ``start`` (default: the existing maximum)."""
    return _named(accepted, existing, "store_name", "store_city", schema.STORE_ATTRS, "store_id",
                  start)


def new_customers(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Customers first seen in this batch."""
    return _by_id(accepted, existing, "sale_customer_id", "customer_id", schema.CUSTOMER_ATTRS)


def new_sellers(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Sellers first seen in this batch."""
    return _by_id(accepted, existing, "sale_seller_id", "seller_id", schema.SELLER_ATTRS)


def new_products(accepted: DataFrame, existing: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products first seen in this batch, linked to the supplier of their first message.

    ``suppliers`` must include this batch's new suppliers. Members never have a NULL name, so a
    message without a supplier name links to none.
    """
    products = _by_id(accepted, existing, "sale_product_id", "product_id",
                      schema.PRODUCT_ATTRS + ["supplier_name", "supplier_city"])
    linked = _lookup_null_safe(products, suppliers, ["supplier_name", "supplier_city"],
                               "supplier_id")
    return linked.select("product_id", *schema.PRODUCT_ATTRS, "supplier_id")


def new_dates(accepted: DataFrame, existing: DataFrame, start: int | None = None) -> DataFrame:
    """Sale dates first seen in this batch, keyed in order of their first message."""
    rows = accepted.select(*ARRIVAL_COLUMNS, F.col("sale_date").alias("full_date"))
    firsts = first_per_key(rows, ["full_date"], arrival_order())
    fresh = insert_if_absent(existing, firsts, ["full_date"])
    numbered = dense_keys(fresh, arrival_order(), "date_id",
                          start=_start(existing, "date_id", start))
    return date_parts(numbered).select("date_id", "full_date", *schema.DATE_PARTS)


def new_facts(accepted: DataFrame, existing: DataFrame, stores: DataFrame,
              dates: DataFrame, start: int | None = None) -> DataFrame:
    """One fact per accepted message, numbered in arrival order above the existing facts.

    ``stores`` and ``dates`` must include this batch's new members. ``start`` (the largest
    existing sale id) spares a scan of the fact table when the caller already knows it.
    """
    facts = accepted.select(*ARRIVAL_COLUMNS, "sale_customer_id", "sale_seller_id", "sale_product_id",
                            "store_name", "store_city", "sale_date", "sale_quantity", "sale_total_price")
    with_store = _lookup_null_safe(facts, stores, ["store_name", "store_city"], "store_id")
    with_date = with_store.join(
        dates.groupBy(F.col("full_date").alias("sale_date")).agg(F.min("date_id").alias("date_id")),
        "sale_date", "left")
    # Only keys and measures are sorted and numbered.
    keyed = with_date.select(
        *ARRIVAL_COLUMNS,
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id", "date_id", "sale_quantity", "sale_total_price")
    return dense_keys(keyed, arrival_order(), "sale_id", start=_start(existing, "sale_id", start)).select(
        "sale_id", *[c for c in keyed.columns if c not in ARRIVAL_COLUMNS])


def _with(existing: DataFrame, new: DataFrame) -> DataFrame:
    return existing.select(new.columns).unionByName(new)


GENERATED_KEYS = {"dim_supplier": "supplier_id", "dim_store": "store_id", "dim_date": "date_id",
                  "fact_sales": "sale_id"}


def new_rows(accepted: DataFrame, existing: dict[str, DataFrame],
             materialize: Materialize = lambda name, df: df,
             starts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """New rows of every warehouse table for one batch of accepted, stream-cleaned messages.

    ``materialize(table, rows)`` is called on each table's new rows in dependency order
    (suppliers before products, stores and dates before facts) and returns what later steps read,
    for instance the rows as written; by default the rows themselves. ``starts`` gives the largest
    existing generated key per table (see ``GENERATED_KEYS``); missing ones are computed.
    """
    starts = starts or {}
    out: dict[str, DataFrame] = {}
    out["dim_supplier"] = materialize(
        "dim_supplier", new_suppliers(accepted, existing["dim_supplier"],
                                      starts.get("dim_supplier")))
    out["dim_product"] = materialize("dim_product", new_products(
        accepted, existing["dim_product"], _with(existing["dim_supplier"], out["dim_supplier"])))
    out["dim_customer"] = materialize(
        "dim_customer", new_customers(accepted, existing["dim_customer"]))
    out["dim_seller"] = materialize("dim_seller", new_sellers(accepted, existing["dim_seller"]))
    out["dim_store"] = materialize("dim_store", new_stores(accepted, existing["dim_store"],
                                                           starts.get("dim_store")))
    out["dim_date"] = materialize("dim_date", new_dates(accepted, existing["dim_date"],
                                                        starts.get("dim_date")))
    out["fact_sales"] = materialize("fact_sales", new_facts(
        accepted, existing["fact_sales"], _with(existing["dim_store"], out["dim_store"]),
        _with(existing["dim_date"], out["dim_date"]), starts.get("fact_sales")))
    return out


def empty_warehouse(spark) -> dict[str, DataFrame]:
    """The seven tables with no rows, for a stream starting from nothing."""
    return {name: spark.createDataFrame([], schema.WAREHOUSE_SCHEMAS[name])
            for name in schema.WAREHOUSE_TABLES}
