"""Building the star schema (six dimensions, one fact table) from a typed sales feed.

The builders take a typed feed (``plans.profiles``) with its ``load_file`` and ``load_line``
lineage and return DataFrames; the loads write them through a ``TableStore``.

Rules shared by all builders:

* arrival order is file number, file name, then line; the earliest row of a member gives all of
  its attributes, whole (never mixed across rows);
* members keyed by a source id (customer, seller, product) keep that id, including 0 and negative
  ids; members keyed by name and city (supplier, store) and dates get keys 1..N in natural order,
  NULL city first;
* one fact per feed row with a customer id, exact repeats included; store and date keys are looked
  up, and the amount is copied, never recomputed.

The strict profile counts a NULL and an empty city as the same city for stores and suppliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parsing import batch_arrival_order
from tillroll.operators.keys import dense_keys, max_key
from tillroll.operators.relational import (
    first_per_key, insert_if_absent, lookup_key, require_key,
)
from tillroll.plans import profiles
from tillroll.sources.store import APPEND, FULL, TableStore


def _city_key(city: str, merge_blank_city: bool):
    return F.coalesce(F.col(city), F.lit("")) if merge_blank_city else F.col(city)


def _named_candidates(typed: DataFrame, name: str, city: str, attrs: list[str],
                      merge_blank_city: bool) -> DataFrame:
    """One row per non-blank (name, city), whole from its first row in arrival order; no key."""
    rows = require_key(typed, name).select("load_file", "load_line", *attrs)
    return first_per_key(
        rows, [F.col(name), _city_key(city, merge_blank_city)], batch_arrival_order()
    ).select(*attrs)


def _number_named(members: DataFrame, name: str, city: str, attrs: list[str], key: str,
                  merge_blank_city: bool, start=0) -> DataFrame:
    """Keys start+1.. in (name, city) order, binary string order, NULL city first."""
    order = [F.col(name).asc(), _city_key(city, merge_blank_city).asc_nulls_first()]
    return dense_keys(members, order, key, start=start).select(key, *attrs)


def _named_members(typed: DataFrame, name: str, city: str, attrs: list[str], key: str,
                   merge_blank_city: bool, start=0) -> DataFrame:
    members = _named_candidates(typed, name, city, attrs, merge_blank_city)
    return _number_named(members, name, city, attrs, key, merge_blank_city, start)


def build_dim_supplier(typed: DataFrame, merge_blank_city: bool = False) -> DataFrame:
    """One member per non-blank supplier name and city, keyed 1..N by (name, city)."""
    return _named_members(typed, "supplier_name", "supplier_city", schema.SUPPLIER_ATTRS,
                          "supplier_id", merge_blank_city)


def build_dim_store(typed: DataFrame, merge_blank_city: bool = False) -> DataFrame:
    """One member per non-blank store name and city, keyed 1..N by (name, city)."""
    return _named_members(typed, "store_name", "store_city", schema.STORE_ATTRS,
                          "store_id", merge_blank_city)


def _id_members(typed: DataFrame, source_id: str, key: str, attrs: list[str]) -> DataFrame:
    rows = typed.where(F.col(source_id).isNotNull()).select(
        "load_file", "load_line", F.col(source_id).alias(key), *attrs
    )
    return first_per_key(rows, [key], batch_arrival_order()).select(key, *attrs)


def build_dim_customer(typed: DataFrame) -> DataFrame:
    """One member per customer id; the id's first row in arrival order gives the attributes."""
    return _id_members(typed, "sale_customer_id", "customer_id", schema.CUSTOMER_ATTRS)


def build_dim_seller(typed: DataFrame) -> DataFrame:
    """One member per seller id; the id's first row in arrival order gives the attributes."""
    return _id_members(typed, "sale_seller_id", "seller_id", schema.SELLER_ATTRS)


def build_dim_product(typed: DataFrame, suppliers: DataFrame,
                      merge_blank_city: bool = False) -> DataFrame:
    """One member per product id with the supplier key of its first row's supplier.

    A NULL supplier city never matches (unless ``merge_blank_city``), nor does a blank name.
    """
    members = _id_members(
        typed, "sale_product_id", "product_id",
        schema.PRODUCT_ATTRS + ["supplier_name", "supplier_city"],
    )
    linked = lookup_key(members, suppliers, ["supplier_name", "supplier_city"], "supplier_id",
                        blank_safe=merge_blank_city)
    return linked.select("product_id", *schema.PRODUCT_ATTRS, "supplier_id")


def date_parts(df: DataFrame, column: str = "full_date") -> DataFrame:
    """Adds day, month, year and quarter of a date column."""
    d = F.col(column)
    return (df.withColumn("day", F.dayofmonth(d)).withColumn("month", F.month(d))
            .withColumn("year", F.year(d)).withColumn("quarter", F.quarter(d)))


def observed_dates(typed: DataFrame) -> DataFrame:
    """Distinct parsed sale dates of the feed."""
    return (typed.where(F.col("sale_date").isNotNull())
            .select(F.col("sale_date").alias("full_date")).distinct())


def number_dates(dates: DataFrame, start=0) -> DataFrame:
    """Date members keyed start+1.. in date order, with their calendar parts."""
    numbered = dense_keys(dates, ["full_date"], "date_id", start=start)
    return date_parts(numbered).select("date_id", "full_date", *schema.DATE_PARTS)


def build_dim_date(typed: DataFrame, start=0) -> DataFrame:
    """One member per observed sale date, keyed 1..N in date order; no gaps filled."""
    return number_dates(observed_dates(typed), start)


def fact_rows(typed: DataFrame) -> DataFrame:
    """Feed rows that become facts (those with a customer id), with lookup and order columns."""
    return typed.where(F.col("sale_customer_id").isNotNull()).select(
        "load_file", "load_line",
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_name", "store_city", F.col("sale_date").alias("full_date"),
        "sale_quantity", "sale_total_price",
    )


def build_fact_sales(typed: DataFrame, stores: DataFrame, dates: DataFrame,
                     merge_blank_city: bool = False, start=0) -> DataFrame:
    """One fact per feed row with a customer id, numbered in arrival order after ``start``.

    Exact copies of a record share its file and line; a per-row tie column lets the range
    partitioning split even a very large group of copies across tasks. The tie is taken from the
    row's position in ``typed``, which should come straight from a scan or a cache so that a
    recomputation sees the same positions.
    """
    rows = fact_rows(typed).withColumn("_tr_tie", F.monotonically_increasing_id())
    rows = lookup_key(rows, stores, ["store_name", "store_city"], "store_id", blank_safe=merge_blank_city)
    rows = lookup_key(rows, dates, ["full_date"], "date_id")
    # Only keys and measures are sorted and numbered.
    rows = rows.select("load_file", "load_line", "_tr_tie", *[c for c in schema.FACT_COLUMNS if c != "sale_id"])
    numbered = dense_keys(rows, batch_arrival_order() + [F.col("_tr_tie").asc()], "sale_id", start=start)
    return numbered.select(*schema.FACT_COLUMNS)


# ------------------------------------------------------------------ loads

def warehouse_store(spark: SparkSession, root: str) -> TableStore:
    """The seven warehouse tables kept under ``root``."""
    return TableStore(spark, root, schema.WAREHOUSE_SCHEMAS)


# Tables whose keys the loads generate, and the key column.
GENERATED_KEYS = {"dim_supplier": "supplier_id", "dim_store": "store_id", "dim_date": "date_id",
                  "fact_sales": "sale_id"}

SORT_KEYS = {
    "dim_supplier": ["supplier_id"], "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"], "dim_product": ["product_id"], "dim_store": ["store_id"],
    "dim_date": ["date_id"], "fact_sales": ["sale_id"],
}


def _load_all(store: TableStore, typed: DataFrame, merge_blank_city: bool) -> dict[str, int]:
    """Builds and writes the seven tables of one full load; returns rows written per table."""
    load = store.begin(FULL)

    def put(name, df):
        store.write(load, name, df, SORT_KEYS[name])
        return store.table(name, [load.load_id])

    suppliers = put("dim_supplier", build_dim_supplier(typed, merge_blank_city))
    put("dim_customer", build_dim_customer(typed))
    put("dim_seller", build_dim_seller(typed))
    put("dim_product", build_dim_product(typed, suppliers, merge_blank_city))
    stores = put("dim_store", build_dim_store(typed, merge_blank_city))
    dates = put("dim_date", build_dim_date(typed))
    put("fact_sales", build_fact_sales(typed, stores, dates, merge_blank_city))
    counts = store.written_rows(load, schema.WAREHOUSE_TABLES)
    # Generated keys of a full load are 1..N.
    store.commit(load, counts, {t: counts[t] for t in GENERATED_KEYS})
    return counts


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(counts[name])) for name in schema.WAREHOUSE_TABLES if name in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_warehouse_tolerant(staging: DataFrame, root: str) -> DataFrame:
    """Full load with tolerant typing; replaces any earlier load under ``root`` atomically.

    Every builder reads and types only the columns it needs. Returns (table_name, row_count).
    """
    spark = staging.sparkSession
    counts = _load_all(warehouse_store(spark, root), profiles.type_tolerant(staging), merge_blank_city=False)
    return _counts_frame(spark, counts)


def load_warehouse_strict(staging: DataFrame, root: str) -> DataFrame:
    """All-or-nothing full load with strict typing.

    Every staged value is validated before the first write; on an untypeable value a
    ``StrictTypingError`` is raised and nothing is written. A NULL and an empty city count as one
    city for store and supplier members.
    """
    spark = staging.sparkSession
    typed = profiles.type_strict(staging, validate=True)
    counts = _load_all(warehouse_store(spark, root), typed, merge_blank_city=True)
    return _counts_frame(spark, counts)


def load_warehouse_incremental(staging: DataFrame, root: str) -> DataFrame:
    """Appends a new feed to the warehouse under ``root``: unseen members only, all facts.

    Existing rows never change. Customers, sellers and products are matched by id, suppliers and
    stores by (name, city) with NULL equal to NULL, dates by date. New generated keys continue
    above each table's maximum in the builders' order, and facts look their keys up in the merged
    tables. Returns (table_name, added_rows, total_rows).
    """
    spark = staging.sparkSession
    store = warehouse_store(spark, root)
    state = store.state()
    old = {name: store.table(name, state) for name in schema.WAREHOUSE_TABLES}
    marks = state.high_water
    # The largest key per generated-key table: recorded at commit, else found by one scan.
    starts = {t: marks[t] if t in marks else max_key(old[t], key)
              for t, key in GENERATED_KEYS.items()}
    typed = profiles.type_tolerant(staging)
    load = store.begin(APPEND, state=state)

    def put(name, df):
        store.write(load, name, df, SORT_KEYS[name])
        return old[name].unionByName(store.table(name, [load.load_id]))

    def new_named(table, name, city, attrs, key):
        candidates = _named_candidates(typed, name, city, attrs, merge_blank_city=False)
        fresh = insert_if_absent(old[table], candidates, [name, city])
        return _number_named(fresh, name, city, attrs, key, False, start=starts[table])

    suppliers = put("dim_supplier", new_named(
        "dim_supplier", "supplier_name", "supplier_city", schema.SUPPLIER_ATTRS,
        "supplier_id"))
    put("dim_customer", insert_if_absent(old["dim_customer"], build_dim_customer(typed),
                                         ["customer_id"]))
    put("dim_seller", insert_if_absent(old["dim_seller"], build_dim_seller(typed),
                                       ["seller_id"]))
    product_candidates = insert_if_absent(
        old["dim_product"],
        _id_members(typed, "sale_product_id", "product_id",
                    schema.PRODUCT_ATTRS + ["supplier_name", "supplier_city"]),
        ["product_id"],
    )
    put("dim_product", lookup_key(product_candidates, suppliers,
                                  ["supplier_name", "supplier_city"], "supplier_id"))
    stores = put("dim_store", new_named(
        "dim_store", "store_name", "store_city", schema.STORE_ATTRS, "store_id"))
    new_dates = insert_if_absent(old["dim_date"], observed_dates(typed), ["full_date"])
    dates = put("dim_date", number_dates(new_dates, start=starts["dim_date"]))
    put("fact_sales", build_fact_sales(typed, stores, dates, start=starts["fact_sales"]))
    added = store.written_rows(load, schema.WAREHOUSE_TABLES)
    store.commit(load, added, {t: starts[t] + added[t] for t in GENERATED_KEYS})
    rows = [(name, int(added[name]), state.rows(name) + int(added[name]))
            for name in schema.WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, added_rows bigint, total_rows bigint")
