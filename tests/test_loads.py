"""Batch loads: whole, atomic and repeatable; strict loads all-or-nothing; appends never rewrite."""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from tests.feeds import feed
from tillroll import schema
from tillroll.plans import profiles, warehouse
from tillroll.sources.tables import read_staging


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_tolerant_load_equals_builders_and_reruns_identically(spark, data_dir, scratch):
    staging = read_staging(spark, str(data_dir / "sf0.001"))
    root = scratch + "/wh"
    first = _counts(warehouse.load_warehouse_tolerant(staging, root))
    store = warehouse.warehouse_store(spark, root)
    snapshot = {t: rows_of(store.table(t)) for t in schema.WAREHOUSE_TABLES}
    typed = profiles.type_tolerant(staging)
    suppliers = warehouse.build_dim_supplier(typed)
    expected = {
        "dim_supplier": suppliers,
        "dim_customer": warehouse.build_dim_customer(typed),
        "dim_seller": warehouse.build_dim_seller(typed),
        "dim_product": warehouse.build_dim_product(typed, suppliers),
        "dim_store": warehouse.build_dim_store(typed),
        "dim_date": warehouse.build_dim_date(typed),
        "fact_sales": warehouse.build_fact_sales(typed, warehouse.build_dim_store(typed),
                                                 warehouse.build_dim_date(typed)),
    }
    for name, df in expected.items():
        assert snapshot[name] == rows_of(df), name
        assert first[name] == sum(snapshot[name].values())
    second = _counts(warehouse.load_warehouse_tolerant(staging, root))
    assert second == first
    assert {t: rows_of(store.table(t)) for t in schema.WAREHOUSE_TABLES} == snapshot


def test_strict_load_fails_and_writes_nothing(spark, scratch):
    root = scratch + "/wh"
    good = feed(spark, [{}])
    warehouse.load_warehouse_strict(good, root)
    before = warehouse.warehouse_store(spark, root).visible_loads()
    bad = feed(spark, [{}, {"sale_quantity": "3.7"}])
    with pytest.raises(profiles.StrictTypingError):
        warehouse.load_warehouse_strict(bad, root)
    assert warehouse.warehouse_store(spark, root).visible_loads() == before


def test_strict_load_merges_missing_and_blank_city(spark, scratch):
    rows = [{"store_city": None, "supplier_city": ""}, {"store_city": "", "supplier_city": None},
            {"store_name": "Shop B", "store_city": None}]
    root = scratch + "/wh"
    counts = _counts(warehouse.load_warehouse_strict(feed(spark, rows), root))
    store = warehouse.warehouse_store(spark, root)
    # Suppliers: ('Sup A', '' or NULL) is one member, ('Sup A', 'Bergen') the other.
    assert counts["dim_store"] == 2 and counts["dim_supplier"] == 2
    facts = store.table("fact_sales").orderBy("sale_id").collect()
    assert [f["store_id"] for f in facts] == [1, 1, 2]
    assert store.table("dim_product").first()["supplier_id"] == 1


def test_tolerant_load_keeps_missing_city_unlinked(spark, scratch):
    rows = [{"store_city": None}, {"store_city": None}, {"store_city": ""}]
    root = scratch + "/wh"
    counts = _counts(warehouse.load_warehouse_tolerant(feed(spark, rows), root))
    assert counts["dim_store"] == 2
    facts = warehouse.warehouse_store(spark, root).table("fact_sales").orderBy("sale_id").collect()
    assert [f["store_id"] for f in facts] == [None, None, 2]


def test_incremental_load_appends_only_new(spark, scratch):
    root = scratch + "/wh"
    warehouse.load_warehouse_tolerant(feed(spark, [{}]), root)
    store = warehouse.warehouse_store(spark, root)
    before = {t: rows_of(store.table(t)) for t in schema.WAREHOUSE_TABLES}
    new = feed(spark, [
        {"customer_first_name": "Changed"},            # known customer: kept as first loaded
        {"sale_customer_id": "11", "store_name": "Shop Z", "store_city": None,
         "sale_date": "1/6/2021", "supplier_name": "Sup Z", "sale_product_id": "31"},
        {"sale_customer_id": "12", "store_name": "Shop A", "store_city": "Oslo"},
    ])
    out = {r["table_name"]: (r["added_rows"], r["total_rows"])
           for r in warehouse.load_warehouse_incremental(new, root).collect()}
    assert out["dim_customer"] == (2, 3) and out["fact_sales"] == (3, 4)
    assert out["dim_store"] == (1, 2) and out["dim_date"] == (1, 2)
    assert out["dim_supplier"] == (1, 2) and out["dim_product"] == (1, 2)
    after = {t: rows_of(store.table(t)) for t in schema.WAREHOUSE_TABLES}
    for t in schema.WAREHOUSE_TABLES:
        assert not (before[t] - after[t]), t            # nothing existing changed
    facts = store.table("fact_sales").orderBy("sale_id").collect()
    assert [f["sale_id"] for f in facts] == [1, 2, 3, 4]
    assert [f["store_id"] for f in facts] == [1, 1, None, 1]   # a NULL city never matches
    assert store.table("dim_store").where("store_name = 'Shop Z'").first()["store_id"] == 2
    assert store.table("dim_date").where("date_id = 2").first()["full_date"].day == 6
    again = {r["table_name"]: r["added_rows"]
             for r in warehouse.load_warehouse_incremental(new, root).collect()}
    assert again["fact_sales"] == 3 and again["dim_customer"] == 0 and again["dim_store"] == 0


def test_create_tables_then_reset(spark, scratch):
    root = scratch + "/wh"
    store = warehouse.warehouse_store(spark, root)
    assert store.create() == sorted(schema.WAREHOUSE_TABLES)
    for name in schema.WAREHOUSE_TABLES:
        table = store.table(name)
        assert table.count() == 0 and table.schema == schema.WAREHOUSE_SCHEMAS[name]
    warehouse.load_warehouse_tolerant(feed(spark, [{}]), root)
    assert store.create() == sorted(schema.WAREHOUSE_TABLES)     # kept: a load exists
    assert store.table("fact_sales").count() == 1
    store.create(reset=True)                                      # dropped and declared anew
    assert all(store.table(n).count() == 0 for n in schema.WAREHOUSE_TABLES)
