"""Publishing a clean feed as messages and streaming them in gives the batch load's members."""

from __future__ import annotations

import os

import pytest

from tests.conftest import rows_of
from tests.feeds import feed
from tillroll import schema
from tillroll.plans import profiles, warehouse
from tillroll.sources.messages import (
    feed_messages, message_stream, messages_from_csv, write_message_files,
)
from tillroll.streaming import loader

# A clean, made-up feed: no padding, no blanks, so both profiles read the same values.
CLEAN = [
    {"_file": "MOCK_DATA.csv", "_line": 2},
    {"_file": "MOCK_DATA.csv", "_line": 3, "sale_customer_id": "11", "store_name": "Shop B",
     "supplier_name": "Sup B", "sale_product_id": "31", "sale_date": "2/7/2021"},
    {"_file": "MOCK_DATA (1).csv", "_line": 2, "sale_customer_id": "12", "store_city": "Moss",
     "sale_seller_id": "21"},
    {"_file": "MOCK_DATA (1).csv", "_line": 3, "customer_first_name": "Later"},
]


def _natural(df, key, columns):
    return rows_of(df.drop(key).select(*columns))


def test_stream_of_published_feed_matches_batch_members(spark, scratch):
    staged = feed(spark, CLEAN)
    folder = os.path.join(scratch, "messages")
    write_message_files(feed_messages(staged), folder)
    root = os.path.join(scratch, "wh")
    query = loader.start_stream_load(message_stream(spark, folder=folder), root,
                                     os.path.join(root, "_checkpoint"), available_now=True)
    query.awaitTermination()
    store = loader.stream_store(spark, root)

    typed = profiles.type_tolerant(staged)
    suppliers = warehouse.build_dim_supplier(typed)
    batch = {
        "dim_supplier": suppliers, "dim_store": warehouse.build_dim_store(typed),
        "dim_customer": warehouse.build_dim_customer(typed),
        "dim_seller": warehouse.build_dim_seller(typed),
        "dim_date": warehouse.build_dim_date(typed),
    }
    attrs = {"dim_supplier": schema.SUPPLIER_ATTRS, "dim_store": schema.STORE_ATTRS,
             "dim_customer": ["customer_id"] + schema.CUSTOMER_ATTRS,
             "dim_seller": ["seller_id"] + schema.SELLER_ATTRS,
             "dim_date": ["full_date"] + schema.DATE_PARTS}
    keys = {"dim_supplier": "supplier_id", "dim_store": "store_id", "dim_customer": "_none",
            "dim_seller": "_none", "dim_date": "date_id"}
    for table, df in batch.items():
        assert _natural(store.table(table), keys[table], attrs[table]) == \
            _natural(df, keys[table], attrs[table]), table
    facts = store.table("fact_sales")
    assert facts.count() == len(CLEAN)
    assert rows_of(facts.select("customer_id", "product_id", "sale_quantity",
                                "sale_total_price")) == \
        rows_of(typed.selectExpr("sale_customer_id AS customer_id",
                                 "sale_product_id AS product_id", "sale_quantity",
                                 "sale_total_price"))


def test_publishing_from_csv_needs_a_matching_file(spark, scratch):
    with pytest.raises(Exception):
        messages_from_csv(spark, os.path.join(scratch, "MOCK_DATA*.csv")).collect()
