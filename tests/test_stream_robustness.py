"""The streaming load against malformed bodies, large ids, resets and tables stored as folders."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tillroll import schema
from tillroll.functions.parsing import stream_number
from tillroll.sources.messages import message_table_stream
from tillroll.streaming import decode, loader


def messages(spark, bodies):
    at = dt.datetime(2025, 10, 1)
    return spark.createDataFrame([(0, i, at, b) for i, b in enumerate(bodies)], schema.MESSAGE_SCHEMA)


def sale(number):
    """A made-up sale with only the fields that admission asks for."""
    return json.dumps({"id": str(number), "sale_date": "5/17/2024", "sale_customer_id": str(number),
                       "sale_seller_id": "1", "sale_product_id": "1", "sale_quantity": "1",
                       "sale_total_price": "2.50", "product_name": "Ball", "store_name": "Shop",
                       "supplier_name": "Maker"})


def load(spark, path, root, checkpoint):
    loader.start_stream_load(message_table_stream(spark, path), root, checkpoint, available_now=True).awaitTermination()
    return {r.table_name: r.row_count for r in loader.stream_table_counts(spark, root).collect()}


def test_bodies_with_trailing_text_are_malformed(spark):
    bodies = ['{"a":1}{"b":2}', '{"a":1}}', "5 5", "[1][2]", '{"a":1}] [{"b":2}', '{"a":1}, {"b":2}', "1],[2",
              '{"a":1} ', "[1]", "5"]
    kinds = [r.kind for r in decode.decode_messages(messages(spark, bodies)).orderBy("msg_offset").collect()]
    assert kinds == ["malformed"] * 7 + ["object", "other", "other"]


def test_large_ids_stay_exact(spark):
    texts = ["9007199254740993", "9007199254740992", "9223372036854775807", "9223372036854775808", "-3.7", "1e3",
             "2.99999999999", "inf", "nan", "0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").selectExpr(
        "i", "t", "try_cast(t as double) d")
    value, violation = stream_number("sale_customer_id", "t", "d")
    rows = df.select("i", value.alias("v"), violation.alias("bad")).orderBy("i").collect()
    assert [r.v for r in rows] == [9007199254740993, 9007199254740992, 9223372036854775807, None, -3, 1000, 2,
                                   None, None, None]
    assert [r.bad for r in rows] == [False, False, False, True, False, False, False, True, False, False]


def test_file_and_folder_tables_load_alike_and_reset_starts_over(spark, scratch):
    table = messages(spark, [sale(n) for n in range(1, 7)])
    table.repartition(3).write.parquet(f"{scratch}/many/feed_messages.parquet")
    os.mkdir(f"{scratch}/one")
    table.toPandas().to_parquet(f"{scratch}/one/feed_messages.parquet", coerce_timestamps="us")
    many = load(spark, f"{scratch}/many/feed_messages.parquet", f"{scratch}/a", f"{scratch}/a-checkpoint")
    one = load(spark, f"{scratch}/one/feed_messages.parquet", f"{scratch}/b", f"{scratch}/b-checkpoint")
    assert many == one and many["stream_status"] == 6
    # The same checkpoint has nothing new; after a reset a new one gets every message again.
    assert load(spark, f"{scratch}/one/feed_messages.parquet", f"{scratch}/b", f"{scratch}/b-checkpoint") == one
    loader.stream_store(spark, f"{scratch}/b").create(reset=True)
    assert load(spark, f"{scratch}/one/feed_messages.parquet", f"{scratch}/b", f"{scratch}/b-second") == one


def test_missing_input_fails(spark, scratch):
    with pytest.raises(Exception, match="FileNotFound"):
        message_table_stream(spark, f"{scratch}/none.parquet")
