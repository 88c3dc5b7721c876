"""Feed monitoring: late and future-dated sales, redelivered bodies, running totals."""

from __future__ import annotations

import datetime as dt
import json

from tests.feeds import BASE, messages
from tillroll import schema
from tillroll.streaming import decode, loader, monitor


def _body(**overrides):
    record = dict(BASE)
    record.update(overrides)
    return json.dumps(record)


def test_late_and_future_sales(spark):
    # Receipt day is 2025-10-01 for every message built by ``messages``.
    bodies = [
        _body(sale_date="9/1/2025", sale_total_price="10.00"),   # 30 days back: on time
        _body(sale_date="8/31/2025", sale_total_price="7.50"),   # 31 days back: late
        _body(sale_date="1/1/2024", sale_total_price="2.50"),    # late
        _body(sale_date="10/2/2025"),                             # future
        _body(sale_date="13/45/2020"),                            # rejected: not counted as late
        "{bad",
    ]
    admitted = decode.admit_messages(decode.decode_messages(messages(spark, bodies))).persist()
    row = monitor.late_sales_by_day(admitted).collect()
    assert len(row) == 1
    r = row[0]
    assert r["received_day"] == dt.date(2025, 10, 1)
    assert (r["messages"], r["accepted"], r["late_sales"], r["future_sales"]) == (6, 4, 2, 1)
    assert r["late_revenue"] == 10.0


def test_redeliveries(spark):
    a, b = _body(id="1"), _body(id="2")
    log = messages(spark, [a, b, a, None, None, a, "{}"])
    out = monitor.feed_redeliveries(log).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["deliveries"], r["first_offset"], r["last_offset"]) == (3, 0, 5)


def test_progress_totals_follow_commits(spark, scratch):
    store = loader.stream_store(spark, scratch + "/wh")
    loader.apply_batch(store, messages(spark, [_body(), "{bad"]), 0)
    first = loader.progress_totals(spark, scratch + "/wh").first()
    assert (first["received"], first["accepted"], first["failed"]) == (2, 1, 1)
    loader.apply_batch(store, messages(spark, [_body(sale_product_id="0")], start=2), 1)
    loader.apply_batch(store, messages(spark, [_body(sale_product_id="0")], start=2), 1)
    second = loader.progress_totals(spark, scratch + "/wh").first()
    assert (second["received"], second["accepted"], second["failed"]) == (3, 1, 2)
    assert set(schema.WAREHOUSE_TABLES) <= set(loader.STREAM_TABLES)
