"""Streaming load: any split into ordered micro-batches, stops and replays give the same tables."""

from __future__ import annotations

import json

from tests.conftest import rows_of
from tests.feeds import BASE, messages
from tillroll.sources.messages import message_stream
from tillroll.streaming import decode, loader, members


def _body(**overrides):
    record = dict(BASE)
    record.update(overrides)
    return json.dumps({k: v for k, v in record.items() if v is not None})


BODIES = [
    _body(),
    "{bad",
    _body(sale_customer_id="11", store_city="", store_name="Shop B", supplier_name="Sup B"),
    "{}",
    _body(sale_product_id="0"),                       # rejected: no product
    _body(sale_customer_id="12", store_name="Shop B", store_city=None, sale_date="3/1/2020"),
    "[1]",
    _body(sale_product_id="31", product_rating="100"),  # rejected: domain
    _body(sale_customer_id="12", sale_product_id="32", supplier_city=None),
    _body(),                                          # a redelivery: a separate fact
    None,
    _body(sale_quantity="1e3", store_name="  "),
]


def _write_parts(folder, parts, start=0, first_index=0):
    """Writes each part as one Parquet file, oldest first, as a producer would deliver them."""
    import datetime as dt
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2025, 10, 1)
    for i, bodies in enumerate(parts, start=first_index):
        n = len(bodies)
        table = pa.table({
            "topic_partition": pa.array([0] * n, pa.int32()),
            "msg_offset": pa.array(range(start, start + n), pa.int64()),
            "received_at": pa.array([t0 + dt.timedelta(seconds=start + k) for k in range(n)],
                                    pa.timestamp("us")),
            "msg_value": pa.array(bodies, pa.string()),
        })
        path = os.path.join(folder, f"part{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        start += n
    return start


def _run(spark, source, root):
    stream = message_stream(spark, folder=source, files_per_batch=1)
    query = loader.start_stream_load(stream, root, root + "/_checkpoint", available_now=True)
    query.awaitTermination()


def _tables(spark, root):
    store = loader.stream_store(spark, root)
    return {t: rows_of(store.table(t)) for t in loader.STREAM_TABLES}


def _expected(spark):
    admitted = decode.admit_messages(decode.decode_messages(messages(spark, BODIES))).persist()
    new = members.new_rows(admitted.where("accepted"), members.empty_warehouse(spark))
    out = {t: rows_of(df) for t, df in new.items()}
    out["stream_status"] = rows_of(decode.status_lines(admitted))
    return out


def test_one_batch_equals_many_and_restarts(spark, scratch):
    expected = _expected(spark)
    assert sum(expected["fact_sales"].values()) == 6
    assert sum(expected["dim_store"].values()) == 2          # '' and NULL city are one member

    whole = scratch + "/whole"
    _write_parts(whole, [BODIES])
    _run(spark, whole, scratch + "/wh1")
    assert _tables(spark, scratch + "/wh1") == expected

    # Four micro-batches; the stream stops after two and resumes from its checkpoint.
    split, root = scratch + "/split", scratch + "/wh2"
    offset = _write_parts(split, [BODIES[:3], BODIES[3:4]])
    _run(spark, split, root)
    assert sum(_tables(spark, root)["stream_status"].values()) == 4
    _write_parts(split, [BODIES[4:9], BODIES[9:]], start=offset, first_index=2)
    _run(spark, split, root)
    assert _tables(spark, root) == expected
    _run(spark, split, root)                                  # nothing new: nothing changes
    assert _tables(spark, root) == expected


def test_replayed_batch_is_skipped(spark, scratch):
    root = scratch + "/wh"
    store = loader.stream_store(spark, root)
    batch = messages(spark, BODIES[:3])
    loader.apply_batch(store, batch, 0)
    once = _tables(spark, root)
    loader.apply_batch(store, batch, 0)
    assert _tables(spark, root) == once
    loader.apply_batch(store, messages(spark, BODIES[3:], start=3), 1)
    assert _tables(spark, root) == _expected(spark)


def test_counters_add_up(spark):
    admitted = decode.admit_messages(decode.decode_messages(messages(spark, BODIES)))
    row = decode.counters(admitted).first()
    assert (row["received"], row["accepted"], row["failed"]) == (12, 6, 6)
