"""Compaction, resets and live reports of the streamed warehouse."""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from tests.feeds import messages
from tests.test_stream_load import BODIES, _expected, _tables, _write_parts
from tillroll import schema
from tillroll.plans import reports
from tillroll.sources.messages import message_stream
from tillroll.streaming import live_reports, loader


def _apply(spark, store, parts, with_reports=False):
    start = 0
    for i, bodies in enumerate(parts):
        loader.apply_batch(store, messages(spark, bodies, start=start), i, with_reports=with_reports)
        start += len(bodies)


def test_stream_goes_on_after_compaction(spark, scratch):
    root = scratch + "/wh"
    store = loader.stream_store(spark, root)
    _apply(spark, store, [BODIES[:3], BODIES[3:7]])
    before = _tables(spark, root)
    files = store.stored_files("fact_sales")
    store.compact()
    store.remove_unused()
    assert _tables(spark, root) == before and store.stored_files("fact_sales") <= files
    _apply(spark, store, [BODIES[:3], BODIES[3:7], BODIES[7:]])  # the first two are applied already
    assert _tables(spark, root) == _expected(spark)


def test_reports_follow_every_batch(spark, scratch):
    for n, parts in enumerate(([BODIES], [BODIES[:2], BODIES[2:9], BODIES[9:]])):
        store = loader.stream_store(spark, f"{scratch}/wh{n}")
        start = 0
        for i, bodies in enumerate(parts):
            loader.apply_batch(store, messages(spark, bodies, start=start), i, with_reports=n == 0 or i > 0)
            start += len(bodies)
        tables = {name: store.table(name) for name in schema.WAREHOUSE_TABLES}
        for name, report in reports.all_reports(tables).items():
            assert rows_of(store.table(name)) == rows_of(report), name
        store.compact()
        assert sum(r.facts for r in store.table(live_reports.TOTALS).where("product_id is not null").collect()) == 6
    summary = {r.report_name: r for r in live_reports.report_summary(store).collect()}
    assert len(summary) == 11 and summary["buyers_by_country_report"].revenue is None


def test_reset_loads_everything_anew(spark, scratch):
    source, root = scratch + "/in", scratch + "/wh"
    _write_parts(source, [BODIES])
    store = loader.stream_store(spark, root)
    _apply(spark, store, [BODIES[:6]])

    def stream():
        return message_stream(spark, folder=source)

    for _ in range(2):
        loader.reset_stream_load(stream(), root, available_now=True).awaitTermination()
        assert _tables(spark, root) == _expected(spark)
    loader.start_stream_load(stream(), root, available_now=True).awaitTermination()
    assert _tables(spark, root) == _expected(spark)             # resuming adds nothing
