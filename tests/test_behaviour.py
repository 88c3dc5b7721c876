"""Baskets, retention, customer history, demand and merged members on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows_of
from tests.feeds import feed
from tillroll import schema
from tillroll.plans import behaviour, demand


@pytest.fixture()
def calendar(spark):
    days = [dt.date(2024, month, 5) for month in range(1, 13)] + [dt.date(2025, 1, 5), dt.date(2025, 1, 6)]
    return spark.createDataFrame(list(enumerate(days, start=1)), "date_id bigint, full_date date")


def _facts(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, date_id bigint, product_id bigint, sale_quantity int")


def test_pairs_of_a_basket(spark):
    facts = _facts(spark, [(1, 1, 7, 1), (1, 1, 7, 2), (1, 1, 8, 1), (1, 2, 8, 1), (2, 1, 7, 1), (2, 1, 8, 1), (2, 1, 9, 1),
                           (None, 1, 5, 1), (1, None, 5, 1), (1, 1, None, 1)])
    expected = {(7, 8, 2, 2, 3, 2 * 3 / 6), (7, 9, 1, 2, 1, 1 * 3 / 2), (8, 9, 1, 3, 1, 1 * 3 / 3)}
    assert set(map(tuple, behaviour.items_bought_together(facts).collect())) == expected
    assert behaviour.items_bought_together(facts.limit(0)).collect() == []


def test_a_large_basket_is_split_without_losing_pairs(spark):
    facts = _facts(spark, [(1, 1, i, 1) for i in range(60)] + [(2, 1, 3, 1), (2, 1, 4, 1)])
    whole = behaviour.items_bought_together(facts)
    assert rows_of(behaviour.items_bought_together(facts, block=7)) == rows_of(whole)
    assert whole.count() == 60 * 59 // 2


def test_retention_fills_months_without_buyers(spark, calendar):
    facts = _facts(spark, [(1, 1, 1, 1), (1, 1, 2, 1), (2, 1, 1, 1), (1, 3, 1, 1), (3, 3, 1, 1), (3, 4, 1, 1), (None, 4, 1, 1),
                           (4, None, 1, 1), (5, 99, 1, 1)])
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, behaviour.buyer_retention(facts, calendar).collect())) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (january, 3, 2, 0, 0.0),
        (march, 0, 1, 1, 1.0), (march, 1, 1, 1, 1.0)]
    assert behaviour.buyer_retention(facts.limit(0), calendar).collect() == []


def test_a_change_that_is_undone_gives_three_versions(spark):
    rows = [{"sale_date": "1/1/2024"}, {"sale_date": "1/2/2024"}, {"sale_date": "1/3/2024", "customer_email": "new@x"},
            {"sale_date": "1/4/2024", "customer_email": "other@x"}, {"sale_date": "1/4/2024"}, {"sale_date": None},
            {"sale_date": "1/1/2024", "sale_customer_id": "77", "customer_pet_name": None}]
    got = behaviour.build_customer_history(feed(spark, rows)).orderBy("customer_id", "version").collect()
    day = [None, *(dt.date(2024, 1, d) for d in range(1, 5))]
    assert [(r.version, r.valid_from, r.valid_to) for r in got if r.customer_id != 77] == [
        (1, day[1], day[3]), (2, day[3], day[4]), (3, day[4], None)]
    assert [(r.version, r.valid_from, r.valid_to, r.customer_pet_name) for r in got if r.customer_id == 77] == [(1, day[1], None, None)]


def test_demand_of_steady_new_and_unknown_products(spark, calendar):
    steady = [(1, month, 1, 10) for month in range(1, 14)]
    facts = _facts(spark, [*steady, (1, 12, 2, 6), (1, 13, 3, None), (1, 14, 3, 4), (1, None, 4, 1), (1, 99, 5, 1)])
    rows = demand.forecast_product_demand(facts, calendar).orderBy("product_id", "month_start").collect()
    assert [r.month_start for r in rows[:6]] == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), *(dt.date(2025, m, 1) for m in range(1, 5))]
    assert {r.product_id for r in rows} == {1, 2, 3} and len(rows) == 18
    assert [(r.actual_quantity, round(r.expected_quantity, 9)) for r in rows[:6]] == [(10, 10)] * 3 + [(None, 10)] * 3
    assert [(r.actual_quantity, r.expected_quantity) for r in rows[6:9]] == [(0, 0), (6, 0), (0, 0)]
    assert [r.actual_quantity for r in rows[12:15]] == [0, 0, 4]
