"""Typing profiles on single values: tolerant, strict and stream cleaning of dirty text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.feeds import feed
from tillroll.plans import profiles


def _one(spark, **overrides):
    return feed(spark, [overrides])


@pytest.mark.parametrize("text, expected", [
    ("", None), ("abc", None), ("3.7", 3), ("-3.7", -3), ("12.0", 12), (" 4 ", 4),
    ("1e3", None), ("inf", None), ("3000000000", None), ("-2", -2), ("+5", 5), (None, None),
])
def test_tolerant_integer(spark, text, expected):
    row = profiles.type_tolerant(_one(spark, sale_quantity=text)).first()
    assert row["sale_quantity"] == expected


@pytest.mark.parametrize("text, expected", [
    ("2.675", Decimal("2.68")), ("-2.675", Decimal("-2.68")), ("1e2", Decimal("100.00")),
    ("1,299.00", None), ("nan", None), ("inf", None), ("", None), (" 12.50 ", Decimal("12.50")),
    ("12345678901.00", None),
])
def test_tolerant_decimal(spark, text, expected):
    row = profiles.type_tolerant(_one(spark, sale_total_price=text)).first()
    assert row["sale_total_price"] == expected


@pytest.mark.parametrize("text, expected", [
    ("1/5/2021", dt.date(2021, 1, 5)), ("03/04/2024", dt.date(2024, 3, 4)),
    ("2/30/2021", None), ("13/45/2020", None), ("2023-05-04", None), ("  3/4/2024 ", None),
    ("3/4/2024\n", None), ("1/5/21", None),
])
def test_dates(spark, text, expected):
    row = profiles.type_tolerant(_one(spark, sale_date=text)).first()
    assert row["sale_date"] == expected


def test_tolerant_keeps_text_and_rows(spark):
    rows = [{"customer_first_name": "  Ann\t"}, {"customer_first_name": ""},
            {"customer_first_name": None}, {"customer_first_name": "  Ann\t"}]
    out = profiles.type_tolerant(feed(spark, rows)).collect()
    assert [r["customer_first_name"] for r in out] == ["  Ann\t", "", None, "  Ann\t"]


@pytest.mark.parametrize("column, text", [
    ("sale_quantity", "3.7"), ("sale_quantity", "abc"), ("sale_quantity", "1e3"),
    ("sale_customer_id", "12.0"), ("sale_total_price", "junk"), ("sale_date", "2/30/2021"),
    ("product_rating", "100"), ("customer_age", "3000000000"), ("sale_quantity", "inf"),
])
def test_strict_rejects(spark, column, text):
    with pytest.raises(profiles.StrictTypingError):
        profiles.type_strict(_one(spark, **{column: text}))


def test_strict_accepts_clean_values(spark):
    rows = [{"sale_quantity": " 4 ", "sale_total_price": "2.675", "customer_age": ""},
            {"sale_quantity": None, "sale_total_price": "1e2", "sale_date": "03/04/2024"}]
    out = profiles.type_strict(feed(spark, rows)).collect()
    assert out[0]["sale_quantity"] == 4 and out[0]["sale_total_price"] == Decimal("2.68")
    assert out[0]["customer_age"] is None
    assert out[1]["sale_total_price"] == Decimal("100.00")
    assert out[1]["sale_date"] == dt.date(2024, 3, 4)


@pytest.mark.parametrize("column, text, value, reason", [
    ("sale_quantity", "1e3", 1000, None),
    ("sale_quantity", "-3.7", -3, None),
    ("sale_quantity", "nan", None, None),
    ("sale_quantity", "inf", None, "domain_violation"),
    ("sale_quantity", "3000000000", None, "domain_violation"),
    ("sale_quantity", "n/a", None, None),
    ("sale_product_id", "0", None, "missing_product_or_date"),
    ("sale_product_id", "0.4", None, "missing_product_or_date"),
    ("sale_product_id", "-5", -5, None),
    ("sale_customer_id", "0", None, None),
    ("sale_date", " 1/5/2021 ", dt.date(2021, 1, 5), None),
    ("sale_date", "2/30/2021", None, "missing_product_or_date"),
    ("product_rating", "100", None, "domain_violation"),
    ("product_rating", "99.994", Decimal("99.99"), None),
    ("sale_total_price", " 12.50 ", Decimal("12.50"), None),
    ("customer_first_name", "  Ann\t\n", "Ann", None),
    ("customer_first_name", "   ", None, None),
    ("customer_postal_code", "1" * 21, "1" * 21, "domain_violation"),
    ("product_description", "x" * 600, "x" * 500, None),
    ("store_name", "  ", None, None),
])
def test_stream_cleaning(spark, column, text, value, reason):
    row = profiles.clean_stream(_one(spark, **{column: text})).first()
    assert row[column] == value
    assert row["reason"] == reason
    assert row["admitted"] == (reason is None)
