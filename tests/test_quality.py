"""Quality checks find planted violations and nothing else."""

from __future__ import annotations

from tests.feeds import feed
from tillroll.operators import quality


def test_check_domains_rules(spark):
    rows = [
        {"customer_postal_code": "1" * 21, "_line": 2},
        {"sale_quantity": "n/a", "_line": 3},
        {"sale_quantity": "3.7", "_line": 4},
        {"sale_quantity": "12.0", "_line": 5},
        {"product_rating": "100", "_line": 6},
        {"sale_date": "13/45/2020", "_line": 7},
        {"sale_total_price": "", "customer_age": None, "_line": 8},
        {"sale_quantity": "n/a", "_line": 3},  # a copy of line 3: reported once
    ]
    got = {(r["load_line"], r["column_name"], r["rule"])
           for r in quality.check_domains(feed(spark, rows)).collect()}
    assert got == {
        (2, "customer_postal_code", "too_long"), (3, "sale_quantity", "not_a_number"),
        (4, "sale_quantity", "out_of_range"), (6, "product_rating", "out_of_range"),
        (7, "sale_date", "bad_date"),
    }
    assert quality.check_domains(feed(spark, rows)).count() == 5


def test_unique_and_foreign_keys(spark):
    from tillroll import schema

    def table(name, rows):
        return spark.createDataFrame(rows, schema.WAREHOUSE_SCHEMAS[name])

    none7 = (None,) * 6
    wh = {
        "dim_supplier": table("dim_supplier", [(1, "S", *none7[:5], None), (2, "S", *none7[:5], None),
                                               (3, "T", None, None, None, None, "X", None),
                                               (4, "T", None, None, None, None, "X", None)]),
        "dim_customer": table("dim_customer", [(1,) + (None,) * 9, (1,) + (None,) * 9]),
        "dim_seller": table("dim_seller", [(5,) + (None,) * 5]),
        "dim_product": table("dim_product", [(7,) + (None,) * 15 + (9,)]),
        "dim_store": table("dim_store", [(1,) + (None,) * 7]),
        "dim_date": table("dim_date", []),
        "fact_sales": table("fact_sales", [(1, 1, 5, 7, 2, None, 1, None),
                                           (2, 3, None, 7, 2, None, 1, None)]),
    }
    uniq = {(r["table_name"], r["key_columns"], r["key_value"], r["row_count"])
            for r in quality.check_unique_keys(wh).collect()}
    # Suppliers 1 and 2 share a name with a NULL city: never a violation.
    assert uniq == {("dim_supplier", "supplier_name,supplier_city", "T|X", 2),
                    ("dim_customer", "customer_id", "1", 2)}
    refs = {(r["reference"], r["key_value"], r["row_count"])
            for r in quality.check_foreign_keys(wh).collect()}
    assert refs == {("fact_sales.customer_id", 3, 1), ("fact_sales.store_id", 2, 2),
                    ("dim_product.supplier_id", 9, 1)}


def test_profile_counts_values_as_they_are(spark):
    # Made-up names: copies, gaps, padding and two equally common values.
    names = ["b", "b", "a", "a", " a", "a\n", "\t", "", None, "äöü"]
    table = feed(spark, [{"store_name": n, "store_city": None} for n in names])
    rows = {r.column_name: tuple(r)[1:] for r in quality.profile_columns(table).collect()}
    assert len(rows) == 50
    assert rows["store_name"] == (1, 1, 3, 7, "a", 2, 3)
    assert rows["store_city"] == (10, 0, 0, 0, None, 0, None)
    empty = quality.profile_columns(table.limit(0)).collect()
    assert len(empty) == 50 and {tuple(r)[2:] for r in empty} == {(0, 0, 0, None, 0, None)}
