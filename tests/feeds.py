"""Small hand-built staged feeds for tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

from tillroll import schema

BASE = {
    "id": "1", "customer_first_name": "Ann", "customer_last_name": "Lee", "customer_age": "30",
    "customer_email": "ann@example.test", "customer_country": "Norway",
    "customer_postal_code": "0150", "customer_pet_type": "Cat", "customer_pet_name": "Tom",
    "customer_pet_breed": "Shorthair", "seller_first_name": "Bo", "seller_last_name": "Ek",
    "seller_email": "bo@example.test", "seller_country": "Sweden", "seller_postal_code": "11122",
    "product_name": "Ball", "product_category": "Toys", "product_price": "9.99",
    "product_quantity": "12", "sale_date": "1/5/2021", "sale_customer_id": "10",
    "sale_seller_id": "20", "sale_product_id": "30", "sale_quantity": "2",
    "sale_total_price": "19.98", "store_name": "Shop A", "store_location": "1 Main St",
    "store_city": "Oslo", "store_state": "Oslo", "store_country": "Norway",
    "store_phone": "555-0100", "store_email": "a@example.test", "pet_category": "Cats",
    "product_weight": "0.5", "product_color": "Red", "product_size": "S",
    "product_brand": "Acme", "product_material": "Rubber",
    "product_description": "A red ball, \"bouncy\"", "product_rating": "4.5",
    "product_reviews": "7", "product_release_date": "2/1/2020", "product_expiry_date": "2/1/2030",
    "supplier_name": "Sup A", "supplier_contact": "Cy", "supplier_email": "s@example.test",
    "supplier_phone": "555-0200", "supplier_address": "2 Dock Rd", "supplier_city": "Bergen",
    "supplier_country": "Norway",
}


def feed(spark, rows: list[dict], file: str = "MOCK_DATA.csv"):
    """A staged feed: each row overrides fields of BASE; '_file' and '_line' set the lineage."""
    data = []
    for i, overrides in enumerate(rows):
        row = dict(BASE)
        row.update({k: v for k, v in overrides.items() if not k.startswith("_")})
        data.append((overrides.get("_file", file), overrides.get("_line", i + 2),
                     *[row[c] for c in schema.STAGING_COLUMNS]))
    return spark.createDataFrame(data, schema.STAGING_SCHEMA)


def messages(spark, bodies: list, start=0, partition=0):
    """A message log: bodies in arrival order, one second apart, offsets from ``start``."""
    import datetime as dt

    t0 = dt.datetime(2025, 10, 1)
    data = [(partition, start + i, t0 + dt.timedelta(seconds=start + i), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, schema.MESSAGE_SCHEMA)
