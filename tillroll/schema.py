"""Column vocabulary of the sales feed and the warehouse.

One place declares every column of the flat sales record, the warehouse type it is loaded into and
the size limit of its warehouse column. The typing profiles, the domain checks and the builders
all read these declarations instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 text columns of the flat sales record, in file (staging) order.
STAGING_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category", "product_price",
    "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price", "store_name", "store_location", "store_city",
    "store_state", "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

# Lineage columns carried by a staged feed: the source file and the record's line in it
# (the header is line 1).
LINEAGE_COLUMNS = ["load_file", "load_line"]

# Source ids of customers, sellers and products: 64-bit integers.
ID_COLUMNS = ["sale_customer_id", "sale_seller_id", "sale_product_id"]

# Other integer columns: 32-bit.
INT_COLUMNS = ["customer_age", "product_quantity", "sale_quantity", "product_reviews"]

# Money, weight and rating columns with their (precision, scale).
DECIMAL_COLUMNS = {
    "product_price": (10, 2),
    "product_weight": (10, 2),
    "product_rating": (4, 2),
    "sale_total_price": (12, 2),
}

# Month/day/year text dates.
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

# Warehouse length limits of the text columns, in characters. Columns not listed here hold at
# most 100 characters; product_description and the feed's own row id have no limit.
TEXT_LIMITS = {
    "customer_postal_code": 20,
    "seller_postal_code": 20,
    "store_phone": 50,
    "supplier_phone": 50,
    "product_size": 50,
    "supplier_address": 500,
    "customer_email": 255,
    "seller_email": 255,
    "store_email": 255,
    "supplier_email": 255,
    "product_name": 255,
    "store_name": 255,
    "store_location": 255,
    "supplier_name": 255,
    "supplier_contact": 255,
}
DEFAULT_TEXT_LIMIT = 100
UNLIMITED_TEXT = {"id", "product_description"}

NUMERIC_COLUMNS = set(ID_COLUMNS) | set(INT_COLUMNS) | set(DECIMAL_COLUMNS)
TEXT_COLUMNS = [
    c for c in STAGING_COLUMNS if c not in NUMERIC_COLUMNS and c not in DATE_COLUMNS
]


def text_limit(column: str) -> int | None:
    """Warehouse length limit of a text column, or None when it has none."""
    if column in UNLIMITED_TEXT:
        return None
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def typed_type(column: str) -> T.DataType:
    """Spark type a staging column is typed into."""
    if column in ID_COLUMNS:
        return T.LongType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        return T.DecimalType(p, s)
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


STAGING_SCHEMA = T.StructType(
    [T.StructField("load_file", T.StringType()), T.StructField("load_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS]
)

# The CSV files carry only the 50 text columns, bound by position.
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGING_COLUMNS])

TYPED_SCHEMA = T.StructType(
    [T.StructField("load_file", T.StringType()), T.StructField("load_line", T.LongType())]
    + [T.StructField(c, typed_type(c)) for c in STAGING_COLUMNS]
)

# Raw message stream: one record per message, in broker order.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_value", T.StringType()),
])

# Warehouse tables: name -> ordered (column, type) list. Keys come first.
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity", "product_weight",
    "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "pet_category",
]
DATE_PARTS = ["day", "month", "year", "quarter"]
FACT_COLUMNS = [
    "sale_id", "customer_id", "seller_id", "product_id", "store_id", "date_id",
    "sale_quantity", "sale_total_price",
]

WAREHOUSE_TABLES = [
    "dim_supplier", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_date",
    "fact_sales",
]


def _warehouse_schemas() -> dict[str, T.StructType]:
    def fields(key, attrs):
        return T.StructType(
            [T.StructField(key, T.LongType())]
            + [T.StructField(a, typed_type(a)) for a in attrs]
        )

    product = fields("product_id", PRODUCT_ATTRS).add("supplier_id", T.LongType())
    date = T.StructType(
        [T.StructField("date_id", T.LongType()), T.StructField("full_date", T.DateType())]
        + [T.StructField(p, T.IntegerType()) for p in DATE_PARTS]
    )
    fact = T.StructType(
        [T.StructField(c, T.LongType()) for c in FACT_COLUMNS[:6]]
        + [T.StructField("sale_quantity", T.IntegerType()),
           T.StructField("sale_total_price", T.DecimalType(12, 2))]
    )
    return {
        "dim_supplier": fields("supplier_id", SUPPLIER_ATTRS),
        "dim_customer": fields("customer_id", CUSTOMER_ATTRS),
        "dim_seller": fields("seller_id", SELLER_ATTRS),
        "dim_product": product,
        "dim_store": fields("store_id", STORE_ATTRS),
        "dim_date": date,
        "fact_sales": fact,
    }


WAREHOUSE_SCHEMAS = _warehouse_schemas()
