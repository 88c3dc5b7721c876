"""Runnable jobs: each takes a Spark session and a folder of ``<table>.parquet`` tables.

The folder holds the staged feed (``sales_feed``), the message log (``feed_messages``) and a
warehouse snapshot (``dim_*``, ``fact_sales``). Query jobs return a DataFrame; load jobs write
their tables into a fresh folder under ``tillroll.output.dir`` (or the checkpoint folder) and
return a summary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema
from tillroll.operators import quality
from tillroll.plans import behaviour, demand, profiles, reports, warehouse
from tillroll.session import checkpoint_dir, fresh_folder
from tillroll.sources import messages as message_sources
from tillroll.sources.tables import (
    read_messages,
    read_staging,
    read_table,
    read_warehouse,
    table_path,
)
from tillroll.streaming import decode, live_reports, members, monitor
from tillroll.streaming import loader as stream_loader


# ------------------------------------------------------------------ typing

def type_tolerant_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The staged feed typed tolerantly: bad numbers and dates are NULL."""
    return profiles.type_tolerant(read_staging(spark, folder))


def type_strict_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The staged feed typed strictly; raises StrictTypingError on the first untypeable value."""
    return profiles.type_strict(read_staging(spark, folder))


def clean_stream_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The staged feed cleaned and admitted by the streaming profile, row by row."""
    return profiles.clean_stream(read_staging(spark, folder))


# ------------------------------------------------------------------ builders

def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.type_tolerant(read_staging(spark, folder))


def build_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension of the staged feed."""
    return warehouse.build_dim_supplier(_typed(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the staged feed."""
    return warehouse.build_dim_customer(_typed(spark, folder))


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension of the staged feed."""
    return warehouse.build_dim_seller(_typed(spark, folder))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of the staged feed, linked to its supplier dimension."""
    typed = _typed(spark, folder)
    return warehouse.build_dim_product(typed, warehouse.build_dim_supplier(typed))


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension of the staged feed."""
    return warehouse.build_dim_store(_typed(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the staged feed: observed sale dates only."""
    return warehouse.build_dim_date(_typed(spark, folder))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts of the staged feed, keyed to its store and date dimensions."""
    typed = _typed(spark, folder)
    return warehouse.build_fact_sales(typed, warehouse.build_dim_store(typed),
                                      warehouse.build_dim_date(typed))


# ------------------------------------------------------------------ loads

def load_warehouse_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Full tolerant load of the staged feed into a new warehouse folder."""
    return warehouse.load_warehouse_tolerant(read_staging(spark, folder),
                                             fresh_folder(spark, "warehouse"))


def load_warehouse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing strict load of the staged feed into a new warehouse folder."""
    return warehouse.load_warehouse_strict(read_staging(spark, folder),
                                           fresh_folder(spark, "warehouse"))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the eleven report tables (in a new report folder) from the warehouse snapshot."""
    return reports.refresh_reports(read_warehouse(spark, folder), fresh_folder(spark, "reports"))


def publish_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per staged record, in arrival order."""
    return message_sources.feed_messages(read_staging(spark, folder))


# ------------------------------------------------------------------ quality

def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated primary and unique key values of the warehouse snapshot."""
    return quality.check_unique_keys(read_warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse references without a member."""
    return quality.check_foreign_keys(read_warehouse(spark, folder))


def check_domains_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that break their warehouse column's domain."""
    return quality.check_domains(read_staging(spark, folder))


def profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, padding, variety and the most common value of every column of the staged feed."""
    return quality.profile_columns(read_staging(spark, folder))


# ------------------------------------------------------------------ reports

def _wh(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the fact, customer, product, store and date tables."""
    return reports.table_row_counts(*_wh(spark, folder, "fact_sales", "dim_customer",
                                         "dim_product", "dim_store", "dim_date"))


def top10_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the largest quantity sold."""
    return reports.top10_items_report(*_wh(spark, folder, "fact_sales", "dim_product"))


def revenue_by_item_group(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and distinct products sold per product category."""
    return reports.revenue_by_item_group(*_wh(spark, folder, "fact_sales", "dim_product"))


def item_quality_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Every sold product with its stored rating and review count."""
    return reports.item_quality_analysis(*_wh(spark, folder, "fact_sales", "dim_product"))


def top10_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sold products with the highest rating."""
    return reports.top10_rated_items(*_wh(spark, folder, "fact_sales", "dim_product"))


def most_reviewed_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sold products with the most reviews."""
    return reports.most_reviewed_items(*_wh(spark, folder, "fact_sales", "dim_product"))


def top5_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five product names with the largest revenue."""
    return reports.top5_products_by_revenue(*_wh(spark, folder, "fact_sales", "dim_product"))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest- and lowest-rated sold products."""
    return reports.rating_extremes(*_wh(spark, folder, "fact_sales", "dim_product"))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation between stored rating and quantity sold."""
    return reports.rating_sales_correlation(*_wh(spark, folder, "fact_sales", "dim_product"))


def top10_buyers_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who spent most."""
    return reports.top10_buyers_report(*_wh(spark, folder, "fact_sales", "dim_customer"))


def avg_check_per_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, average sale and sales count of every buying customer."""
    return reports.avg_check_per_buyer(*_wh(spark, folder, "fact_sales", "dim_customer"))


def buyers_by_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per country."""
    return reports.buyers_by_country_report(*_wh(spark, folder, "fact_sales", "dim_customer"))


def monthly_sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and average sale per month."""
    return reports.monthly_sales_analysis(*_wh(spark, folder, "fact_sales", "dim_date"))


def monthly_sales_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and revenue per month."""
    return reports.monthly_sales_counts(*_wh(spark, folder, "fact_sales", "dim_date"))


def yearly_sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and quantity per year."""
    return reports.yearly_sales_analysis(*_wh(spark, folder, "fact_sales", "dim_date"))


def revenue_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return reports.revenue_period_comparison(*_wh(spark, folder, "fact_sales", "dim_date"))


def top5_outlets_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five stores with the largest revenue."""
    return reports.top5_outlets_report(*_wh(spark, folder, "fact_sales", "dim_store"))


def avg_check_per_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, average sale and sales count of every selling store."""
    return reports.avg_check_per_outlet(*_wh(spark, folder, "fact_sales", "dim_store"))


def outlets_by_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales count per store city and country."""
    return reports.outlets_by_city_report(*_wh(spark, folder, "fact_sales", "dim_store"))


def top5_vendors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five suppliers whose products earned most."""
    return reports.top5_vendors_report(*_wh(spark, folder, "fact_sales", "dim_product",
                                            "dim_supplier"))


def avg_price_per_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, mean sold price and sales count of every selling supplier."""
    return reports.avg_price_per_vendor(*_wh(spark, folder, "fact_sales", "dim_product",
                                             "dim_supplier"))


def vendors_by_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales count per supplier country."""
    return reports.vendors_by_country_report(*_wh(spark, folder, "fact_sales", "dim_product",
                                                  "dim_supplier"))


# ------------------------------------------------------------------ behaviour

def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy on the same day, and how much more often than chance."""
    return behaviour.items_bought_together(read_table(spark, folder, "fact_sales"))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who come back, by month of first purchase."""
    return behaviour.buyer_retention(*_wh(spark, folder, "fact_sales", "dim_date"))


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of customer attributes with the period of each."""
    return behaviour.build_customer_history(read_staging(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected sales of every product in the next three months, and in the last three as a test."""
    return demand.forecast_product_demand(*_wh(spark, folder, "fact_sales", "dim_date"))


# ------------------------------------------------------------------ stream

def _admitted(spark: SparkSession, folder: str) -> DataFrame:
    return decode.admit_messages(decode.decode_messages(read_messages(spark, folder)))


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and field count of every message."""
    return decode.decode_messages(read_messages(spark, folder)).select(
        "topic_partition", "msg_offset", "kind", "field_count")


def stream_admit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected, with a reason, for every message."""
    return _admitted(spark, folder).select("topic_partition", "msg_offset", "accepted", "reason")


def stream_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One status line per message."""
    return decode.status_lines(_admitted(spark, folder))


def stream_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Received, accepted and failed message totals."""
    return decode.counters(_admitted(spark, folder))


def _accepted(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of accepted messages, written once because members number them in several passes.

    Writing before the filter keeps the filter from being pushed into the cleaning expressions.
    """
    checkpoint_dir(spark)
    admitted = _admitted(spark, folder).select(*decode.ARRIVAL_COLUMNS, "accepted", *columns)
    return admitted.checkpoint().where("accepted")


def stream_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    return members.new_suppliers(_accepted(spark, folder, *schema.SUPPLIER_ATTRS), empty["dim_supplier"])


def stream_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    accepted = _accepted(spark, folder, "sale_product_id", *schema.PRODUCT_ATTRS, *schema.SUPPLIER_ATTRS)
    suppliers = members.new_suppliers(accepted, empty["dim_supplier"])
    return members.new_products(accepted, empty["dim_product"], suppliers)


def stream_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    return members.new_customers(_accepted(spark, folder, "sale_customer_id", *schema.CUSTOMER_ATTRS), empty["dim_customer"])


def stream_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    return members.new_sellers(_accepted(spark, folder, "sale_seller_id", *schema.SELLER_ATTRS), empty["dim_seller"])


def stream_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    return members.new_stores(_accepted(spark, folder, *schema.STORE_ATTRS), empty["dim_store"])


def stream_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dates the streaming load creates from the message log."""
    empty = members.empty_warehouse(spark)
    return members.new_dates(_accepted(spark, folder, "sale_date"), empty["dim_date"])


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Facts the streaming load appends from the message log."""
    empty = members.empty_warehouse(spark)
    accepted = _accepted(spark, folder, "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_date",
                         "sale_quantity", "sale_total_price", *schema.STORE_ATTRS)
    stores = members.new_stores(accepted, empty["dim_store"])
    dates = members.new_dates(accepted, empty["dim_date"])
    return members.new_facts(accepted, empty["fact_sales"], stores, dates)


def late_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day, accepted messages dated more than 30 days back or in the future.

    The admitted log is written first: the aggregate reads the admission verdict several times,
    and inlining it into each aggregate input would repeat the whole cleaning per use.
    """
    checkpoint_dir(spark)
    admitted = _admitted(spark, folder).select("received_at", "accepted", "sale_date", "sale_total_price")
    return monitor.late_sales_by_day(admitted.checkpoint())


def feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message bodies received more than once, with first and last delivery."""
    return monitor.feed_redeliveries(read_messages(spark, folder))


def stream_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the message log from the earliest offset into a new, empty warehouse.

    The log is read as a file stream; the query runs until all available messages are loaded and
    returns the committed row count of each table.
    """
    root = fresh_folder(spark, "stream-warehouse")
    stream = message_sources.message_table_stream(spark, table_path(folder, "feed_messages"))
    stream_loader.start_stream_load(stream, root, available_now=True).awaitTermination()
    return stream_loader.stream_table_counts(spark, root)


def stream_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the message log into a new warehouse whose report tables follow every batch.

    Returns the number of rows and the revenue of each report at the end.
    """
    root = fresh_folder(spark, "stream-warehouse")
    stream = message_sources.message_table_stream(spark, table_path(folder, "feed_messages"))
    stream_loader.start_stream_load(stream, root, available_now=True, with_reports=True).awaitTermination()
    return live_reports.report_summary(stream_loader.stream_store(spark, root))
