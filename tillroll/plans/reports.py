"""Sales reports over the star schema.

Every report first aggregates the fact table by the dimension key it needs (map-side partial
aggregation, so a hot product or store is combined before the shuffle), and only then joins the
much smaller per-key result to the dimension. Money is summed exactly as decimal and returned as
double; an average is the exact sum over the number of non-NULL amounts. Facts whose key is NULL or
has no member drop out through the inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.relational import mean_of, money, top_k


def _per_key(facts, key: str) -> DataFrame:
    """Per-key totals: revenue (exact), quantity, non-NULL amounts and fact rows.

    ``facts`` is the fact table, or precomputed ``Totals``.
    """
    if isinstance(facts, Totals):
        return facts.per_key(key)
    return (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum("sale_quantity").alias("quantity"),
            F.count("sale_total_price").alias("amounts"),
            F.count(F.lit(1)).alias("facts"),
        )
    )


# ------------------------------------------------------------------ products

def item_quality_analysis(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Every product that sold: stored rating and review count beside quantity and revenue."""
    sold = _per_key(facts, "product_id")
    return (
        sold.join(products.select("product_id", "product_name", "product_category",
                                  "product_rating", "product_reviews"), "product_id")
        .select(
            F.col("product_id").alias("item_id"),
            F.col("product_name").alias("item_name"),
            F.col("product_category").alias("item_category"),
            F.col("product_rating").cast("double").alias("avg_score"),
            F.col("product_reviews").cast("bigint").alias("feedback_count"),
            F.col("quantity").cast("bigint").alias("total_quantity"),
            money("revenue").alias("total_revenue"),
        )
    )


def top10_items_report(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The ten products with the largest quantity sold."""
    items = item_quality_analysis(facts, products)
    return top_k(items, "total_quantity", 10, "item_id").select(
        "item_id", "item_name", "item_category", "total_quantity", "total_revenue",
        "avg_score", "feedback_count",
    )


def top10_rated_items(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The ten sold products with the highest stored rating."""
    return top_k(item_quality_analysis(facts, products), "avg_score", 10, "item_id")


def most_reviewed_items(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The ten sold products with the most reviews."""
    return top_k(item_quality_analysis(facts, products), "feedback_count", 10, "item_id")


def revenue_by_item_group(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity and number of distinct sold products per category."""
    sold = _per_key(facts, "product_id")
    return (
        sold.join(products.select("product_id", "product_category"), "product_id")
        .groupBy(F.col("product_category").alias("item_category"))
        .agg(
            money(F.sum("revenue")).alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("item_count"),
        )
    )


def top5_products_by_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The five product names with the largest revenue; products sharing a name merge."""
    sold = _per_key(facts, "product_id")
    by_name = (
        sold.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"),
             money(F.sum("revenue")).alias("revenue"))
    )
    return top_k(by_name, "revenue", 5, "product_name", nulls_last_tie=True)


def rating_extremes(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The ten highest- and ten lowest-rated sold products, labelled and ranked 1..10."""
    rated = item_quality_analysis(facts, products).where(F.col("avg_score").isNotNull())
    high = top_k(rated, "avg_score", 10, "item_id").withColumn("extreme", F.lit("highest"))
    low = top_k(rated, "avg_score", 10, "item_id", descending=False) \
        .withColumn("extreme", F.lit("lowest"))
    both = high.unionByName(low)
    # At most 20 rows: ranking them needs no distributed plan.
    w = Window.partitionBy("extreme").orderBy(
        F.when(F.col("extreme") == "highest", -F.col("avg_score")).otherwise(F.col("avg_score")),
        "item_id",
    )
    return both.select(
        "extreme", F.row_number().over(w).cast("int").alias("position"),
        "item_id", "item_name", "avg_score", "total_quantity",
    )


def rating_sales_correlation(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Pearson correlation of stored rating and quantity sold over sold products.

    NULL with fewer than two pairs or when either side is constant.
    """
    pairs = (
        _per_key(facts, "product_id")
        .join(products.select("product_id", "product_rating"), "product_id")
        .select(F.col("product_rating").cast("double").alias("x"),
                F.col("quantity").cast("double").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    r = F.when((F.col("pair_count") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return stats.select(F.col("pair_count").cast("bigint"), r.alias("correlation"))


# ------------------------------------------------------------------ customers

def avg_check_per_buyer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, average sale and number of sales for every customer who bought."""
    spent = _per_key(facts, "customer_id")
    return (
        spent.join(customers.select("customer_id", "customer_first_name", "customer_last_name",
                                    "customer_country"), "customer_id")
        .select(
            F.col("customer_id").alias("buyer_id"),
            F.concat_ws(" ", "customer_first_name", "customer_last_name").alias("full_name"),
            F.col("customer_country").alias("country"),
            money("revenue").alias("total_spent"),
            mean_of("revenue", "amounts").alias("avg_transaction"),
            F.col("facts").alias("order_count"),
        )
    )


def top10_buyers_report(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """The ten customers who spent most."""
    return top_k(avg_check_per_buyer(facts, customers), "total_spent", 10, "buyer_id")


def buyers_by_country_report(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customers with at least one sale, per country as stored."""
    buyers = _per_key(facts, "customer_id").select("customer_id")
    return (
        buyers.join(customers.select("customer_id", "customer_country"), "customer_id")
        .groupBy(F.col("customer_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("buyer_count"))
    )


# ------------------------------------------------------------------ time

def _per_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    per_date = _per_key(facts, "date_id")
    return (
        per_date.join(dates.select("date_id", "year", "month"), "date_id")
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
             F.sum("amounts").alias("amounts"), F.sum("facts").alias("facts"))
    )


def monthly_sales_analysis(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, quantity and average sale per month with sales, in time order."""
    return (
        _per_month(facts, dates)
        .select(
            F.col("year").alias("year_num"), F.col("month").alias("month_num"),
            money("revenue").alias("total_revenue"),
            F.col("quantity").cast("bigint").alias("total_quantity"),
            mean_of("revenue", "amounts").alias("avg_transaction_value"),
        )
        .orderBy("year_num", "month_num")
    )


def monthly_sales_counts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Number of sales and revenue per month with sales, in time order."""
    return (
        _per_month(facts, dates)
        .select("year", "month", F.col("facts").alias("sales_count"),
                money("revenue").alias("total_revenue"))
        .orderBy("year", "month")
    )


def yearly_sales_analysis(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and quantity per year with sales, in year order."""
    per_date = _per_key(facts, "date_id")
    return (
        per_date.join(dates.select("date_id", "year"), "date_id")
        .groupBy(F.col("year").alias("year_num"))
        .agg(money(F.sum("revenue")).alias("total_revenue"),
             F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy("year_num")
    )


def revenue_period_comparison(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with absolute and relative change.

    A month without sales is not bridged: the next month's previous revenue is NULL.
    """
    months = _per_month(facts, dates).select(
        "year", "month", "revenue",
        (F.col("year") * 12 + F.col("month") - 1).alias("_tr_index"),
    )
    prev = months.select((F.col("_tr_index") + 1).alias("_tr_index"),
                         F.col("revenue").alias("prev"))
    joined = months.join(prev, "_tr_index", "left")
    change = F.col("revenue") - F.col("prev")
    return joined.select(
        F.col("year").cast("int").alias("year_num"), F.col("month").cast("int").alias("month_num"),
        money("revenue").alias("total_revenue"),
        money("prev").alias("prev_revenue"),
        money(change).alias("abs_change"),
        F.when(F.col("prev") != 0, F.try_divide(change.cast("double"),
                                                 F.col("prev").cast("double"))).alias("rel_change"),
    ).orderBy("year_num", "month_num")


# ------------------------------------------------------------------ stores

def avg_check_per_outlet(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, average sale and number of sales for every store that sold."""
    per_store = _per_key(facts, "store_id")
    return (
        per_store.join(stores.select("store_id", "store_name", "store_city", "store_country"),
                       "store_id")
        .select(
            F.col("store_id").alias("outlet_id"),
            F.col("store_name").alias("outlet_name"),
            F.col("store_city").alias("outlet_city"),
            F.col("store_country").alias("outlet_country"),
            money("revenue").alias("total_revenue"),
            mean_of("revenue", "amounts").alias("avg_transaction"),
            F.col("facts").alias("order_count"),
        )
    )


def top5_outlets_report(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """The five stores with the largest revenue."""
    return top_k(avg_check_per_outlet(facts, stores), "total_revenue", 5, "outlet_id")


def outlets_by_city_report(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and number of sales per store city and country as stored."""
    per_store = _per_key(facts, "store_id")
    return (
        per_store.join(stores.select("store_id", "store_city", "store_country"), "store_id")
        .groupBy(F.col("store_city").alias("outlet_city"),
                 F.col("store_country").alias("outlet_country"))
        .agg(money(F.sum("revenue")).alias("total_revenue"),
             F.sum("facts").cast("bigint").alias("order_count"))
    )


# ------------------------------------------------------------------ suppliers

def _per_supplier(facts: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per-supplier totals, each sale credited to its product's stored supplier.

    The mean sold price weights each product's price by its number of facts.
    """
    sold = _per_key(facts, "product_id")
    priced = sold.join(products.select("product_id", "supplier_id", "product_price"), "product_id")
    per_supplier = (
        priced.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("facts").alias("facts"),
            F.sum(F.col("product_price") * F.col("facts")).alias("price_sum"),
            F.sum(F.when(F.col("product_price").isNotNull(), F.col("facts"))).alias("priced"),
        )
    )
    return per_supplier.join(
        suppliers.select("supplier_id", "supplier_name", "supplier_country"), "supplier_id")


def avg_price_per_vendor(facts: DataFrame, products: DataFrame,
                         suppliers: DataFrame) -> DataFrame:
    """Revenue, mean sold product price and number of sales for every supplier that sold."""
    return _per_supplier(facts, products, suppliers).select(
        F.col("supplier_id").alias("vendor_id"),
        F.col("supplier_name").alias("vendor_name"),
        F.col("supplier_country").alias("vendor_country"),
        money("revenue").alias("total_revenue"),
        mean_of("price_sum", "priced").alias("avg_item_price"),
        F.col("facts").cast("bigint").alias("order_count"),
    )


def top5_vendors_report(facts: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The five suppliers whose products earned most."""
    return top_k(avg_price_per_vendor(facts, products, suppliers), "total_revenue", 5, "vendor_id")


def vendors_by_country_report(facts: DataFrame, products: DataFrame,
                              suppliers: DataFrame) -> DataFrame:
    """Revenue and number of sales per supplier country."""
    return (
        _per_supplier(facts, products, suppliers)
        .groupBy(F.col("supplier_country").alias("vendor_country"))
        .agg(money(F.sum("revenue")).alias("total_revenue"),
             F.sum("facts").cast("bigint").alias("order_count"))
    )


# ------------------------------------------------------------------ load check

def table_row_counts(facts: DataFrame, customers: DataFrame, products: DataFrame,
                     stores: DataFrame, dates: DataFrame) -> DataFrame:
    """Row counts of the fact, customer, product, store and date tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                            "row_count")
        for name, df in [("fact_sales", facts), ("dim_customer", customers),
                         ("dim_product", products), ("dim_store", stores), ("dim_date", dates)]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Report tables refreshed together, with the declared sort key of each.
REPORT_SORT_KEYS = {
    "top10_items_report": ["item_id"],
    "revenue_by_item_group": ["item_category"],
    "top10_buyers_report": ["buyer_id"],
    "buyers_by_country_report": ["country"],
    "monthly_sales_analysis": ["year_num", "month_num"],
    "yearly_sales_analysis": ["year_num"],
    "top5_outlets_report": ["outlet_id"],
    "outlets_by_city_report": ["outlet_city", "outlet_country"],
    "top5_vendors_report": ["vendor_id"],
    "vendors_by_country_report": ["vendor_country"],
    "item_quality_analysis": ["item_id"],
}


def all_reports(wh: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven refreshable reports over one warehouse snapshot."""
    f, p, c = wh["fact_sales"], wh["dim_product"], wh["dim_customer"]
    s, sup, d = wh["dim_store"], wh["dim_supplier"], wh["dim_date"]
    return {
        "top10_items_report": top10_items_report(f, p),
        "revenue_by_item_group": revenue_by_item_group(f, p),
        "top10_buyers_report": top10_buyers_report(f, c),
        "buyers_by_country_report": buyers_by_country_report(f, c),
        "monthly_sales_analysis": monthly_sales_analysis(f, d),
        "yearly_sales_analysis": yearly_sales_analysis(f, d),
        "top5_outlets_report": top5_outlets_report(f, s),
        "outlets_by_city_report": outlets_by_city_report(f, s),
        "top5_vendors_report": top5_vendors_report(f, p, sup),
        "vendors_by_country_report": vendors_by_country_report(f, p, sup),
        "item_quality_analysis": item_quality_analysis(f, p),
    }


FACT_KEYS = ["product_id", "customer_id", "store_id", "date_id"]


def fact_totals(facts: DataFrame) -> DataFrame:
    """Per-key totals of the facts for every report key, from one scan of the fact table.

    One grouping set per key: each fact row is counted under its product, customer, store and
    date, partially aggregated on the map side, and only the per-key totals are shuffled. The
    result has one row per (key column, key value) and is as small as the dimensions.
    """
    return facts.groupingSets([[F.col(k)] for k in FACT_KEYS], *FACT_KEYS).agg(
        F.grouping_id().alias("_tr_set"),
        F.sum("sale_total_price").alias("revenue"),
        F.sum("sale_quantity").alias("quantity"),
        F.count("sale_total_price").alias("amounts"),
        F.count(F.lit(1)).alias("facts"),
    )


class Totals:
    """Fact totals by key, standing in for the fact table in the report functions."""

    def __init__(self, totals: DataFrame):
        self.totals = totals

    def per_key(self, key: str) -> DataFrame:
        bit = len(FACT_KEYS) - 1 - FACT_KEYS.index(key)
        # grouping_id() has a 0 bit for each grouped column: this key alone is grouped.
        mask = ((1 << len(FACT_KEYS)) - 1) ^ (1 << bit)
        return (self.totals.where((F.col("_tr_set") == mask) & F.col(key).isNotNull())
                .select(key, "revenue", "quantity", "amounts", "facts"))


def refresh_reports(wh: dict[str, DataFrame], root: str) -> DataFrame:
    """Replaces all eleven report tables under ``root`` from one warehouse snapshot.

    The fact table is scanned once into per-key totals (cached; small), and every report is built
    from those; each report is written sorted by its declared key. Readers switch to the new
    tables only when all eleven are written. Returns (report_name, row_count).
    """
    from tillroll.sources.store import FULL, TableStore

    totals = fact_totals(wh["fact_sales"]).persist()
    try:
        reports = all_reports({**wh, "fact_sales": Totals(totals)})
        spark = wh["fact_sales"].sparkSession
        store = TableStore(spark, root, {name: df.schema for name, df in reports.items()})
        load = store.begin(FULL)
        for name, df in reports.items():
            store.write(load, name, df, REPORT_SORT_KEYS[name])
        counts = store.written_rows(load, list(reports))
        store.commit(load, counts)
    finally:
        totals.unpersist()
    return spark.createDataFrame([(n, int(counts[n])) for n in REPORT_SORT_KEYS],
                                 "report_name string, row_count bigint")
