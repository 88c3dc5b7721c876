"""What customers do over time: products bought together, returning buyers, and changed attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parsing import file_number
from tillroll.plans import profiles

#: Products of a larger basket are dealt into blocks of about this many, which meet in pairs.
BASKET_BLOCK = 1000


def items_bought_together(facts: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that some basket holds, with basket counts and lift.

    A basket is what one customer bought on one date; a product counts once. Returns
    (first_item_id, second_item_id, basket_count, first_baskets, second_baskets, lift), where lift is
    the number of shared baskets over the number expected if products were bought independently.

    Pairs form inside a basket by a join on its key. A basket with very many products is dealt into
    blocks, and each pair of blocks has a join key of its own, so no task has to pair the whole basket.
    """
    basket = ["customer_id", "date_id"]
    items = facts.select(*basket, "product_id").dropna().distinct()
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("size"))
    large = sizes.where(F.col("size") > block).select(*basket, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    dealt = (items.join(large, basket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select(*basket, F.col("product_id").alias("first_item_id"), F.col("own").alias("i"), every.alias("k"))
    second = dealt.select(*basket, F.col("product_id").alias("second_item_id"), F.col("own").alias("k"), every.alias("i"))
    pairs = (first.join(second, [*basket, "i", "k"]).where("first_item_id < second_item_id")
             .groupBy("first_item_id", "second_item_id").agg(F.count(F.lit(1)).alias("basket_count")))
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (pairs.join(held.select(F.col("product_id").alias("first_item_id"), F.col("baskets").alias("first_baskets")), "first_item_id")
             .join(held.select(F.col("product_id").alias("second_item_id"), F.col("baskets").alias("second_baskets")), "second_item_id"))
    total = sizes.agg(F.count(F.lit(1)).cast("double")).scalar()
    return pairs.select(
        "first_item_id", "second_item_id", "basket_count", "first_baskets", "second_baskets",
        (F.col("basket_count") * total / (F.col("first_baskets").cast("double") * F.col("second_baskets"))).alias("lift"))


def month_number(date: str | Column) -> Column:
    """Months since year 0, so that calendar months can be subtracted."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: str | Column) -> Column:
    """The first day of a month given by its number."""
    number = F.col(number) if isinstance(number, str) else number
    return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)).cast("int") + 1, F.lit(1))


def buyer_retention(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """How many customers bought again, by month of their first purchase and months since.

    Returns (cohort_month, months_after, cohort_size, active_buyers, retention) for every month from a
    cohort's first to the last month with a sale; months in which nobody of the cohort bought have 0.
    """
    bought = (facts.select("customer_id", "date_id").dropna().distinct()
              .join(dates.select("date_id", month_number("full_date").alias("month")), "date_id")
              .select("customer_id", "month").distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = (bought.withColumn("cohort", cohort)
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    # From here on there is one row for each pair of calendar months at most.
    last = F.max(F.col("cohort") + F.col("months_after")).over(Window.partitionBy(F.lit(0)))
    grid = (active.withColumn("last", last).where("months_after = 0")
            .select("cohort", F.col("active_buyers").alias("cohort_size"),
                    F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_after")))
    filled = grid.join(active, ["cohort", "months_after"], "left").withColumn(
        "active_buyers", F.coalesce("active_buyers", F.lit(0).cast("bigint")))
    return filled.select(month_start("cohort").alias("cohort_month"), F.col("months_after").cast("int"), "cohort_size",
                         "active_buyers", (F.col("active_buyers") / F.col("cohort_size")).alias("retention"))


def build_customer_history(staging: DataFrame) -> DataFrame:
    """Versions of every customer's attributes with the period in which each was valid.

    Values are cleaned by the streaming profile; rows without a customer id or sale date are left out.
    The last row of a date, in arrival order, gives the customer's attributes on that date. A version
    begins on the first date whose attributes differ from those before, and ends where the next one
    begins; the last one has no end.
    """
    cleaned = profiles.clean_stream(staging).where("sale_customer_id is not null and sale_date is not null")
    arrival = F.struct(file_number().alias("file"), "load_file", "load_line")
    states = (cleaned.groupBy(F.col("sale_customer_id").alias("customer_id"), F.col("sale_date").alias("valid_from"))
              .agg(F.max_by(F.struct(*schema.CUSTOMER_ATTRS), arrival).alias("state")))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "customer_id", F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")
