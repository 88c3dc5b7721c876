"""Monthly demand of every product and a forecast of the next months.

Each product has a model of its own: a level that follows its monthly demand, by exponential
smoothing or as the median of the last year. Which of them, and how fast the level follows, is chosen
by the absolute error of one-month forecasts over the product's own past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.behaviour import month_number, month_start

MONTHS = 3
RATES = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)
MEDIAN_MONTHS = 12


def _smoothed(history: Column, rate: float) -> Column:
    """(absolute error of all one-month forecasts, forecast) of exponential smoothing.

    The first months weigh alike, until each counts for no more than ``rate``.
    """
    begin = F.struct(F.lit(0.0).alias("error"), F.lit(0.0).alias("level"), F.lit(0.0).alias("months"))

    def step(state: Column, actual: Column) -> Column:
        weight = F.greatest(F.lit(rate), 1 / (state["months"] + 1))
        return F.struct(
            F.when(state["months"] > 0, state["error"] + F.abs(actual - state["level"])).otherwise(F.lit(0.0)).alias("error"),
            (state["level"] + weight * (actual - state["level"])).alias("level"), (state["months"] + 1).alias("months"))

    return F.aggregate(history, begin, step, lambda s: F.struct(s["error"].alias("error"), s["level"].alias("level")))


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _recent_median(history: Column) -> Column:
    """(absolute error of all one-month forecasts, forecast) of the median of the last months."""
    def before(end: Column) -> Column:
        begin = F.greatest(end - MEDIAN_MONTHS, F.lit(0))
        return _median(F.slice(history, begin + 1, end - begin))

    errors = F.transform(history, lambda actual, i: F.when(i > 0, F.abs(actual - before(i))).otherwise(F.lit(0.0)))
    return F.struct(F.aggregate(errors, F.lit(0.0), lambda a, b: a + b).alias("error"), before(F.size(history)).alias("level"))


def forecast_product_demand(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Forecasts for the last three known months, from the time before them, and for the next three.

    Returns (product_id, month_start, actual_quantity, expected_quantity) for every product that sold:
    six rows each, with no actual quantity for months to come. A product first sold within the last
    three known months has an expectation of 0 for them.
    """
    monthly = (facts.where("product_id is not null and date_id is not null")
               .groupBy("product_id", "date_id").agg(F.sum("sale_quantity").alias("quantity"))
               .join(dates.select("date_id", month_number("full_date").alias("month")), "date_id")
               .groupBy("product_id", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))
    last = monthly.agg(F.max("month").alias("last"))
    months = F.map_from_entries(F.collect_list(F.struct("month", "quantity")))
    products = monthly.groupBy("product_id").agg(F.min("month").alias("first"), months.alias("sold")).join(F.broadcast(last))

    def demand(month: Column) -> Column:
        return F.coalesce(F.element_at("sold", month), F.lit(0).cast("bigint"))

    # One series up to three months before the end, and one up to the end.
    known = products.withColumn("end", F.explode(F.array(F.col("last") - MONTHS, F.col("last"))))
    history = F.when(F.col("first") <= F.col("end"), F.transform(
        F.sequence(F.least("first", "end"), F.col("end")), lambda m: demand(m).cast("double")))
    known = known.withColumn("history", F.coalesce(history, F.array().cast("array<double>")))
    models = F.array(*[_smoothed(F.col("history"), rate) for rate in RATES], _recent_median(F.col("history")))
    best = known.withColumn("expected", F.coalesce(F.array_min(models)["level"], F.lit(0.0)))
    rows = best.withColumn("month", F.explode(F.sequence(F.col("end") + 1, F.col("end") + MONTHS)))
    return rows.select("product_id", month_start("month").alias("month_start"),
                       F.when(F.col("month") <= F.col("last"), demand(F.col("month"))).alias("actual_quantity"),
                       F.greatest("expected", F.lit(0.0)).alias("expected_quantity"))
