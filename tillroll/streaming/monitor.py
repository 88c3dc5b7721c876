"""Monitoring the message feed: late or future-dated sales and redelivered messages.

Both read the raw message log (or any batch of it) and aggregate map-side before shuffling, so a
day or a body holding a large share of the log is combined early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sale is late when its date lies more than this many days before the broker's receipt day.
LATE_AFTER_DAYS = 30


def late_sales_by_day(admitted: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per broker day: messages, accepted ones, and accepted ones dated late or in the future.

    ``admitted`` is the output of ``decode.admit_messages``. Lateness compares the sale date with
    the calendar day of ``received_at``; revenue is the exact sum of their amounts, as double.
    """
    day = F.to_date("received_at")
    accepted = F.col("accepted")
    late = accepted & (F.datediff(day, F.col("sale_date")) > late_after_days)
    future = accepted & (F.col("sale_date") > day)
    return (
        admitted.groupBy(day.alias("received_day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(accepted).alias("accepted"),
            F.count_if(late).alias("late_sales"),
            F.sum(F.when(late, F.col("sale_total_price"))).cast("double").alias("late_revenue"),
            F.count_if(future).alias("future_sales"),
        )
        .orderBy("received_day")
    )


def feed_redeliveries(messages: DataFrame) -> DataFrame:
    """Message bodies received more than once, with their first and last delivery.

    Bodies are identified by their MD5 digest; NULL bodies are not counted. First and last follow
    arrival order (broker time, partition, offset).
    """
    arrival = F.struct("received_at", "topic_partition", "msg_offset")
    return (
        messages.where(F.col("msg_value").isNotNull())
        .groupBy(F.md5("msg_value").alias("body_md5"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
        .where(F.col("deliveries") > 1)
        .select(
            "body_md5", "deliveries",
            F.col("first.topic_partition").alias("first_partition"),
            F.col("first.msg_offset").alias("first_offset"),
            F.col("last.topic_partition").alias("last_partition"),
            F.col("last.msg_offset").alias("last_offset"),
        )
    )
