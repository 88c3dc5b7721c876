"""Dense keys equal a global row number, whatever the partitioning, including tied copies."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.keys import dense_keys


def test_dense_keys_equal_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("b"),
        F.col("id").alias("v"),
    ).repartition(11)
    order = ["a", "b", "v"]
    numbered = dense_keys(df, order, "k", partitions=5)
    got = {r["v"]: r["k"] for r in numbered.collect()}
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), "v")
    want = {r["v"]: r["k"] for r in df.withColumn("k", F.row_number().over(w)).collect()}
    assert got == want


def test_dense_keys_start_and_ties(spark):
    # A hot key: 3,000 identical rows plus a few others must still get gapless numbers.
    hot = spark.range(3000).select(F.lit(1).alias("g"))
    other = spark.createDataFrame([(0,), (2,), (3,)], "g int")
    out = dense_keys(hot.unionByName(other).repartition(7), ["g"], "k", start=100)
    keys = sorted(r["k"] for r in out.collect())
    assert keys == list(range(101, 101 + 3003))
    by_group = {r["g"]: (r["lo"], r["hi"]) for r in
                out.groupBy("g").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()}
    assert by_group[0] == (101, 101) and by_group[1] == (102, 3101)
    assert by_group[2] == (3102, 3102) and by_group[3] == (3103, 3103)


def test_dense_keys_empty(spark):
    df = spark.createDataFrame([], "a int")
    assert dense_keys(df, ["a"], "k").count() == 0
