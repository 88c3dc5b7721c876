"""Relational databases as sources and sinks of staging, warehouse and report tables.

Reads split a table into parallel range scans on a numeric key; writes append to dimension and
fact tables, and replace report tables by truncating them, which keeps the table definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int | None, int | None]:
    """Smallest and largest ``column`` value, computed by the database (one row is read)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Every row of ``table``; with ``partition_column`` read as parallel key-range scans.

    The range scans cover the whole key range and rows with a NULL key (the first range also
    takes NULLs), so each row is read exactly once whatever the number of splits.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, n), properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000) -> None:
    """Appends the rows to an existing table (dimensions and facts)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  batch_size: int = 10_000) -> None:
    """Empties the table and writes the rows, keeping its definition (report tables)."""
    (df.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
