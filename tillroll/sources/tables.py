"""Reading the staged feed, the message log and warehouse snapshots kept as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; its schema comes from the files."""
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staged text feed: load_file, load_line and the 50 text columns."""
    return read_table(spark, folder, "sales_feed").select(*schema.STAGING_SCHEMA.fieldNames())


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log: partition, offset, broker time and body."""
    return read_table(spark, folder, "feed_messages").select(*schema.MESSAGE_SCHEMA.fieldNames())


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven warehouse tables of a snapshot folder."""
    return {name: read_table(spark, folder, name) for name in schema.WAREHOUSE_TABLES}
