"""Staging sales records from CSV files.

Files have a header, a comma delimiter and ``"`` as both quote and escape. Fields bind by
position to the 50 text columns. An unquoted empty field is NULL and a quoted empty field ``""``
is the empty string; embedded commas, quotes and newlines stay inside their field. A malformed
record fails the whole load.

Every record also gets its lineage: the file name and its line (record) number in that file, with
the header as line 1. CSV has no row index, so the position is rebuilt from each row's position in
its read partition and the per-file-block row counts (one small row per file block).

A newline ends a record only outside quotes, which a reader in the middle of a file cannot see. Yet an
even number of quotes lies before every place outside them. So large files are read as lines, in
blocks by many tasks, and running counts of quotes, within each block and over the blocks before it,
tell which lines begin a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema

# A stand-in that never occurs in the data, so only unquoted empty fields read as NULL while a
# quoted "" stays the empty string.
_NULL_MARK = "\u0001"
_POSITION_BITS = 33


def read_csv_records(spark: SparkSession, paths: list[str] | str, multiline: bool = True) -> DataFrame:
    """The 50 text columns of every record of the given files or glob patterns.

    ``multiline`` allows newlines inside quoted fields; each file is then read by one task.
    """
    return (
        spark.read.schema(schema.CSV_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARK)
        .option("encoding", "UTF-8")
        .csv(paths)
    )


def _file_name() -> Column:
    # Spark reports file names URL-encoded; '+' is literal in a path, so protect it first.
    return F.try_url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _before(column: str) -> Column:
    """Sum of ``column`` over all earlier blocks of a file."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def stage_split_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The same staged feed as ``stage_csv``, with every file read in blocks by many tasks.

    Fields may hold newlines. A record whose quotes never close fails the load.
    """
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", _file_name().alias("load_file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("pos"),
        (F.length("value") - F.length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"))
    # One task reads a block from its beginning to its end, so ``pos`` rises within it.
    so_far = Window.partitionBy("path", "block").orderBy("pos")
    lines = lines.withColumn("odd", (F.sum("quotes").over(so_far) - F.col("quotes")) % 2)
    filled = ~value.isin("", "\r")
    blocks = (lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(filled & (F.col("odd") == 0)).alias("even_begins"),
        F.count_if(filled & (F.col("odd") == 1)).alias("odd_begins"))
        .withColumn("inside", _before("quotes") % 2)
        .withColumn("begins", F.when(F.col("inside") == 0, F.col("even_begins")).otherwise(F.col("odd_begins")))
        .withColumn("records", _before("begins")).select("path", "block", "inside", "records"))
    lines = lines.join(blocks, ["path", "block"])
    outside = F.col("odd") == F.col("inside")
    lines = (lines.withColumn("begins", outside & filled)
             .withColumn("load_line", F.col("records") + F.count_if("begins").over(so_far))
             .where(F.col("begins") | ~outside))
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "pos", "value")))
    broken = lines.where(~whole).groupBy("path", "load_file", "load_line").agg(
        F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    columns = ["load_file", "load_line", "value"]
    records = lines.where(whole).select(*columns).unionByName(broken.select(*columns)).where("load_line > 1")
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": _NULL_MARK}
    fields = F.from_csv(F.regexp_replace("value", r"\r\z", ""), schema.CSV_SCHEMA.simpleString()[7:-1].replace(":", " "), options)
    return records.select("load_file", "load_line", fields.alias("fields")).select("load_file", "load_line", "fields.*")


def stage_csv(spark: SparkSession, paths: list[str] | str, multiline: bool = True) -> DataFrame:
    """The staged feed of CSV files: load_file, load_line and the 50 text columns.

    Raises FileNotFoundError-like Spark errors when no file matches.
    """
    raw = read_csv_records(spark, paths, multiline).select(
        "*",
        _file_name().alias("load_file"),
        F.col("_metadata.file_path").alias("_tr_path"),
        F.col("_metadata.file_block_start").alias("_tr_block"),
        F.monotonically_increasing_id().alias("_tr_pos"),
    )
    part = F.shiftright("_tr_pos", _POSITION_BITS)
    local = F.col("_tr_pos") - F.shiftleft(part, _POSITION_BITS)
    blocks = (
        raw.select("_tr_path", "_tr_block", part.alias("_tr_part"), local.alias("_tr_local"))
        .groupBy("_tr_path", "_tr_block", "_tr_part")
        .agg(F.count(F.lit(1)).alias("_tr_rows"), F.min("_tr_local").alias("_tr_first"))
        .withColumn(
            "_tr_before",
            F.coalesce(
                F.sum("_tr_rows").over(
                    Window.partitionBy("_tr_path").orderBy("_tr_block")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_tr_rows")
    )
    # One row per file block: small next to the records; the planner broadcasts it when it fits.
    return (
        raw.withColumn("_tr_part", part)
        .join(blocks, ["_tr_path", "_tr_block", "_tr_part"])
        .withColumn(
            "load_line",
            (F.col("_tr_before") + (local - F.col("_tr_first")) + 2).cast("bigint"),
        )
        .select(*schema.STAGING_SCHEMA.fieldNames())
    )

