"""The sales feed as a message stream: publishing staged records and reading the topic back.

A message body is one JSON object with exactly the 50 staging field names and string values; a
NULL field is sent as the empty string and non-ASCII text is written as itself. Messages carry no
key. Topic and file sinks hold the same rows; only the transport differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parsing import batch_arrival_order
from tillroll.operators.keys import dense_keys
from tillroll.sources.csv_feed import stage_csv


def feed_messages(staging: DataFrame) -> DataFrame:
    """One message per staged row, in arrival order: load_file, load_line and body."""
    body = F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                                for c in schema.STAGING_COLUMNS]))
    return (
        staging.select("load_file", "load_line", body.alias("body"))
        .orderBy(*batch_arrival_order())
    )


def messages_from_csv(spark: SparkSession, pattern: str, multiline: bool = True) -> DataFrame:
    """Messages for every record of the CSV files matching ``pattern``; no match is an error."""
    return feed_messages(stage_csv(spark, pattern, multiline))


def send_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Sends every body to a Kafka topic with acknowledged delivery from all replicas."""
    (messages.select(F.col("body").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .option("kafka.retries", "3")
     .option("topic", topic)
     .save())


def write_message_files(messages: DataFrame, path: str) -> None:
    """Writes the messages as Parquet files a file-based stream can read (see ``message_stream``).

    They form one partition with offsets 0, 1, ... in arrival order.
    """
    numbered = dense_keys(messages, batch_arrival_order(), "msg_offset", start=-1)
    (numbered.select(
        F.lit(0).cast("int").alias("topic_partition"),
        "msg_offset",
        F.current_timestamp().alias("received_at"),
        F.col("body").alias("msg_value"),
    ).write.mode("errorifexists").parquet(path))


def message_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streams a message table stored as one Parquet file or as a folder of part files.

    Fails if there is nothing at ``path``.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place)
    if found.isDirectory():
        return message_stream(spark, folder=path)
    folder, _, name = path.rpartition("/")
    return message_stream(spark, folder=folder, file_glob=name)


def message_stream(spark: SparkSession, *, kafka_servers: str | None = None,
                   topic: str | None = None, folder: str | None = None,
                   file_glob: str | None = None, files_per_batch: int | None = None,
                   offsets_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of messages from the earliest offset: partition, offset, time, body.

    Reads a Kafka topic (``offsets_per_batch`` caps a micro-batch), or Parquet message files of
    ``feed_messages``'s schema in a folder (optionally only files matching ``file_glob``;
    ``files_per_batch`` caps a micro-batch).
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if offsets_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", offsets_per_batch)
        return (
            reader.load()
            .select(F.col("partition").cast("int").alias("topic_partition"),
                    F.col("offset").alias("msg_offset"),
                    F.col("timestamp").alias("received_at"),
                    F.col("value").cast("string").alias("msg_value"))
        )
    reader = spark.readStream.schema(schema.MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
