"""Continuous load of the message stream into the warehouse with Structured Streaming.

Each micro-batch is decoded, cleaned and admitted; rejected messages never reach a dimension.
The batch's new members and facts are then derived set-based against the tables committed by
earlier batches (``streaming.members``), written as one load of a ``TableStore`` (dimensions
before facts, the status lines last) and committed with a single log row.

Restarts and replays are safe: the streaming checkpoint records which offsets form each batch,
and a batch whose id is already committed is skipped, so no message is applied twice. A reset empties
all tables and begins a new checkpoint in one commit. Readers of the store see only committed batches. Messages within a batch are applied in arrival order
(broker time, partition, offset); batches must arrive in that order too, which a single ordered
topic partition or time-ordered files give.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema
from tillroll.sources.store import TableStore
from tillroll.streaming import live_reports, members
from tillroll.streaming.decode import admit_messages, decode_messages, status_lines

STREAM_KIND = "stream"

STATUS_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

STREAM_TABLES = schema.WAREHOUSE_TABLES + ["stream_status"]


#: A running stream gathers its tables' small loads after this many batches, and keeps as many
#: earlier states for readers that began with one.
COMPACT_EVERY, KEPT_STATES = 20, 20


def stream_store(spark: SparkSession, root: str) -> TableStore:
    """The tables of a streaming load under ``root``: the warehouse, its status lines and reports."""
    schemas = {**schema.WAREHOUSE_SCHEMAS, "stream_status": STATUS_SCHEMA, **live_reports.schemas(spark)}
    return TableStore(spark, root, schemas, fold={live_reports.TOTALS: live_reports.add_up})


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint folder, across restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int, stream_id: str = "",
                with_reports: bool = False) -> None:
    """Loads one micro-batch of raw messages; one that this stream committed before is skipped.

    ``with_reports`` also brings the report tables up to date, in the same commit.
    """
    state = store.state()
    if state.has_applied(stream_id, batch_id):
        return
    admitted = admit_messages(decode_messages(batch)).persist()
    try:
        existing = {name: store.table(name, state) for name in schema.WAREHOUSE_TABLES}
        existing["fact_sales"] = store.table("fact_sales", [])  # facts are only added to
        # Generated keys are gapless, so each table's next start is its start plus rows added.
        starts = {t: state.high_water.get(t, 0) for t in members.GENERATED_KEYS}
        load = store.begin(STREAM_KIND, batch_id, state=state, stream_id=stream_id)

        def materialize(name: str, rows: DataFrame) -> DataFrame:
            store.write(load, name, rows)
            return store.table(name, [load.load_id])

        members.new_rows(admitted.where("accepted"), existing, materialize, starts)
        store.write(load, "stream_status", status_lines(admitted))
        counts = store.written_rows(load, STREAM_TABLES)
        marks = {t: starts[t] + counts[t] for t in starts}
        if with_reports:
            counts |= live_reports.refresh(store, load)
        store.commit(load, counts, marks, replaced=live_reports.REPORTS if with_reports else ())
    finally:
        admitted.unpersist()


def start_stream_load(messages: DataFrame, root: str, checkpoint: str | None = None,
                      available_now: bool = False, processing_time: str | None = None,
                      with_reports: bool = False) -> StreamingQuery:
    """Starts or resumes the streaming load of ``messages`` (see ``sources.messages.message_stream``).

    Without a ``checkpoint`` folder the progress is kept under ``root``, in a folder of its own for
    each reset, so that after a reset the load begins at the earliest message.
    """
    spark = messages.sparkSession
    store = stream_store(spark, root)
    store.create()
    checkpoint = checkpoint or f"{store.root}/_progress/{store.state().generation:06d}"

    def load(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, stream_identity(spark, checkpoint), with_reports)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact()
            store.remove_unused(KEPT_STATES)

    writer = (
        messages.writeStream
        .foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .queryName(f"tillroll_stream_load_{abs(hash(root)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def reset_stream_load(messages: DataFrame, root: str, **options) -> StreamingQuery:
    """Empties the warehouse under ``root`` and loads the whole message stream into it again.

    One commit empties all tables, which keep their columns, and makes the earlier progress void:
    generated keys start at 1, and every message is applied anew. If the reload stops, resuming it with
    ``start_stream_load`` continues, and another reset starts over.
    """
    stream_store(messages.sparkSession, root).create(reset=True)
    return start_stream_load(messages, root, **options)


def stream_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the committed tables of a streaming load."""
    state = stream_store(spark, root).state()
    rows = [(name, state.rows(name)) for name in STREAM_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def progress_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running received, accepted and failed totals of a streaming load, from its status table.

    Read while the stream runs to watch progress; restarts never count a message twice because
    each committed batch holds each message once.
    """
    status = stream_store(spark, root).table("stream_status")
    return status.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("status") == "OK").alias("accepted"),
    ).select("received", "accepted", (F.col("received") - F.col("accepted")).alias("failed"))
