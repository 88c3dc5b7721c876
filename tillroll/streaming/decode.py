"""Decoding, cleaning and admitting feed messages, and their status lines.

Works on batch and streaming DataFrames alike (partition, offset, broker time, body), with native
expressions only: the body is parsed once into a VARIANT and every field is read from it.

* kind: 'malformed' (NULL or not JSON), 'empty' ({} [] null 0 false ""), 'other' (any other
  non-object) or 'object';
* an object is cleaned by the stream profile and admitted unless it lacks a product id or a valid
  sale date, or holds a value outside its warehouse column;
* every message gets one status line, OK or ERROR with a stable reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.plans.profiles import admission_reason, stream_clean

ARRIVAL_COLUMNS = ["received_at", "topic_partition", "msg_offset"]

_JSON_SPACE = " \t\n\r"  # whitespace JSON allows around a value


def arrival_order() -> list[Column]:
    """Message arrival order: broker time, then partition, then offset."""
    return [F.col(c).asc() for c in ARRIVAL_COLUMNS]


_FIELDS_SCHEMA = ", ".join(f"{c} string" for c in schema.STAGING_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds kind, field_count, record_id and the body's 50 fields as text (``f_<name>``).

    The body is validated as JSON; its kind comes from its first character, and
    emptiness from cheap checks on the text, so no value is re-serialised.
    """
    body = F.col("msg_value")
    text = F.trim(body, F.lit(_JSON_SPACE))
    head = F.substring(text, 1, 1)
    # The variant parser accepts trailing text after a value; a JSON document does not. Only a single
    # value stays valid both as the element of an array and as the value of a field.
    valid = (F.call_function("try_parse_json", F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.call_function("try_parse_json", F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    empty = (
        ((head == "{") & (F.size(F.json_object_keys(body)) == 0))
        | ((head == "[") & (F.json_array_length(body) == 0))
        | text.isin("null", "false", '""')
        | (head.rlike(r"[-0-9]") & (text.try_cast("double") == 0))
    )
    kind = (
        F.when(~F.coalesce(valid, F.lit(False)), F.lit("malformed"))
        .when(empty, F.lit("empty"))
        .when(head == "{", F.lit("object"))
        .otherwise(F.lit("other"))
    )
    decoded = messages.select("*", kind.alias("kind"))
    is_object = F.col("kind") == "object"
    # Fields bind by name: a missing one is NULL, unknown ones are ignored, numbers read as text.
    fields = F.from_json(F.when(is_object, body), _FIELDS_SCHEMA)
    return decoded.select(
        *messages.columns,
        "kind",
        F.when(is_object, F.size(F.json_object_keys(body))).cast("int").alias("field_count"),
        fields.alias("_tr_fields"),
    ).select(
        *messages.columns, "kind", "field_count",
        F.col("_tr_fields.id").alias("record_id"),
        *[F.col(f"_tr_fields.{c}").alias(f"f_{c}") for c in schema.STAGING_COLUMNS],
    )


def admit_messages(decoded: DataFrame) -> DataFrame:
    """Stream-cleaned fields with ``accepted`` and ``reason`` for every decoded message."""
    keep = [c for c in decoded.columns if not c.startswith("f_")]
    cleaned = stream_clean(decoded, lambda c: F.col(f"f_{c}"), keep)
    reason = (
        F.when(F.col("kind") == "malformed", F.lit("malformed_json"))
        .when(F.col("kind") == "empty", F.lit("empty_record"))
        .when(F.col("kind") == "other", F.lit("not_an_object"))
        .otherwise(admission_reason(F.col("sale_product_id"), F.col("sale_date"),
                                    F.col("_tr_bad")))
    )
    return (
        cleaned.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_tr_bad")
    )


_ERROR_LINES = {
    "empty_record": "ERROR: Empty record",
    "missing_product_or_date": "ERROR: Missing product or date",
    "not_an_object": "ERROR: record is not a JSON object",
    "domain_violation": "ERROR: value outside its warehouse column",
}


def status_lines(admitted: DataFrame) -> DataFrame:
    """One status line per message: partition, offset, status, reason, record id and text."""
    reason = F.col("reason")
    malformed_detail = F.when(F.col("msg_value").isNull(), F.lit("no message body")) \
        .otherwise(F.lit("not a valid JSON document"))
    line = F.when(F.col("accepted"), F.concat(F.lit("OK: id="),
                                              F.coalesce(F.col("record_id"), F.lit("None"))))
    line = line.when(reason == "malformed_json", F.concat(F.lit("ERROR: JSON - "), malformed_detail))
    for code, text in _ERROR_LINES.items():
        line = line.when(reason == code, F.lit(text))
    return admitted.select(
        "topic_partition", "msg_offset",
        F.when(F.col("accepted"), F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        "reason", "record_id", line.alias("line"),
    )


def counters(admitted: DataFrame) -> DataFrame:
    """Received, accepted and failed message totals (one row)."""
    return admitted.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("accepted")).alias("accepted"),
    ).select("received", "accepted", (F.col("received") - F.col("accepted")).alias("failed"))
