"""Exact duplicates: a tree of merges over sorted runs of text digests.

Every partition's digests form a run. In each of three rounds the runs of up to 16 neighbours are
merged into 16 new ones, each for a sixteenth of their digest range, and equal digests become one
entry that keeps its smallest identifier and its number of rows. After the last round each run
holds one range of digests of the whole table. A text that fills a third of the table thus shrinks
step by step: it is one entry for each run from the first merge on, never one large group.

Entries merge only if SHA-256 digest and text length both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise

ROUNDS, FAN_BITS = 3, 4


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge_runs(rows: DataFrame) -> DataFrame:
    """One entry (digest, chars, first, size) for each distinct text, merged round by round."""
    bits = ROUNDS * FAN_BITS
    runs = rows.select(
        "digest", "chars", F.struct(F.col("id").isNull().alias("unnamed"), "id", "tag").alias("first"),
        F.lit(1).cast("bigint").alias("size"),
        F.pmod(F.spark_partition_id(), F.lit(1 << bits)).alias("run"),
        F.conv(F.substring(F.hex("digest"), 1, bits // 4), 16, 10).cast("int").alias("range"))
    for done in range(1, ROUNDS + 1):
        low = (1 << bits - done * FAN_BITS) - 1  # the part of the run's number that is still its own
        run = F.col("range").bitwiseAND(F.lit(~low)).bitwiseOR(F.col("run").bitwiseAND(F.lit(low)))
        runs = (runs.withColumn("run", run).groupBy("run", "range", "digest", "chars")
                .agg(F.min("first").alias("first"), F.sum("size").alias("size")))
    return runs.select("digest", "chars", "first", "size")


def exact_duplicate_groups(documents: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """For every row, the row of equal text that stays: the one with the smallest identifier.

    Texts are equal when identical after replacing each run of white space by one space; null and
    empty texts are equal. Returns, for every row, its identifier, ``keep_id``, ``group_size``
    (rows of this text), ``kept`` and ``text_sha256`` (of the normalised text in UTF-8). Exactly one
    row of a group is kept, also where rows repeat an identifier; null identifiers come last.
    """
    text = normalised(F.col(text_column))
    rows = materialise(documents.select(
        F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("chars"), F.monotonically_increasing_id().alias("tag")), "digests")
    groups = _merge_runs(rows)
    return rows.join(groups, ["digest", "chars"], "left").select(
        F.col("id").alias(id_column), F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("tag") == F.col("first.tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns, one for each distinct text."""
    groups = materialise(exact_duplicate_groups(documents, id_column, text_column), "groups")
    # Names that no column of ``documents`` has, however it names its own.
    key, digest = (f"_{name}_{'_'.join(documents.columns)}" for name in ("key", "digest"))
    ids = materialise(groups.groupBy(F.col(id_column).alias(key))
                      .agg(F.count("*").alias("rows"), F.count_if("kept").alias("stay")), "ids")
    plain = ids.where((F.col("rows") == 1) & (F.col("stay") == 1) & F.col(key).isNotNull()).select(key)
    kept = documents.join(plain, documents[id_column] == F.col(key), "left_semi")
    repeated = ids.where((F.col("stay") > 0) & ((F.col("rows") > 1) | F.col(key).isNull())).select(key)
    if repeated.isEmpty():
        return kept
    # Rows that share an identifier are told apart by their text.
    stay = (groups.where("kept").select(F.col(id_column).alias("id"), F.col("text_sha256").alias("sha"))
            .join(repeated, F.col("id").eqNullSafe(F.col(key)), "left_semi"))
    rows = documents.join(repeated, documents[id_column].eqNullSafe(F.col(key)), "left_semi").withColumn(
        digest, F.sha2(normalised(F.col(text_column)), 256))
    stay = stay.select(F.col("id").alias(key), F.col("sha").alias(digest + "_"))
    rows = rows.join(stay, rows[id_column].eqNullSafe(F.col(key)) & (F.col(digest) == F.col(digest + "_")),
                     "left_semi").dropDuplicates([id_column, digest]).drop(digest)
    return kept.unionByName(rows)
