"""Conversations for training from trees of replies, with DataFrame operations only.

A conversation is a tree: each message answers another one, or begins it. A path from a root to a
message without an answer is one possible dialogue. Self-joins that double the distance walk all
paths at once: after n joins every message knows its 2**n-th ancestor and the score gathered on the
way. The best branches of each conversation are unrolled by the same jumps and formatted.

Template, one turn after another: ``### role: text</turn>`` and a line feed. In texts and roles a
backslash becomes ``\\b``, ``###`` becomes ``\\h`` and ``</turn>`` becomes ``\\t``, in roles a colon
also ``\\c``. As every backslash is then followed by one of these letters, undoing the replacements
in reverse order restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.scratch import materialise

_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), (":", "\\c"))


def escape(text: Column, role: bool = False) -> Column:
    for plain, code in _ESCAPES[:4 if role else 3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each conversation.

    ``messages`` holds conv_id, node, parent and score, with nodes unique in a conversation. A parent
    that is missing, or not smaller than its node, counts as none, so there are no cycles. Branches
    rank by mean score, then by length, then by the smaller leaf. Returns conv_id, leaf, node and
    distance (from the leaf).
    """
    nodes = messages.select("conv_id", "node", F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("up"),
                            F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = messages.select("conv_id", F.col("node").alias("up"), F.lit(True).alias("known"))
    state = materialise(nodes.join(known, ["conv_id", "up"], "left").select(
        "conv_id", "node", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).alias("depth")), "replies")
    jumps = [state.select("conv_id", "node", "up").where("up is not null")]
    while not jumps[-1].isEmpty():
        above = state.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("score").alias("more"), F.col("depth").alias("further"))
        # Messages that have reached their root stay as they are.
        moved = state.where("up is not null").join(above, ["conv_id", "up"]).select(
            "conv_id", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("depth") + F.col("further")).alias("depth"))
        state = materialise(state.where("up is null").unionByName(moved), "replies")
        jumps.append(state.select("conv_id", "node", "up").where("up is not null"))
    answered = jumps[0].select("conv_id", F.col("up").alias("node")).distinct()
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "node")
    paths = (state.join(answered, ["conv_id", "node"], "left_anti").withColumn("rank", F.row_number().over(rank))
             .where(F.col("rank") <= branches)
             .select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance")))
    for k, jump in enumerate(jumps[:-1]):
        paths = materialise(paths, "paths")
        paths = paths.union(paths.join(jump, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("up").alias("node"), (F.col("distance") + (1 << k)).alias("distance")))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Formats the best branches of each conversation, each as one text.

    ``messages`` holds conv_id, node, parent, score, role and text; null roles and texts count as
    empty, rows without conv_id or node are left out. Returns conv_id, leaf, formatted and loss_spans: start (from 0) and length, in
    characters of the formatted text, of each text of ``learned_role``, the part to learn from.
    """
    messages = materialise(messages.where("conv_id is not null and node is not null").withColumns(
        {"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}), "messages")
    before = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    head, body = F.concat(F.lit("### "), escape(F.col("role"), role=True), F.lit(": ")), escape(F.col("text"))
    turns = (best_paths(messages, branches).join(messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
             .select("conv_id", "leaf", "distance", "role", head.alias("head"), body.alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit("</turn>\n")))
             .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")))
    span = F.when(F.col("role") == learned_role, F.struct("start", F.length("body").cast("bigint").alias("length")))
    return (turns.groupBy("conv_id", "leaf")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "turn"))).alias("turns"),
                 F.array_sort(F.collect_list(span)).alias("loss_spans"))
            .select("conv_id", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, "</turn>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p, F.lit(5), F.instr(p, ": ") - 5)).alias("role"),
        unescape(F.substring(p, F.instr(p, ": ") + 2, F.length(p))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Messages of conversations kept as plain lists (conv_id, turn, role, text): each answers the last.

    Rows that share a turn are ordered by role and text; null turns come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node")).select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        F.lit(0.0).alias("score"), "role", "text")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: counts and digests of turns and learned text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", parse_turns(F.col("formatted")))
            .withColumn("loss", learned_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
