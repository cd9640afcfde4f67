"""Conversations as training text, built by column expressions alone.

A formatted conversation is a chain of blocks, one for each run of turns of the same role:

    <|turn|>ROLE<|text|>TEXT<|more|>TEXT<|end|>

Every control string starts with ``<|``.  Inside roles and texts a backslash is doubled and
``<|`` becomes ``<\\|``, so no text can forge a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss) and ``formatted``, their concatenation.

    Needs the columns ``conv_id, turn, role, text``; others are ignored.  Turns follow ``turn``,
    ties follow role and text, and repeated rows are turns of their own.  Null roles and texts
    count as empty, a null ``conv_id`` is a conversation like any other, and an empty table
    gives no row.  Adjacent turns of one role share a block.  ``loss`` marks the texts of
    ``loss_role``: those that a model learns to write."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.array(segment(F.when(before == turn["role"], MORE).otherwise(opening), F.lit(False)),
                       segment(escape(turn["text"]), turn["role"] == loss_role))

    segments = F.concat(F.flatten(F.transform("turns", of_turn)), F.array(segment(F.lit(END), F.lit(False))))
    return (grouped.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were before."""
    def of_block(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(TURN) + 1, 2**31 - 1), TEXT, 1))
        texts = _split(F.element_at(_split(block, TEXT), 2), MORE)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(_split(formatted, END), lambda b: b != "")
    return F.flatten(F.transform(blocks, of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the result: number and digest
    of the turns, length and digest of the text under the loss mask, length of the whole."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
