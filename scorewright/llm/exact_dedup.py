"""Exact copies of whole texts, found by column expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import settled

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest, text, keep_id, group_size``.

    Three combining stages, each comparing digest and full text: rows within a task (the
    partial aggregate before the first shuffle), then salted groups, then the salts' winners.
    A text that a third of all rows share reaches no task more than once per task and salt."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(digest(text).alias("digest"), text.alias("text"), "doc_id",
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    salted = (rows.groupBy("digest", "text", "salt")
              .agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("digest", "text")
            .agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")))


def exact_dedup(docs: DataFrame, digest=sha256, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; of equal texts the row with the largest ``doc_id`` is kept.
    Null texts count as empty.  Rows that repeat a ``doc_id`` and text are all marked alike, and
    a null ``doc_id`` is kept only in a group without any other id.  Needs ``doc_id, text``; an
    empty table gives no row.  Documents find their group by digest; should two different texts
    share a digest, they find it by digest and text."""
    groups = exact_groups(docs, digest, salts)
    winners = settled(groups.drop("text"), "exact-groups")
    clash = not winners.groupBy("digest").count().where("count > 1").isEmpty()
    text = F.coalesce("text", F.lit(""))
    members = docs.select("doc_id", text.alias("text"), digest(text).alias("digest"))
    joined = members.join(groups, ["digest", "text"]) if clash else members.join(winners, "digest")
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         (F.col("digest") if digest is sha256 else sha256(F.col("text"))).alias("text_sha256"))
