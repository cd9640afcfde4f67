"""Token files: latest delivery per batch feed, numbered tokens, assembly by position.

A batch is three one-line files (names, scores, nationality); token i of each describes
one player.  Files may land more than once; the latest delivery of each (batch, feed)
counts.  Everything below is keyed by batch, so one shuffle on ``batch_id`` (with the
latest-delivery choice as a map-side partial aggregate) brings a batch's three lines
together and the rest is row-local array work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.text import is_strict_int, java_split, strict_int, strip_quotes

# Feed names of a batch, in the order they are assembled.
FEEDS = ("names", "scores", "nationality")


def _delivery() -> Column:
    """Struct whose maximum is the latest delivery: arrival, then path, then line."""
    return F.struct("arrival_ts", "file_path", "line")


def latest_files(feeds: DataFrame) -> DataFrame:
    """One row per (batch_id, feed): the latest delivery and the number of deliveries."""
    return (feeds.groupBy("batch_id", "feed")
            .agg(F.max(_delivery()).alias("_d"), F.count(F.lit(1)).alias("n_deliveries"))
            .select("batch_id", "feed", "_d.file_path", "_d.line", "_d.arrival_ts", "n_deliveries"))


def latest_batches(feeds: DataFrame) -> DataFrame:
    """One row per batch with the latest line of each feed (null when the feed is absent)."""
    aggs = [F.max(F.when(F.col("feed") == f, _delivery())).alias(f"_{f}") for f in FEEDS]
    return (feeds.groupBy("batch_id").agg(*aggs)
            .select("batch_id", *[F.col(f"_{f}.line").alias(f"{f}_line") for f in FEEDS]))


def token_arrays(batches: DataFrame) -> DataFrame:
    """Split each feed line into tokens; quotes are removed from names only."""
    return batches.select(
        "batch_id",
        java_split(strip_quotes(F.col("names_line"))).alias("names"),
        java_split(F.col("scores_line")).alias("scores"),
        java_split(F.col("nationality_line")).alias("nationalities"))


def numbered_tokens(lines: DataFrame, line_col: str = "line", strip: bool = False) -> DataFrame:
    """One row per token of each line: the line's other columns, ``pos`` from 0, ``token``."""
    text = strip_quotes(F.col(line_col)) if strip else F.col(line_col)
    others = [c for c in lines.columns if c != line_col]
    return (lines.select(*others, F.posexplode(java_split(text)).alias("pos", "token"))
            .withColumn("pos", F.col("pos").cast("int")))


def parse_scores(tokens: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``score``, the token as a 32-bit integer; null when it is not one, or a job
    failure in ``strict`` mode."""
    value = strict_int(F.col("token"))
    if strict:
        value = F.when(value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("not a 32-bit integer score token: "),
                                   F.coalesce(F.col("token"), F.lit("null")))).cast("int"))
    return tokens.withColumn("score", value)


def positions(arrays: DataFrame) -> DataFrame:
    """Player rows: one per position present in all three token lists."""
    zipped = F.arrays_zip(F.col("names").alias("n"), F.col("scores").alias("s"),
                          F.col("nationalities").alias("c"))
    return (arrays.select("batch_id", F.posexplode(zipped).alias("pos", "_t"))
            .where(F.col("_t.n").isNotNull() & F.col("_t.s").isNotNull() & F.col("_t.c").isNotNull())
            .select("batch_id", F.col("pos").cast("int").alias("pos"), F.col("_t.n").alias("name"),
                    strict_int(F.col("_t.s")).alias("score"), F.col("_t.c").alias("nationality")))


def batch_problem(arrays: DataFrame) -> Column:
    """The first problem of a batch: missing_feed, bad_score, count_mismatch, else null."""
    missing = F.col("names").isNull() | F.col("scores").isNull() | F.col("nationalities").isNull()
    bad = F.exists(F.col("scores"), lambda t: ~is_strict_int(t))
    mismatch = ((F.size("names") != F.size("scores")) | (F.size("scores") != F.size("nationalities")))
    return (F.when(missing, F.lit("missing_feed")).when(bad, F.lit("bad_score"))
            .when(mismatch, F.lit("count_mismatch")))


def pair_once(tokens: DataFrame, keys: list[str], side: str, order: list[str], left: str) -> DataFrame:
    """Pair tokens of two sides per key, each waiting token consumed by its first match.

    Per key, in ``order``: one token waits at a time; a token from the waiting token's
    side replaces it, a token from the other side pairs with it and clears the key.
    So a row pairs exactly when its side differs from the previous row's and the previous
    row did not pair: in each run of side changes the 1st, 3rd, 5th ... rows pair with the
    row before them.  Keys are fine-grained, so the windows hold one key's deliveries.

    Returns the input columns of both rows of each pair, prefixed ``l_`` (side ``left``)
    and ``r_``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    cols = [c for c in tokens.columns if c not in keys]
    t = tokens.withColumn("_flag", F.coalesce(F.col(side) != F.lag(side).over(w), F.lit(False)))
    t = t.withColumn("_run", F.sum(F.when(F.col("_flag"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for c in cols:
        t = t.withColumn(f"_p_{c}", F.lag(c).over(w))
    t = t.withColumn("_k", F.row_number().over(Window.partitionBy(*keys, "_run").orderBy(*order)))
    pairs = t.where(F.col("_flag") & (F.col("_k") % 2 == 0))
    is_left = F.col(side) == F.lit(left)
    out = [*keys]
    for c in cols:
        out.append(F.when(is_left, F.col(c)).otherwise(F.col(f"_p_{c}")).alias(f"l_{c}"))
        out.append(F.when(is_left, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(f"r_{c}"))
    return pairs.select(*out)
