"""Token-file assembly jobs: latest deliveries, numbered tokens, players by position,
rejected batches, and names and score totals per nationality.

Input is ``token_feeds`` (one row per landed file).  The deliveries of a batch meet in
one shuffle on ``batch_id``; later steps are row-local or keyed by player name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators import tokens as tk
from scorewright.operators.aggregates import group_summary, joined_labels
from scorewright.operators.events import first_per_key
from scorewright.operators.scans import range_bucket
from scorewright.functions.text import decimal_digit_map
from scorewright.session import work_folder
from scorewright.sources.tables import read_table

ROW_ORDER = ("batch_id", "pos")


def _feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "token_feeds")


def feed_latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of each batch feed, with its delivery count."""
    return tk.latest_files(_feeds(spark, folder))


def _latest_feed_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return tk.latest_files(_feeds(spark, folder).where(F.col("feed") == feed)).select("batch_id", "line")


def name_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered name tokens of each batch's latest names file (quotes removed)."""
    return tk.numbered_tokens(_latest_feed_lines(spark, folder, "names"), strip=True)


def score_tokens(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Numbered score tokens of each batch's latest scores file, parsed as 32-bit integers
    (null when invalid; ``strict`` fails the job instead)."""
    tokens = tk.numbered_tokens(_latest_feed_lines(spark, folder, "scores"))
    return tk.parse_scores(tokens, strict=strict).select("batch_id", "pos", "token", "score")


def token_batches(feeds: DataFrame) -> DataFrame:
    """Token lists of the latest delivery of each feed, one row per batch."""
    return tk.token_arrays(tk.latest_batches(feeds))


def assembled_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows by position from the three latest files of each batch (validity unchecked)."""
    return tk.positions(token_batches(_feeds(spark, folder)))


def assembly_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Batches with a problem and the first reason: missing_feed, bad_score, count_mismatch."""
    arrays = token_batches(_feeds(spark, folder))
    return (arrays.select("batch_id", tk.batch_problem(arrays).alias("reason"))
            .where(F.col("reason").isNotNull()))


def kept_players(arrays: DataFrame) -> DataFrame:
    """Players of batches that are not rejected (every feed present, every score valid)."""
    problem = tk.batch_problem(arrays)
    kept = arrays.where(problem.isNull() | (problem == F.lit("count_mismatch")))
    return tk.positions(kept)


def quarantined_batches(arrays: DataFrame) -> DataFrame:
    """Rejected batches (no players) with their reason and raw token lists."""
    problem = tk.batch_problem(arrays)
    return (arrays.withColumn("reason", problem)
            .where(F.col("reason").isin("missing_feed", "bad_score")))


def groups_of_first_rows(players: DataFrame) -> DataFrame:
    """Keep each name's first row in (batch_id, pos) order; per nationality, the names in
    that order and the score total."""
    return names_and_totals(first_per_key(players, ["name"], ROW_ORDER, ["score", "nationality"]))


def names_and_totals(first: DataFrame) -> DataFrame:
    """Per nationality of the names' first rows, the names in that order and the score total."""
    return joined_labels(first, "nationality", "name", ROW_ORDER, range_bucket("batch_id", 1000), {"total_score": F.col("score")})


def literal_groups(players: DataFrame) -> DataFrame:
    """Every row replaced by its name's first row; per (replaced) nationality, all names in
    row order with repeats, the row count and the score total."""
    first = first_per_key(players, ["name"], ROW_ORDER, ["score", "nationality"]).select(
        "name", F.col("score").alias("first_score"), F.col("nationality").alias("first_nationality"))
    replaced = players.select("name", *ROW_ORDER).join(first, on="name")
    return joined_labels(replaced.withColumnRenamed("first_nationality", "nationality"), "nationality", "name", ROW_ORDER,
                         range_bucket("batch_id", 1000), {"n_rows": F.lit(1), "total_score": F.col("first_score")})


def _write_and_read(spark: SparkSession, job: str, result: DataFrame, quarantine: DataFrame) -> DataFrame:
    out = work_folder(spark, job, fresh=True)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def token_assembly_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The assembly job: players by position from kept batches, each name's first row,
    names and score total per nationality.  Writes the result and the quarantined batches
    below the checkpoint folder and returns the written result."""
    arrays = token_batches(_feeds(spark, folder))
    return _write_and_read(spark, "token_assembly_groups", groups_of_first_rows(kept_players(arrays)),
                           quarantined_batches(arrays))


def token_assembly_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The assembly job with rolling-first-row semantics: repeats of a name count again
    with the name's first row."""
    arrays = token_batches(_feeds(spark, folder))
    return _write_and_read(spark, "token_assembly_literal", literal_groups(kept_players(arrays)),
                           quarantined_batches(arrays))


def assembly_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Per nationality, the assembled players' number, truncated average score and top player, and
    whether that average is the best of all.  The players, the three best of them and the
    quarantined batches are written beside the result, below the checkpoint folder."""
    out = work_folder(spark, "assembly_leaderboards", fresh=True)
    arrays = token_batches(_feeds(spark, folder))
    quarantined_batches(arrays).write.parquet(f"{out}/quarantine")
    kept_players(arrays).write.parquet(f"{out}/players")
    players = spark.read.parquet(f"{out}/players")
    players.orderBy(F.desc("score"), *ROW_ORDER).limit(3).write.parquet(f"{out}/top_players")
    # One row per nationality is left, so one task finds the best of them.
    best = F.max("avg_score").over(Window.partitionBy(F.lit(0)))
    (group_summary(players, ["nationality"], "score", "name", order=ROW_ORDER, with_count=True)
     .withColumnRenamed("n_events", "n_players").withColumn("is_best", F.col("avg_score") == best)
     .write.parquet(f"{out}/leaderboard"))
    return spark.read.parquet(f"{out}/leaderboard")


def tokens_pair_once(spark: SparkSession, folder: str) -> DataFrame:
    """Pair name and score tokens by (batch_id, pos) over every delivery, in arrival order
    (names first on ties); each waiting token is consumed by its first match."""
    feeds = _feeds(spark, folder).where(F.col("feed").isin("names", "scores"))
    names = tk.numbered_tokens(feeds.where(F.col("feed") == "names"), strip=True)
    scores = tk.numbered_tokens(feeds.where(F.col("feed") == "scores"))
    tokens = (names.unionByName(scores)
              .withColumn("_side_rank", F.when(F.col("feed") == "names", 0).otherwise(1))
              .select("batch_id", "pos", "feed", "token", "arrival_ts", "_side_rank", "file_path"))
    pairs = tk.pair_once(tokens, ["batch_id", "pos"], "feed",
                         ["arrival_ts", "_side_rank", "file_path", "token"], left="names")
    return pairs.select("batch_id", "pos", F.col("l_token").alias("name"),
                        F.col("r_token").alias("score_token"),
                        F.col("l_arrival_ts").alias("name_arrival_ts"),
                        F.col("r_arrival_ts").alias("score_arrival_ts"))


# Reference SQL (DuckDB), over views named after the input tables.
_LATEST = """
latest AS (
  SELECT batch_id, feed, file_path, line, arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, feed
                                 ORDER BY arrival_ts DESC, file_path DESC, line DESC) AS rn
    FROM token_feeds) WHERE rn = 1)
"""

# Tokens the way String.split(" ") gives them, numbered from 0.
_TOKENS = """
tok AS (
  SELECT batch_id, feed, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS token
  FROM (SELECT batch_id, feed,
               CASE WHEN l <> '' AND rtrim(l, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(l, ' '), ' ') END AS arr
        FROM (SELECT batch_id, feed, CASE WHEN feed = 'names' THEN replace(line, '"', '') ELSE line END AS l
              FROM latest)))
"""

_DIGITS_FROM, _DIGITS_TO = decimal_digit_map()
# A token as a 32-bit integer; Unicode decimal digits are first mapped to ASCII digits.
_ASCII = "translate({t}, '" + _DIGITS_FROM + "', '" + _DIGITS_TO + "')"
_STRICT_INT = ("CASE WHEN regexp_full_match(" + _ASCII + ", '[+-]?[0-9]+') AND TRY_CAST(" + _ASCII
               + " AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(" + _ASCII + " AS INTEGER) END")

FEED_LATEST_FILES_SQL = """
SELECT batch_id, feed, file_path, line, timezone('UTC', arrival_ts) AS arrival_ts, n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, feed
                               ORDER BY arrival_ts DESC, file_path DESC, line DESC) AS rn,
         count(*) OVER (PARTITION BY batch_id, feed) AS n_deliveries
  FROM token_feeds) WHERE rn = 1
"""

NAME_TOKENS_SQL = "WITH " + _LATEST + "," + _TOKENS + """
SELECT batch_id, pos, token FROM tok WHERE feed = 'names'
"""

SCORE_TOKENS_SQL = "WITH " + _LATEST + "," + _TOKENS + """
SELECT batch_id, pos, token, """ + _STRICT_INT.format(t="token") + """ AS score FROM tok WHERE feed = 'scores'
"""

_PLAYERS = "WITH " + _LATEST + "," + _TOKENS + """,
players AS (
  SELECT n.batch_id, n.pos, n.token AS name, """ + _STRICT_INT.format(t="s.token") + """ AS score,
         c.token AS nationality
  FROM tok n JOIN tok s ON s.batch_id = n.batch_id AND s.pos = n.pos AND s.feed = 'scores'
             JOIN tok c ON c.batch_id = n.batch_id AND c.pos = n.pos AND c.feed = 'nationality'
  WHERE n.feed = 'names'),
sizes AS (
  SELECT b.batch_id,
         count(*) FILTER (WHERE l.feed = 'names') AS has_n,
         count(*) FILTER (WHERE l.feed = 'scores') AS has_s,
         count(*) FILTER (WHERE l.feed = 'nationality') AS has_c
  FROM (SELECT DISTINCT batch_id FROM token_feeds) b LEFT JOIN latest l USING (batch_id) GROUP BY b.batch_id),
counts AS (
  SELECT s.batch_id, s.has_n, s.has_s, s.has_c,
         (SELECT count(*) FROM tok t WHERE t.batch_id = s.batch_id AND t.feed = 'names') AS nn,
         (SELECT count(*) FROM tok t WHERE t.batch_id = s.batch_id AND t.feed = 'scores') AS ns,
         (SELECT count(*) FROM tok t WHERE t.batch_id = s.batch_id AND t.feed = 'nationality') AS nc,
         (SELECT count(*) FROM tok t WHERE t.batch_id = s.batch_id AND t.feed = 'scores'
            AND (""" + _STRICT_INT.format(t="t.token") + """) IS NULL) AS bad
  FROM sizes s),
reasons AS (
  SELECT batch_id, CASE WHEN has_n = 0 OR has_s = 0 OR has_c = 0 THEN 'missing_feed'
                        WHEN bad > 0 THEN 'bad_score'
                        WHEN nn <> ns OR ns <> nc THEN 'count_mismatch' END AS reason FROM counts),
kept AS (
  SELECT p.* FROM players p JOIN reasons r USING (batch_id)
  WHERE r.reason IS NULL OR r.reason = 'count_mismatch'),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id, pos) AS rn FROM kept)
  WHERE rn = 1)
"""

ASSEMBLED_PLAYERS_SQL = _PLAYERS + """
SELECT batch_id, pos, name, score, nationality FROM players
"""

ASSEMBLY_REJECTS_SQL = _PLAYERS + """
SELECT batch_id, reason FROM reasons WHERE reason IS NOT NULL
"""

TOKEN_ASSEMBLY_GROUPS_SQL = _PLAYERS + """
SELECT nationality, string_agg(name, ' - ' ORDER BY batch_id, pos) AS names,
       CAST(sum(score) AS BIGINT) AS total_score
FROM firsts GROUP BY nationality
"""

TOKEN_ASSEMBLY_LITERAL_SQL = _PLAYERS + """
SELECT f.nationality, string_agg(k.name, ' - ' ORDER BY k.batch_id, k.pos) AS names,
       count(*) AS n_rows, CAST(sum(f.score) AS BIGINT) AS total_score
FROM kept k JOIN firsts f USING (name) GROUP BY f.nationality
"""

ASSEMBLY_LEADERBOARDS_SQL = _PLAYERS + """
SELECT *, avg_score = max(avg_score) OVER () AS is_best FROM (
  SELECT nationality, count(*) AS n_players, CAST(sum(score) // count(*) AS INTEGER) AS avg_score,
         first(name ORDER BY score DESC, batch_id, pos) AS top_name, max(score) AS top_score
  FROM kept GROUP BY nationality)
"""
