"""Score events attributed to the players of the roster."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorewright.operators.events import drop_copies
from scorewright.operators.joins import broadcast_if_small
from scorewright.session import work_folder
from scorewright.sources.tables import read_table


def _loose(column: str) -> Column:
    """A name in composed characters and lower case, without spaces at its ends."""
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(F.trim(composed(column)))


def match_names(names: DataFrame, roster: DataFrame) -> DataFrame:
    """``name, player, nationality, exact_name, reason`` for each distinct ``name``: the player of
    exactly that name, else the only one that fits loosely, else the reason why there is none."""
    exact = roster.select("name", F.struct(F.col("name").alias("player"), "nationality").alias("exact"))
    loose = (roster.select(_loose("name").alias("loose"), F.struct(F.col("name").alias("player"), "nationality").alias("fit"))
             .groupBy("loose").agg(F.count(F.lit(1)).alias("fits"), F.min("fit").alias("fit")))
    found = names.withColumn("loose", _loose("name")).join(exact, "name", "left").join(loose, "loose", "left")
    match = F.coalesce("exact", F.when(F.col("fits") == 1, F.col("fit")))
    return found.select(
        "name", match["player"].alias("player"), match["nationality"].alias("nationality"), F.col("exact").isNotNull().alias("exact_name"),
        F.when(match.isNull(), F.when(F.col("fits") > 1, "several_fits").otherwise("no_fit")).alias("reason"))


def registered_score_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with its registered player, despite differences in case, padding or the encoding
    of accents.  Events without a name, or whose name fits no player or several, are written to a
    quarantine with the reason.

    Names are compared once each, not once per event."""
    events = read_table(spark, folder, "score_events")
    names = events.where("name is not null").select("name").distinct()
    matches = broadcast_if_small(match_names(names, read_table(spark, folder, "roster")))
    tagged = (drop_copies(events, ["name", "score"]).join(matches, "name", "left")
              .withColumn("reason", F.when(F.col("name").isNull(), "null_name").otherwise(F.col("reason")))
              .withColumn("status", F.when(F.col("reason").isNull(), "attributed").otherwise("quarantine")))
    out = f"{work_folder(spark, 'registered_score_events', fresh=True)}/events"
    tagged.write.partitionBy("status").parquet(out)
    schema = StructType([*tagged.drop("status").schema.fields, StructField("status", StringType())])
    return (spark.read.schema(schema).parquet(out).where("status = 'attributed'")
            .select("event_id", "player", "nationality", "score", "exact_name"))


# Reference SQL (DuckDB), over views named after the input tables.
REGISTERED_SCORE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, name, score FROM score_events),
loose AS (SELECT lower(trim(nfc_normalize(name), ' ')) AS l, count(*) AS fits, min(name) AS player, min(nationality) AS nationality
          FROM roster GROUP BY 1)
SELECT event_id, coalesce(r.name, l.player) AS player, coalesce(r.nationality, l.nationality) AS nationality, score,
       r.name IS NOT NULL AS exact_name
FROM e LEFT JOIN roster r ON r.name = e.name LEFT JOIN loose l ON l.l = lower(trim(nfc_normalize(e.name), ' ')) AND l.fits = 1
WHERE r.name IS NOT NULL OR l.player IS NOT NULL
"""
