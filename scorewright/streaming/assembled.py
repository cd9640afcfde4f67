"""Assembled players and their totals per nationality, kept up to date while token files land.

Every table here only grows by rows with a weight: +1 adds a row, -1 takes it back.  When files of a batch
are delivered again, the players that the batch gave before are taken back and those that it gives now are
added.  A name's first row may go with them; the next one then takes its place.  Tables are cut into parts,
and a micro-batch reads only the parts of the batches and names that it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.events import first_per_key
from scorewright.operators.scans import range_bucket
from scorewright.operators.tokens import batch_problem
from scorewright.plans.assembly import ROW_ORDER, kept_players, names_and_totals, quarantined_batches, token_batches

PLAYER = ["batch_id", "pos", "name", "score", "nationality"]
PLAYER_ROWS = "batch_id long, pos int, name string, score int, nationality string, weight long"
TABLES = {
    "deliveries": "batch_id long, feed string, file_path string, line string, arrival_ts timestamp",
    "players": PLAYER_ROWS,
    "first_rows": PLAYER_ROWS,
    "problems": "batch_id long, reason string, names array<string>, scores array<string>, nationalities array<string>",
}


def net(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the players ``before`` into those ``after``: rows with weight -1 and +1."""
    both = before.select(*PLAYER, F.lit(-1).alias("weight")).unionByName(after.select(*PLAYER, F.lit(1).alias("weight")))
    return present(both, "weight <> 0")


def present(rows: DataFrame, kept: str = "weight > 0") -> DataFrame:
    return rows.groupBy(*PLAYER).agg(F.sum("weight").alias("weight")).where(kept)


def first_rows(players: DataFrame) -> DataFrame:
    return first_per_key(present(players), ["name"], ROW_ORDER, ["score", "nationality"])


class AssembledGroups:
    """The tables below ``root``.  ``batches_per_part`` neighbouring batches share a part, and names and
    nationalities are spread over ``name_parts`` parts."""

    def __init__(self, spark: SparkSession, root: str, batches_per_part: int = 1000, name_parts: int = 32):
        self.spark, self.root, self.batches_per_part, self.name_parts = spark, root, batches_per_part, name_parts

    def _part(self, column: str) -> Column:
        if column == "batch_id":
            return F.coalesce(range_bucket(column, self.batches_per_part), F.lit(-1))
        return F.pmod(F.xxhash64(column), F.lit(self.name_parts))

    def append(self, table: str, rows: DataFrame, by: str, version: int) -> list[int]:
        """Write the rows of one micro-batch, again if it is replayed.  Returns the parts that it touches."""
        placed = rows.select("*", self._part(by).alias("part"), F.lit(version).alias("version")).hint("rebalance", "part").persist()
        try:
            (placed.write.partitionBy("part", "version").option("partitionOverwriteMode", "dynamic")
             .mode("overwrite").parquet(f"{self.root}/{table}"))
            return [r.part for r in placed.select("part").distinct().collect()]
        finally:
            placed.unpersist()

    def stored(self, table: str, parts: list[int] | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        folder = f"{self.root}/{table}"
        paths = [folder] if parts is None else [f"{folder}/part={part}" for part in parts]
        return self.spark.read.schema(f"{TABLES[table]}, part long, version long").option("basePath", folder).parquet(*paths)

    def _touched(self, table: str, parts: list[int], key: str, version: int) -> DataFrame:
        """All rows up to this version that share a key with those of this version."""
        rows = self.stored(table, parts).where(F.col("version") <= version)
        keys = rows.where(F.col("version") == version).select(F.col(key).alias("_key")).distinct()
        return rows.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")

    def update(self, feeds: DataFrame, version: int) -> None:
        """Take in the token files of micro-batch ``version``."""
        earlier = F.col("version") < version
        parts = self.append("deliveries", feeds.select("batch_id", "feed", "file_path", "line", "arrival_ts"), "batch_id", version)
        if not parts:
            return
        files = self._touched("deliveries", parts, "batch_id", version)
        batches = token_batches(files)
        self.append("problems", batches.select("batch_id", batch_problem(batches).alias("reason"), "names", "scores", "nationalities"), "batch_id", version)
        changed = net(kept_players(token_batches(files.where(earlier))), kept_players(batches))
        parts = self.append("players", changed, "name", version)
        if parts:
            players = self._touched("players", parts, "name", version)
            self.append("first_rows", net(first_rows(players.where(earlier)), first_rows(players)), "nationality", version)

    def groups(self) -> DataFrame:
        """Per nationality, the names in order of their first rows and the score total."""
        return names_and_totals(present(self.stored("first_rows")))

    def quarantined(self) -> DataFrame:
        """Batches that give no players as last delivered, with the reason and their raw tokens."""
        columns = ["reason", "names", "scores", "nationalities"]
        last = self.stored("problems").groupBy("batch_id").agg(F.max_by(F.struct(*columns), "version").alias("_last"))
        return quarantined_batches(last.select("batch_id", "_last.*"))
