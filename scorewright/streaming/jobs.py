"""Streaming jobs.  Each starts a query (or a chain of queries) and returns its handles;
outputs and checkpoints go to the folders passed in.

Exactly-once: file sinks commit through their metadata log; ``foreachBatch`` writers key
every write by the micro-batch id and overwrite it on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from scorewright.functions.arith import trunc_avg_int
from scorewright.operators import cdc
from scorewright.operators.scans import hash_part, range_bucket, sequence_numbers
from scorewright.functions.render import render_player
from scorewright.operators.aggregates import best_groups
from scorewright.operators.events import ARRIVAL_ORDER, best_row_struct
from scorewright.operators.sequential import trailing_top_onwards
from scorewright.operators.tokens import numbered_tokens
from scorewright.operators.topk import top_n
from scorewright.plans.capture import export_events
from scorewright.session import ship_package
from scorewright.sinks.text import write_full_files, write_ordered_lines
from scorewright.streaming import state as st
from scorewright.streaming import versioned
from scorewright.streaming.assembled import AssembledGroups
from scorewright.streaming.changes import ReorderBuffer, distinct_lines
from scorewright.sources.tables import SCHEMAS
from scorewright.streaming.sources import table_stream, with_ingest_time

# Production cadences: text files roll every 10 s; the change capture saves progress every 3 s.
ROLLING_TRIGGER = {"processingTime": "10 seconds"}
CAPTURE_TRIGGER = {"processingTime": "3 seconds"}
HOUR_MS = 3_600_000
BATCHES_PER_STATE = 250


def _start(df: DataFrame, checkpoint: str, trigger: dict, sink=None, path: str | None = None,
           mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def distinct_stream(events: DataFrame) -> DataFrame:
    """Drop redelivered copies, however late they or their originals land.

    The ids seen stay in the state store, spread over its partitions; for long-running jobs
    use the RocksDB store, which keeps them on disk."""
    return events.dropDuplicates(["event_id"])


def live_first_events(spark: SparkSession, source: str, output: str, checkpoint: str,
                      trigger: dict) -> StreamingQuery:
    """Append each name's first event exactly once, as events arrive."""
    named = (table_stream(spark, "score_events", source).where(F.col("name").isNotNull())
             .select("name", "event_id", "ts_ms", "score", "nationality", "arrival_ts"))
    firsts = named.groupBy("name").applyInPandasWithState(
        st.first_once, st.FIRST_OUTPUT, st.FIRST_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(firsts, checkpoint, trigger, path=output)


def ingest_stamp(spark: SparkSession, source: str, output: str, checkpoint: str,
                 trigger: dict) -> StreamingQuery:
    """Stamp every row with the processing time of its micro-batch (``ingest_ts``), under a
    zero-delay watermark, and append it to ``output``."""
    stamped = with_ingest_time(table_stream(spark, "score_events", source))
    return _start(stamped, checkpoint, trigger, path=output)


def _nationality_totals(spark: SparkSession, source: str) -> DataFrame:
    events = distinct_stream(table_stream(spark, "score_events", source))
    return (events.where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
            .groupBy("nationality")
            .agg(F.sum("score").alias("total"), F.count("score").alias("n")))


def live_nationality_averages(spark: SparkSession, source: str, output: str, checkpoint: str,
                              trigger: dict) -> StreamingQuery:
    """Upsert the truncated average per nationality after each micro-batch (only changed
    groups are written)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("nationality", trunc_avg_int("total", "n").alias("avg_score"))
        versioned.upsert(batch.sparkSession, output, batch_id, updates, ["nationality"])

    return _start(_nationality_totals(spark, source), checkpoint, trigger, sink=upsert, mode="update")


def live_best_nationality(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: dict) -> StreamingQuery:
    """Replace the best-nationality table after each micro-batch; running totals are kept
    in an upserted table beside it."""
    totals_root = output.rstrip("/") + "_totals"

    def replace(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        totals = versioned.upsert(s, totals_root, batch_id, batch.select("nationality", "total", "n"),
                                  ["nationality"])
        avg = totals.select("nationality", trunc_avg_int("total", "n").alias("avg_score"))
        versioned.write_version(best_groups(avg), output, batch_id)

    return _start(_nationality_totals(spark, source), checkpoint, trigger, sink=replace, mode="update")


def live_top_scores(spark: SparkSession, source: str, output: str, checkpoint: str,
                    trigger: dict, n: int = 3) -> StreamingQuery:
    """Replace the top-``n`` table after each micro-batch: the stored top rows plus the new
    batch, ranked again.  A copy of a stored row is removed by event id."""
    cols = ["event_id", "name", "nationality", "score", "arrival_ts"]
    events = table_stream(spark, "score_events", source).where(F.col("score").isNotNull()).select(*cols)

    def replace(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        previous = versioned.latest(s, output, before=batch_id)
        pool = batch if previous is None else batch.unionByName(previous.select(*cols))
        versioned.write_version(top_n(pool, "score", n).select("rank", *cols), output, batch_id)

    return _start(events, checkpoint, trigger, sink=replace)


def live_hourly_leaderboard(spark: SparkSession, source: str, output: str, checkpoint: str,
                            trigger: dict) -> StreamingQuery:
    """Keep a leaderboard per hour of event time and nationality.  The first event of a later hour
    closes an hour for good; events that arrive for a closed hour go to ``<output>/late`` only.

    Only the newest hour is open, so a micro-batch appends the hours that it closed to
    ``<output>/closed``, replaces the open one and rereads nothing else."""
    events = distinct_stream(table_stream(spark, "score_events", source))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("hour_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))).persist()
        try:
            # Hours with their first arrival; the open one began before all rows of this micro-batch.
            hours = batch.select("hour_ms", F.struct(*ARRIVAL_ORDER).alias("first"))
            before = versioned.latest(batch.sparkSession, f"{output}/open", before=batch_id)
            if before is not None:
                began = F.struct(F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(None).cast("bigint").alias("event_id"))
                hours = hours.union(before.select("hour_ms", began))
            later = Window.partitionBy(F.lit(0)).orderBy(F.desc("hour_ms")).rowsBetween(Window.unboundedPreceding, -1)
            closing = hours.groupBy("hour_ms").agg(F.min("first").alias("first")).select("hour_ms", F.min("first").over(later).alias("closed"))
            is_late = F.coalesce(F.struct(*ARRIVAL_ORDER) > F.col("closed"), F.lit(False))
            tagged = batch.join(closing, "hour_ms").withColumn("late", is_late)
            tagged.where("late").select(*batch.columns).write.mode("overwrite").parquet(f"{output}/late/batch={batch_id:012d}")

            scored = F.col("score").isNotNull()
            groups = tagged.where("not late").groupBy("hour_ms", "nationality").agg(
                F.count("score").alias("n"), F.sum("score").alias("total"),
                F.max(F.when(scored, best_row_struct("score", ARRIVAL_ORDER, ["name"]))).alias("top"))
            if before is not None:
                groups = groups.unionByName(before).groupBy("hour_ms", "nationality").agg(
                    F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("top").alias("top"))
            newest = F.max("hour_ms").over(Window.partitionBy(F.lit(0)))
            groups = groups.withColumn("open", F.col("hour_ms") == newest).persist()
            groups.where("not open").drop("open").write.mode("overwrite").parquet(f"{output}/closed/batch={batch_id:012d}")
            versioned.write_version(groups.where("open").drop("open"), f"{output}/open", batch_id)
            groups.unpersist()
        finally:
            batch.unpersist()

    return _start(events, checkpoint, trigger, sink=update)


def hourly_leaderboard(spark: SparkSession, output: str) -> DataFrame:
    """The current table of ``live_hourly_leaderboard``: closed hours and the open one."""
    opened = versioned.latest(spark, f"{output}/open")
    groups = opened.unionByName(spark.read.schema(opened.schema).parquet(f"{output}/closed").select(*opened.columns))
    return groups.where("nationality is not null and n > 0").select(
        F.timestamp_millis("hour_ms").alias("hour_start"), "nationality", F.col("n").alias("n_events"),
        trunc_avg_int("total", "n").alias("avg_score"), F.col("top.name").alias("top_name"), F.col("top._v").alias("top_score"))


def _rolling_lines_sink(output: str, key: str):
    """foreachBatch writer: rendered lines as rolling text files under ``<output>/text`` and
    (key, value) rows under ``<output>/rows``, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(key, render_player().alias("value")).persist()
        try:
            folder = f"batch={batch_id:012d}"
            write_full_files(rows, f"{output}/text/{folder}")
            rows.write.mode("overwrite").parquet(f"{output}/rows/{folder}")
        finally:
            rows.unpersist()

    return write


def rolling_event_lines(spark: SparkSession, source: str, output: str, checkpoint: str,
                        trigger: dict = ROLLING_TRIGGER) -> StreamingQuery:
    """Render each event once ('Name: n, Score: s, Nationality: c') into rolling text files
    under ``<output>/text``: every micro-batch (every 10 s with a processing-time trigger)
    starts new files and no file passes 1 MiB."""
    events = distinct_stream(table_stream(spark, "score_events", source))
    return _start(events.select("event_id", "name", "score", "nationality"), checkpoint, trigger,
                  sink=_rolling_lines_sink(output, "event_id"))


def monitor_changes(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict = ROLLING_TRIGGER,
                    max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Per name, the first event and every change of nationality, as rolling text lines."""
    events = distinct_stream(_monitor_input(spark, source, max_files_per_trigger)).where(F.col("name").isNotNull())
    changes = events.withColumn("part", hash_part("name", st.NAME_PARTS)).groupBy("part").applyInPandasWithState(
        st.nationality_changes, st.CHANGES_OUTPUT, st.CHANGES_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(changes, checkpoint, trigger, sink=_rolling_lines_sink(output, "event_id"))


def monitor_top_scores(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict = ROLLING_TRIGGER,
                       threshold: int = 10, horizon: int = 10_000,
                       max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """At each delta-trigger firing, the top-scoring event of the trailing window as a
    rolling text line.  The trigger is global, yet no task sees all rows: each micro-batch is solved in
    parallel, and the anchor and the last ``horizon`` of rows go on to the next one as a small table."""
    events = distinct_stream(_monitor_input(spark, source, max_files_per_trigger)).where(F.col("score").isNotNull())
    write = _rolling_lines_sink(output, "fire_event_id")

    def fire(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        carried = versioned.latest(batch.sparkSession, f"{output}/window", before=batch_id)
        fired, window = trailing_top_onwards(batch, carried, threshold=threshold, horizon=horizon)
        versioned.write_version(window, f"{output}/window", batch_id)
        write(fired, batch_id)

    return _start(events, checkpoint, trigger, sink=fire)


def keyed_trailing_top(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict,
                       keys: tuple[str, ...] = ("nationality",), threshold: int = 10, horizon: int = 10_000,
                       max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """The trailing top score with its trigger and window kept separately per key (one
    state per nationality by default), appended to ``output`` as (fire_event_id, winner's
    event_id, name, score, nationality, ts_ms).  State is spread over the keys, so the job
    scales with their number."""
    events = _monitor_input(spark, source, max_files_per_trigger).where(F.col("score").isNotNull())
    for k in keys:
        events = events.where(F.col(k).isNotNull())
    fired = events.groupBy(*keys).applyInPandasWithState(
        st.trailing_top(threshold, horizon), st.TOP_OUTPUT, st.TOP_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(fired, checkpoint, trigger, path=output)


def nationality_avg_changelog(spark: SparkSession, source: str, output: str, checkpoint: str,
                              trigger: dict) -> StreamingQuery:
    """Append the changelog of the running truncated average per nationality as events
    arrive: '+I' for a new nationality, '-U'/'+U' when its average changes.  The state per
    nationality is its running sum and count."""
    events = distinct_stream(table_stream(spark, "score_events", source)
                             .where(F.col("nationality").isNotNull() & F.col("score").isNotNull())
                             .select("nationality", "event_id", "score", "arrival_ts"))
    changes = events.groupBy("nationality").applyInPandasWithState(
        st.avg_changelog, st.AVG_CHANGELOG_OUTPUT, st.AVG_CHANGELOG_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(changes, checkpoint, trigger, path=output)


def pair_tokens(spark: SparkSession, source: str, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Pair name and score tokens by (batch_id, pos) as token files land: each waiting token
    is consumed by its first match from the other feed; pairs are appended to ``output``.
    State is kept per range of ``BATCHES_PER_STATE`` batches, as a call of Python for each batch would take
    most of the time: the waiting token of each of their positions."""
    feeds = table_stream(spark, "token_feeds", source).where(F.col("feed").isin("names", "scores"))
    names = numbered_tokens(feeds.where(F.col("feed") == "names"), strip=True)
    scores = numbered_tokens(feeds.where(F.col("feed") == "scores"))
    tokens = (names.unionByName(scores)
              .withColumn("_side_rank", F.when(F.col("feed") == "names", 0).otherwise(1))
              .select("batch_id", "pos", "feed", "token", "arrival_ts", "_side_rank", "file_path"))
    pairs = tokens.withColumn("batches", range_bucket("batch_id", BATCHES_PER_STATE)).groupBy("batches").applyInPandasWithState(
        st.pair_once, st.PAIR_OUTPUT, st.PAIR_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(pairs, checkpoint, trigger, path=output)


MONITOR_COLUMNS = ["event_id", "ts_ms", "name", "score", "nationality", "arrival_ts"]


def _monitor_input(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS["score_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(source).select(*MONITOR_COLUMNS)


def monitor_stage(spark: SparkSession, source: str, stage: str, checkpoint: str,
                  trigger: dict) -> StreamingQuery:
    """Read the event source once and commit the monitor's columns to ``stage`` (a file sink,
    exactly-once); each branch of the monitor then reads ``stage`` with its own checkpoint."""
    events = table_stream(spark, "score_events", source).select(*MONITOR_COLUMNS)
    return _start(events, checkpoint, trigger, path=stage)


def token_assembly(spark: SparkSession, source: str, output: str, checkpoint: str,
                   trigger: dict) -> StreamingQuery:
    """Continuous token assembly: each micro-batch of landed token files changes the tables of
    ``AssembledGroups`` below ``output`` by what it touches.  A later delivery revises results
    already written; read them with ``AssembledGroups.groups`` and ``quarantined``."""
    tables = AssembledGroups(spark, output)
    return _start(table_stream(spark, "token_feeds", source), checkpoint, trigger, sink=tables.update)


def change_capture(spark: SparkSession, snapshot: DataFrame, source: str, output: str, checkpoint: str,
                   trigger: dict = CAPTURE_TRIGGER, databases=("league",), tables=("player",), distance: int = 100) -> StreamingQuery:
    """Export the captured table as ordered JSON lines: the snapshot once (op 'r', by id),
    then change-feed lines as they land (``trigger`` every 3 s in production).

    Each position is exported once, in log order over all micro-batches: changes wait until ``distance`` more
    lines have landed, as lines are never further from their place.  Each micro-batch writes malformed lines
    to quarantine, and the changes that are complete as rows and JSON lines, numbered after the last exported
    ``seq``.  Outputs, held changes and the last ``seq`` are keyed by micro-batch id, so a replayed batch
    rewrites its own files and a restart neither loses nor repeats an event.
    """
    if versioned.latest(spark, f"{output}/state") is None:
        versioned.write_version(export_events(snapshot, None), f"{output}/rows_snapshot", 0)
        rows = spark.read.parquet(f"{output}/rows_snapshot/version=0")
        write_ordered_lines(rows, f"{output}/text/snapshot", "seq")
        versioned.write_version(rows.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("last_seq"), F.lit(-1).cast("long").alias("last_offset")),
                                f"{output}/state", 0)
    buffer = ReorderBuffer(f"{output}/held", distance)

    def export(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        version = batch_id + 1
        parsed = batch.persist()
        try:
            parsed.where(~F.col("is_envelope")).select("log_offset", "payload").write.mode("overwrite").parquet(
                f"{output}/quarantine/batch={batch_id:012d}")
            last_seq, last_offset = versioned.latest(s, f"{output}/state", before=version).select("last_seq", "last_offset").first()
            last_offset = max(last_offset, parsed.agg(F.max("log_offset")).first()[0] or 0)
            events = cdc.captured(cdc.flatten(parsed.where("is_envelope")), list(databases), list(tables))
            rows = f"{output}/rows/batch={batch_id:012d}"
            _numbered(buffer.release(events, last_offset, version), last_seq).write.mode("overwrite").parquet(rows)
            written = s.read.parquet(rows)
            write_ordered_lines(written, f"{output}/text/batch={batch_id:012d}", "seq")
            last = written.agg(F.coalesce(F.max("seq"), F.lit(last_seq)).cast("bigint").alias("last_seq"), F.lit(last_offset).cast("long").alias("last_offset"))
            versioned.write_version(last, f"{output}/state", version)
        finally:
            parsed.unpersist()

    return _start(distinct_lines(spark, source), checkpoint, trigger, sink=export)


def _numbered(events: DataFrame, last_seq: int) -> DataFrame:
    """Changes as exported: numbered from ``last_seq`` + 1 in log order, with their JSON document."""
    numbered = sequence_numbers(
        events.withColumn("_bucket", F.struct(F.col("log_file"), range_bucket("log_pos", 1 << 24))),
        list(cdc.LOG_POSITION), F.col("_bucket"))
    source = F.struct(F.col("db"), F.col("table_name").alias("table"), F.col("log_file").alias("file"),
                      F.col("log_pos").alias("pos"), F.col("log_row").alias("row"),
                      F.col("source_ts_ms").alias("ts_ms"))
    return numbered.select(
        (F.col("seq") + F.lit(last_seq + 1)).alias("seq"), "op", cdc.row_key().alias("id"),
        *cdc.LOG_POSITION, cdc.envelope_json(F.col("before"), F.col("after"), F.col("op"), source).alias("value"))


def exported_changes(spark: SparkSession, output: str) -> DataFrame:
    """All events of ``change_capture``: the exported ones, then those still held back, as if the feed ended here."""
    snapshot = spark.read.parquet(f"{output}/rows_snapshot/version=0")
    exported = snapshot.unionByName(spark.read.option("recursiveFileLookup", "true").schema(snapshot.schema).parquet(f"{output}/rows"))
    held = ReorderBuffer(f"{output}/held", 0).held(spark)
    last_seq = versioned.latest(spark, f"{output}/state").select("last_seq").first()[0]
    return exported.unionByName(_numbered(held, last_seq))


def merge_change_feed(spark: SparkSession, snapshot: DataFrame, source: str, output: str, checkpoint: str,
                      trigger: dict = CAPTURE_TRIGGER, databases=("league",), tables=("player",)) -> StreamingQuery:
    """Keep the current captured table by merging change-feed lines into the snapshot as
    they land: inserts and updates set the row of after.id, deletes remove before.id.

    Each micro-batch appends its last change per id with that change's log position, and
    ``current_table`` takes the latest position per id, so a re-delivered or replayed change
    is never applied twice and never undoes a later one, and no micro-batch reads or rewrites
    what others wrote.
    """
    table_root = f"{output}/table"
    position = F.struct(F.col("log_file"), F.col("log_pos"), F.col("log_row"))
    if versioned.latest(spark, table_root) is None:
        first = snapshot.select("id", F.lit(None).cast("struct<log_file:string,log_pos:bigint,log_row:int>").alias("position"),
                                F.lit("r").alias("op"), "name", "score", "nationality")
        versioned.write_version(first, table_root, 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = cdc.captured(cdc.distinct_positions(cdc.flatten(cdc.parse_envelopes(batch).where("is_envelope"))),
                              list(databases), list(tables)).where(F.col("op").isin("c", "u", "d"))
        image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
        last = (events.select(cdc.row_key().alias("id"), position.alias("position"), "op",
                              image["name"].alias("name"), image["score"].alias("score"),
                              image["nationality"].alias("nationality"))
                .where(F.col("id").isNotNull()))
        _latest_per_id(last).write.mode("overwrite").parquet(f"{table_root}/version={batch_id + 1}")

    return _start(table_stream(spark, "change_log", source), checkpoint, trigger, sink=merge)


def _latest_per_id(changes: DataFrame) -> DataFrame:
    """The change with the highest log position of each id; snapshot rows have none and come first."""
    return (changes.groupBy("id").agg(F.max(F.struct("position", "op", "name", "score", "nationality")).alias("_c"))
            .select("id", "_c.*"))


def current_table(spark: SparkSession, output: str) -> DataFrame:
    """The merged table of ``merge_change_feed``: rows present now, as last set."""
    return _latest_per_id(spark.read.parquet(f"{output}/table")).where("op <> 'd'").select("id", "name", "score", "nationality")
