"""Streaming jobs over the play feed: ingest, running play counts and hourly track plays.

The feed is a folder of Parquet files read with a declared schema, in file
order. Each job keeps its progress in a checkpoint folder, so a stopped job
resumes where it stopped:

* ingest - a streaming aggregation keyed by event_id keeps the earliest arrival
  of every event in the state store; each micro-batch appends only the events
  first seen in it, to its own folder of the clean table, and a replayed batch
  whose folder is already committed appends nothing. When a later batch brings an
  earlier arrival of a stored event, that row goes to a table of corrections, which
  readers of the clean table apply. Unusable events go to a quarantine table.
* play counts - the clean event table is itself read as a stream (each event
  once, its earliest arrival); counts are kept in the aggregation state, and
  each batch's changed pairs are upserted into a changelog table (one folder
  per batch, rewritten on replay); the current table is the latest row of every
  pair.
* hourly plays - over the clean event stream, events more than 2 hours late go
  to a side table, and so do events whose hour earlier batches have closed; the others are counted per track and UTC hour by two chained
  window aggregations (per listener, then per track), and each hour is emitted
  once, when the watermark has passed it. At the end of a bounded
  input no later data can arrive, so the hours still open are closed by the
  same rules into their own folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.operators import plays
from sparkrec.session import new_work_dir
from sparkrec.sources.tables import PLAYS, check_schema
from sparkrec.sources.writers import committed

PLAY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LATE_SECONDS = 2 * 3600
# Event-time slack of the watermark beyond the 2-hour lateness rule, so that an
# on-time event is never behind the watermark even with small clock differences.
WATERMARK_SECONDS = 3 * 3600


def play_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = 1) -> DataFrame:
    """The feed as a stream with the declared schema, checked against the files first."""
    check_schema(spark.read.option("pathGlobFilter", pattern).parquet(folder), PLAYS, "play feed")
    reader = spark.readStream.schema(PLAY_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, base: str, files_per_batch: int = 64) -> DataFrame:
    """The ``play_log`` table of a data folder, one file or many, read as a stream.

    ``files_per_batch`` bounds a micro-batch; choose it so that one keeps the cluster busy.
    """
    # A pattern, as a stream takes the path of a single file only so; it matches a folder of parts as well.
    return play_stream(spark, f"{base}/play_log.parque[t]", files_per_batch=files_per_batch)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- ingest -----------------------------------------------------------------------------------

def first_arrival_state(usable: DataFrame) -> DataFrame:
    """Per event_id: the earliest arrival seen so far, when that row was seen, and when the id was first and last seen.

    A streaming aggregation keeps one row per event id in the state store, so
    each micro-batch costs work in proportion to its own rows. In update mode an
    id is emitted whenever it appears; it is new exactly when it was first seen
    in this micro-batch (``current_timestamp()`` is fixed per micro-batch).
    """
    row = F.struct(*[F.col(c) for c in plays.PLAY_COLS])
    earliest = F.min(F.struct("ingested_at", "_seen", row.alias("row")))
    return (usable.withColumn("_seen", F.current_timestamp())
                  .groupBy("event_id")
                  .agg(earliest.alias("_best"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
                  .select("event_id", F.col("_best.row").alias("_e"), F.col("_best._seen").alias("_of"), "_first", "_last"))


def _store_events(clean_path: str, corrections_path: str):
    """Append a batch's new events, and the rows that replace stored ones as they arrived earlier."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = F.col("_first") == F.col("_last")
        corrected = ~new & (F.col("_of") == F.col("_last"))
        for path, rows in ((corrections_path, batch.where(corrected)), (clean_path, batch.where(new))):
            target = f"{path}/batch_id={int(batch_id)}"
            if not committed(batch.sparkSession, target):  # else a replay of a batch whose rows are already stored
                # Only an unfinished attempt of this same batch can be in the way; it is replaced.
                rows.select(*[F.col(f"_e.{c}").alias(c) for c in plays.PLAY_COLS]).write.mode("overwrite").parquet(target)
    return write


def ingest(stream: DataFrame, out: str) -> tuple[str, str]:
    """Append clean events to ``out/clean`` and unusable ones to ``out/quarantine``.

    ``out/clean`` holds one folder per micro-batch with the events first seen in
    it. ``out/clean-corrections`` holds rows of stored events that arrived earlier but came in a later batch.
    """
    out = out.rstrip("/")
    ok = plays.usable(stream)
    _run(stream.where(~ok | ok.isNull()).writeStream.format("parquet").option("path", f"{out}/quarantine"),
         f"{out}/_checkpoints/quarantine")
    firsts = first_arrival_state(stream.where(ok))
    _run(firsts.writeStream.outputMode("update").foreachBatch(_store_events(f"{out}/clean", f"{out}/clean-corrections")),
         f"{out}/_checkpoints/clean")
    return f"{out}/clean", f"{out}/quarantine"


def read_clean(spark: SparkSession, clean: str) -> DataFrame:
    """Each event once, as its earliest arrival. ``clean`` is the folder that :func:`ingest` returns."""
    stored = spark.read.schema(PLAY_SCHEMA).parquet(clean).select(*plays.PLAY_COLS)
    corrections = spark.read.schema(PLAY_SCHEMA).parquet(f"{clean}-corrections").select(*plays.PLAY_COLS)
    return stored.join(corrections.select("event_id"), "event_id", "left_anti").select(*plays.PLAY_COLS).unionByName(
        plays.first_arrivals(corrections))


def stream_ingest_plays(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    clean, _ = ingest(feed_stream(spark, base), out or new_work_dir(spark, "ingest"))
    return read_clean(spark, clean)


# --- running counts ---------------------------------------------------------------------------

def clean_stream(spark: SparkSession, clean: str) -> DataFrame:
    """The clean event table written by :func:`ingest`, read as a stream of its new files."""
    return spark.readStream.schema(PLAY_SCHEMA).parquet(clean).select(*plays.PLAY_COLS)


def _upsert_changes(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{changes_path}/batch_id={int(batch_id)}"
        if committed(batch.sparkSession, target):
            return  # a replay of a batch whose changes are already stored
        # Only an unfinished attempt of this same batch can be in the way; it is replaced.
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
              .write.mode("overwrite").parquet(target))
    return write


COUNT_CHANGES_SCHEMA = ("user_id string, track_id string, plays bigint, ms_played bigint, "
                        "last_played_at timestamp, batch_id bigint")


def _latest(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("plays", "ms_played", "last_played_at", "batch_id"), F.col("batch_id"))
    return (rows.groupBy("user_id", "track_id").agg(latest.alias("_c"))
                .select("user_id", "track_id", "_c.plays", "_c.ms_played", "_c.last_played_at", "_c.batch_id"))


def _changes_since(spark: SparkSession, changes_path: str, snapshot: str | None) -> DataFrame:
    """Snapshot rows plus the changelog batches written after the snapshot."""
    changes = spark.read.schema(COUNT_CHANGES_SCHEMA).parquet(changes_path)
    if snapshot is None:
        return changes
    base = spark.read.schema(COUNT_CHANGES_SCHEMA).parquet(snapshot)
    upto = base.agg(F.max("batch_id")).first()[0]
    return changes if upto is None else base.unionByName(changes.where(F.col("batch_id") > upto))


def current_counts(spark: SparkSession, changes_path: str, snapshot: str | None = None) -> DataFrame:
    """The counts table: for every pair the row of its latest batch.

    With a ``snapshot`` from :func:`compact_counts`, only batches after it are
    read from the changelog, so reads do not grow with the number of batches.
    """
    return _latest(_changes_since(spark, changes_path, snapshot)).drop("batch_id")


def compact_counts(spark: SparkSession, changes_path: str, out: str, snapshot: str | None = None) -> str:
    """Write the current counts, with the batch each row came from, as a new snapshot at ``out``."""
    _latest(_changes_since(spark, changes_path, snapshot)).write.mode("errorifexists").parquet(out)
    return out


def running_counts(events: DataFrame, out: str) -> str:
    """Upsert per-pair counts of a stream of clean events (each event once) into ``out/changes``."""
    out = out.rstrip("/")
    _run(plays.play_counts(events).writeStream.outputMode("update").foreachBatch(_upsert_changes(f"{out}/changes")),
         f"{out}/_checkpoints/counts")
    return f"{out}/changes"


def stream_play_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = (out or new_work_dir(spark, "play-counts")).rstrip("/")
    clean, _ = ingest(feed_stream(spark, base), f"{out}/ingest")
    changes = running_counts(clean_stream(spark, clean), f"{out}/counts")
    return current_counts(spark, changes)


# --- hourly track plays -----------------------------------------------------------------------

def _is_late() -> F.Column:
    return plays.delay_seconds(F.col("ingested_at"), F.col("played_at")) > LATE_SECONDS


def hourly_counts(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per track and UTC hour of play.

    Two chained window aggregations: plays per (track, listener, hour), then per
    (track, hour) their sum and their number. State holds counts only, never a
    set of listeners, so a hit track's busy hour stays small. The same
    expression serves streams (append mode, each hour emitted once) and batches.
    """
    per_listener = (events.groupBy("track_id", "user_id", F.window("played_at", "1 hour").alias("_w"))
                          .agg(F.count(F.lit(1)).alias("_n")))
    return (per_listener.groupBy("track_id", F.window(F.window_time("_w"), "1 hour").alias("_h"))
                        .agg(F.sum("_n").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("listeners"))
                        .select("track_id", F.col("_h.start").alias("window_start"), "plays", "listeners"))


HOURS_SCHEMA = "track_id string, window_start timestamp, plays bigint, listeners bigint"


def _place_events(placed_path: str, highest_path: str):
    """Store a batch's events with ``behind``: whether the watermark of earlier batches has closed their hour."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, int(batch_id)
        before = spark.read.parquet(f"{highest_path}/batch_id={number - 1}").first()[0] if number else None
        played = F.unix_seconds("played_at")
        hour_end = played - F.pmod(played, F.lit(3600)) + 3600
        behind = F.coalesce(hour_end <= F.lit(before).cast("bigint") - WATERMARK_SECONDS, F.lit(False))
        highest = batch.agg(F.greatest(F.max(played), F.lit(before).cast("bigint")).alias("highest"))
        for path, rows in ((placed_path, batch.withColumn("behind", behind)), (highest_path, highest)):
            target = f"{path}/batch_id={number}"
            if not committed(spark, target):  # else a replay of a batch that is already stored
                # Only an unfinished attempt of this same batch can be in the way; it is replaced.
                rows.write.mode("overwrite").parquet(target)
    return write


PLACED_SCHEMA = T.StructType([*PLAY_SCHEMA.fields, T.StructField("behind", T.BooleanType())])


def behind_watermark(spark: SparkSession, out: str) -> DataFrame:
    """Events that were on time but came to :func:`hourly_plays` after their hour was closed; no hour counts them."""
    placed = spark.read.schema(PLACED_SCHEMA).parquet(f"{out.rstrip('/')}/placed")
    return placed.where("behind").select(*plays.PLAY_COLS)


def hourly_plays(events: DataFrame, out: str):
    """Count a stream of clean events per track and hour; late events go to ``out/late``.

    Events on time are first stored with whether their hour is still open (see :func:`behind_watermark`), so that
    each is either counted or known to be left out.
    Returns the folder of emitted hours, the late folder and the finished query.
    """
    out = out.rstrip("/")
    _run(events.where(_is_late()).writeStream.format("parquet").option("path", f"{out}/late"),
         f"{out}/_checkpoints/late")
    _run(events.where(~_is_late()).writeStream.foreachBatch(_place_events(f"{out}/placed", f"{out}/highest")),
         f"{out}/_checkpoints/placed")
    placed = events.sparkSession.readStream.schema(PLACED_SCHEMA).parquet(f"{out}/placed")
    on_time = placed.where("NOT behind").select(*plays.PLAY_COLS).withWatermark("played_at", f"{WATERMARK_SECONDS} seconds")
    query = _run(hourly_counts(on_time).writeStream.outputMode("append").format("parquet")
                 .option("path", f"{out}/hours"), f"{out}/_checkpoints/hours")
    return f"{out}/hours", f"{out}/late", query


def watermark_of(query) -> str | None:
    """The event-time watermark a finished streaming query reached (ISO text), if any."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def close_open_hours(events: DataFrame, emitted: DataFrame, watermark: str | None) -> DataFrame:
    """Hours still open at the end of a bounded input, counted by the streaming rules.

    Only events from the hour before the watermark onwards are read again: every
    earlier hour was already emitted.
    """
    events = events.where(~_is_late())
    if watermark:
        reached = datetime.fromisoformat(watermark.replace("Z", "+00:00"))
        hour_before = (int(reached.timestamp()) // 3600 - 1) * 3600  # UTC hour start, zone-free
        events = events.where(F.col("played_at") >= F.timestamp_seconds(F.lit(hour_before)))
    counted = hourly_counts(events)
    return counted.join(emitted.select("track_id", "window_start"), ["track_id", "window_start"], "left_anti")


def stream_hourly_track_plays(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = (out or new_work_dir(spark, "hourly-plays")).rstrip("/")
    clean, _ = ingest(feed_stream(spark, base), f"{out}/ingest")
    hours, _, query = hourly_plays(clean_stream(spark, clean), f"{out}/hourly")
    emitted = spark.read.schema(HOURS_SCHEMA).parquet(hours)
    counted = read_clean(spark, clean).join(behind_watermark(spark, f"{out}/hourly").select("event_id"), "event_id", "left_anti")
    return emitted.unionByName(close_open_hours(counted, emitted, watermark_of(query)))
