"""Batch jobs over the raw play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import plays
from sparkrec.operators.fold_in import fold_in
from sparkrec.session import checkpoint_root, new_work_dir
from sparkrec.sources.models import FactorModel
from sparkrec.sources.play_counts import PlayCounts
from sparkrec.sources.tables import Tables


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return plays.late_arrivals(plays.clean_events(Tables(spark, base).plays()))


def duplicate_play_events(spark: SparkSession, base: str) -> DataFrame:
    return plays.repeated_events(Tables(spark, base).plays())


def autoplay_next_tracks(spark: SparkSession, base: str, gap_seconds: int = 1_800) -> DataFrame:
    """What listeners play right after each track, so that a player can continue by itself."""
    return plays.next_tracks(plays.clean_events(Tables(spark, base).plays()), gap_seconds)


def old_counts(train: DataFrame) -> DataFrame:
    """Training pairs with every column present; a pair with several rows keeps its largest count."""
    return (train.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("count").isNotNull())
                 .groupBy("user_id", "track_id").agg(F.max("count").alias("count")))


def merge_play_counts_into_train(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Training counts plus new plays per (user_id, track_id); idempotent per feed."""
    t = Tables(spark, base)
    checkpoint_root(spark)
    return PlayCounts(spark, out or new_work_dir(spark, "play-counts")).start(old_counts(t.train())).merge(t.plays())


def refresh_user_vectors(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Bring every listener's vector up to date with the newest plays, and save the model with unchanged tracks.

    Counts are the training counts with the feed's plays added. Listeners without a usable pair keep the vector they had;
    new ones get zeros.
    """
    t = Tables(spark, base)
    checkpoint_root(spark)
    counts = merge_play_counts_into_train(spark, base)
    tracks = t.track_vectors()
    fresh = fold_in(counts, tracks)
    old = t.user_vectors().select("user_id", F.col("features").cast("array<double>").alias("old"))
    side = tracks.agg(F.max(F.size("features"))).first()[0] or 0
    everyone = counts.select("user_id").union(old.select("user_id")).distinct()
    users = everyone.join(fresh, "user_id", "left").join(old, "user_id", "left").select(
        "user_id", F.coalesce("features", "old", F.array_repeat(F.lit(0.0), side)).alias("features")).checkpoint()
    FactorModel.from_vectors(users, tracks).save(model_dir or new_work_dir(spark, "refreshed-model"), overwrite=True)
    return users


# --- Result statements in SQL (DuckDB, tables registered as views under their names) -----------

CLEAN_EVENTS_SQL = """
SELECT * FROM play_log
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND track_id IS NOT NULL AND played_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (SELECT *, (epoch_us(ingested_at) - epoch_us(played_at)) / 1e6 AS delay FROM ({CLEAN_EVENTS_SQL}) c)
SELECT CAST(timezone('UTC', played_at) AS DATE) AS play_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE delay > 7200) AS late_2h, COUNT(*) FILTER (WHERE delay > 86400) AS late_1d,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM e GROUP BY 1
"""

AUTOPLAY_NEXT_TRACKS_SQL = f"""
WITH e AS (SELECT track_id, played_at, lead(track_id) OVER w AS next_track_id, lead(played_at) OVER w AS next_at
           FROM ({CLEAN_EVENTS_SQL}) c WINDOW w AS (PARTITION BY user_id ORDER BY played_at, event_id)),
t AS (SELECT track_id, next_track_id, count(*) AS times FROM e
      WHERE next_at - played_at <= INTERVAL 30 MINUTE AND next_track_id <> track_id GROUP BY ALL)
SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_track_id) AS INTEGER) AS pos,
       next_track_id, times, times / sum(times) OVER (PARTITION BY track_id) AS share
FROM t QUALIFY pos <= 10
"""

DUPLICATE_PLAY_EVENTS_SQL = """
WITH d AS (SELECT event_id, COUNT(*) AS kinds FROM (SELECT DISTINCT * FROM play_log WHERE event_id IS NOT NULL)
           GROUP BY event_id)
SELECT p.event_id, COUNT(*) AS arrivals, max(d.kinds) = 1 AS identical,
       min(p.ingested_at) AS first_ingested_at, max(p.ingested_at) AS last_ingested_at
FROM play_log p JOIN d USING (event_id) GROUP BY p.event_id HAVING COUNT(*) > 1
"""

MERGE_PLAY_COUNTS_INTO_TRAIN_SQL = f"""
WITH old AS (SELECT user_id, track_id, max("count") AS c FROM listens_train
             WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL GROUP BY ALL),
new AS (SELECT user_id, track_id, COUNT(*) AS p FROM ({CLEAN_EVENTS_SQL}) e GROUP BY ALL)
SELECT user_id, CAST(COALESCE(c, 0) + COALESCE(p, 0) AS BIGINT) AS "count", track_id
FROM old FULL OUTER JOIN new USING (user_id, track_id)
"""

STREAM_INGEST_PLAYS_SQL = CLEAN_EVENTS_SQL

STREAM_PLAY_COUNTS_SQL = f"""
SELECT user_id, track_id, COUNT(*) AS plays, CAST(SUM(ms_played) AS BIGINT) AS ms_played,
       max(played_at) AS last_played_at
FROM ({CLEAN_EVENTS_SQL}) e GROUP BY user_id, track_id
"""

STREAM_HOURLY_TRACK_PLAYS_SQL = f"""
SELECT track_id, time_bucket(INTERVAL 1 HOUR, played_at) AS window_start, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM ({CLEAN_EVENTS_SQL}) e
WHERE epoch_us(ingested_at) - epoch_us(played_at) <= 7200000000
GROUP BY ALL
"""
