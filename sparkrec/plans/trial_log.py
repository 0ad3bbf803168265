"""Reports over the log of tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import trials
from sparkrec.session import new_work_dir
from sparkrec.sources.tables import Tables


def merged(spark: SparkSession, base: str) -> DataFrame:
    return trials.merge_log(Tables(spark, base).trials())


def upsert_log(spark: SparkSession, updates: DataFrame, table: str | None, out: str) -> DataFrame:
    """Write ``table`` (if any) merged with ``updates`` to ``out``; later rows replace by key."""
    rows = updates if table is None else spark.read.parquet(table).unionByName(updates)
    trials.merge_log(rows).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_trial_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each (run_name, trial) once, its latest row; written as the merged log table."""
    out = out or new_work_dir(spark, "trial-log")
    return upsert_log(spark, Tables(spark, base).trials(), None, out).select(*trials.TRIAL_COLS)


def best_trial(spark: SparkSession, base: str) -> DataFrame:
    return trials.best_trials(merged(spark, base))


def trial_summary(spark: SparkSession, base: str) -> DataFrame:
    return trials.run_summary(merged(spark, base)).select(
        "run_name", "variant", F.col("trials").cast("bigint"), F.col("finished").cast("bigint"), "best_map",
        "mean_seconds", "interrupted")


def best_per_variant(spark: SparkSession, base: str) -> DataFrame:
    return trials.best_by_variant(merged(spark, base))


def map_by_rank(spark: SparkSession, base: str) -> DataFrame:
    return trials.map_by_rank(merged(spark, base))


# --- Result statements in SQL (DuckDB, tables registered as views under their names) -----------

MERGED_LOG_SQL = """
SELECT * FROM tuning_trials
QUALIFY row_number() OVER (PARTITION BY run_name, trial ORDER BY finished_at DESC, map DESC NULLS LAST) = 1
"""

MERGE_TRIAL_LOG_SQL = MERGED_LOG_SQL

BEST_TRIAL_SQL = f"""
SELECT run_name, trial, variant, rank, reg_param, alpha, max_iter, map FROM ({MERGED_LOG_SQL}) m
WHERE map IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY map DESC, trial) = 1
"""

TRIAL_SUMMARY_SQL = f"""
SELECT run_name, min(variant) AS variant, COUNT(DISTINCT trial) AS trials, COUNT(map) AS finished,
       max(map) AS best_map, avg(seconds) AS mean_seconds, COUNT(*) > COUNT(map) AS interrupted
FROM ({MERGED_LOG_SQL}) m GROUP BY run_name
"""

BEST_PER_VARIANT_SQL = f"""
SELECT variant, run_name, trial, rank, reg_param, alpha, map FROM ({MERGED_LOG_SQL}) m
WHERE map IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY variant ORDER BY map DESC, finished_at, run_name, trial) = 1
"""

MAP_BY_RANK_SQL = f"""
SELECT variant, rank, COUNT(*) AS trials, avg(map) AS mean_map, max(map) AS max_map, avg(seconds) AS mean_seconds
FROM ({MERGED_LOG_SQL}) m WHERE map IS NOT NULL GROUP BY variant, rank
"""
