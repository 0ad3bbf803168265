"""Checks on raw triples before any processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.sizing import broadcast_if_small


def quarantine_reason(user: str = "user_id", track: str = "track_id", count: str = "count") -> Column:
    """The first rule a row fails, or null for a clean row. Zero counts are valid."""
    return (F.when(F.col(user).isNull(), "null_user")
             .when(F.col(track).isNull(), "null_track")
             .when(F.col(count).isNull(), "null_count")
             .when(F.col(count) < 0, "negative_count"))


def profile(labelled: DataFrame, splits: tuple[str, ...] = ("train", "validation", "test")) -> DataFrame:
    """Per split: rows, distinct ids, defects, repeated rows and repeated pairs.

    The raw rows are shuffled once, into distinct whole rows with their
    multiplicity; every figure is then derived from that reduced table.
    """
    rows = labelled.groupBy("split", "user_id", "count", "track_id").agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.col("user_id").isNull() | F.col("count").isNull() | F.col("track_id").isNull()
    n = F.col("_n")
    totals = rows.groupBy("split").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(any_null, n).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("count") == 0, n).otherwise(0)).alias("zero_counts"),
        F.sum(F.when(F.col("count") < 0, n).otherwise(0)).alias("negative_counts"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("count") * n).alias("count_sum"),
    )
    users = rows.where(F.col("user_id").isNotNull()).groupBy("split").agg(F.count_distinct("user_id").alias("users"))
    tracks = rows.where(F.col("track_id").isNotNull()).groupBy("split").agg(F.count_distinct("track_id").alias("tracks"))
    pairs = (rows.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
                 .groupBy("split", "user_id", "track_id").agg(F.count(F.lit(1)).alias("_d"))
                 .where(F.col("_d") > 1).groupBy("split").agg(F.count(F.lit(1)).alias("repeated_pairs")))
    names = labelled.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    out = (F.broadcast(names).join(totals, "split", "left").join(users, "split", "left")
           .join(tracks, "split", "left").join(pairs, "split", "left"))

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("split", zero("rows"), zero("users"), zero("tracks"), zero("null_rows"), zero("zero_counts"),
                      zero("negative_counts"), zero("repeated_rows"), zero("repeated_pairs"),
                      F.col("count_sum").cast("bigint"))


def holdout_issues(train: DataFrame, validation: DataFrame, test: DataFrame, user: str = "user_id") -> DataFrame:
    """``user_id, split, issue``: held-out listeners without training rows, and listeners in both held-out sets."""
    def users(df):
        return df.select(user).where(F.col(user).isNotNull()).distinct()
    trained = users(train)
    val, tst = users(validation), users(test)
    missing = (val.withColumn("split", F.lit("validation")).unionByName(tst.withColumn("split", F.lit("test")))
                  .join(trained, user, "left_anti").withColumn("issue", F.lit("no_train_history")))
    both = val.join(tst, user, "left_semi").select(user, F.lit("both").alias("split"), F.lit("in_both").alias("issue"))
    return missing.select(user, "split", "issue").unionByName(both)


def unknown_ids(sources: dict[str, DataFrame], known: DataFrame, key: str = "track_id") -> DataFrame:
    """``source, key, rows`` for non-null ids absent from ``known`` (exact comparison).

    Rows are first counted per (source, id), which collapses hot ids before the
    anti-join; the catalog side is broadcast only when counted small.
    """
    parts = [df.select(F.lit(name).alias("source"), key) for name, df in sources.items()]
    used = parts[0]
    for part in parts[1:]:
        used = used.unionByName(part)
    counted = used.where(F.col(key).isNotNull()).groupBy("source", key).agg(F.count(F.lit(1)).alias("rows"))
    catalog = broadcast_if_small(known.select(key).distinct(), row_bytes=64)
    return counted.join(catalog, key, "left_anti").select("source", key, "rows")
