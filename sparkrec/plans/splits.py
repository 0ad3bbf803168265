"""Splitting a listening log into training, validation and test triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.hashing import row_fraction
from sparkrec.session import checkpoint_root, new_work_dir
from sparkrec.sources.tables import Tables

#: Shares of the listeners that are held out.
VALIDATION, TEST = 1 / 111, 10 / 111


def assign_splits(pairs: DataFrame, validation: float = VALIDATION, test: float = TEST, seed: int = 1) -> DataFrame:
    """Add ``split`` to distinct pairs (``user_id``, ``track_id``): 'train', 'validation' or 'test'.

    Half of a held-out listener's tracks, at least one and never all, go to the held-out split. Listeners
    with one track stay in training. Everything follows from the seed and the listener's own pairs.
    """
    draw = F.struct(row_fraction(seed + 1, "user_id", "track_id").alias("at"), "track_id")
    pairs = pairs.withColumn("draw", draw)
    chance = row_fraction(seed, "user_id")
    held = F.when(chance < validation, "validation").when(chance < validation + test, "test")
    listeners = (pairs.withColumn("held", held).where("held IS NOT NULL").groupBy("user_id", "held")
                 .agg(F.min("draw").alias("first"), F.max("draw").alias("last")).where("first < last"))
    out = (F.col("draw") == F.col("first")) | ((F.col("draw.at") < 0.5) & (F.col("draw") < F.col("last")))
    split = F.when(F.col("held").isNotNull() & out, F.col("held")).otherwise("train")
    return pairs.join(listeners, "user_id", "left").withColumn("split", split).drop("draw", "held", "first", "last")


def split_histories(spark: SparkSession, base: str, folder: str | None = None, seed: int = 1) -> DataFrame:
    """Make ``listens_train``, ``listens_validation`` and ``listens_test`` from the play log.

    Each event with a listener and a track counts once, as it first arrived. The tables are written to ``folder``
    (by default a new one), where every other job can read them, and returned together with their ``split``.
    """
    usable = Tables(spark, base).plays().where("user_id IS NOT NULL AND track_id IS NOT NULL")
    events = usable.groupBy("event_id").agg(F.min_by(F.struct("user_id", "track_id"), "ingested_at").alias("pair"))
    pairs = events.groupBy("pair.user_id", "pair.track_id").agg(F.count("*").cast("int").alias("count"))
    checkpoint_root(spark)
    triples = assign_splits(pairs.checkpoint(), seed=seed).checkpoint()
    folder, tables = folder or new_work_dir(spark, "splits"), []
    for split in ("train", "validation", "test"):
        path = f"{folder}/listens_{split}.parquet"
        triples.where(F.col("split") == split).select("user_id", "count", "track_id").write.parquet(path)
        tables.append(spark.read.parquet(path).select(F.lit(split).alias("split"), "user_id",
                                                      F.col("count").cast("long").alias("count"), "track_id"))
    return tables[0].union(tables[1]).union(tables[2])
