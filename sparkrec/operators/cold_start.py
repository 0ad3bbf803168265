"""Vectors for tracks that a factor model has never seen, estimated from their catalog metadata.

An estimate is a ridge regression on release year and duration, plus the mean deviation of the artist's known tracks,
plus that of the tracks on the same release of the artist. Each mean is shrunk by how much such groups differ at all
(variance components by the method of moments), so an artist with one known track changes little, and groups without
a common taste change nothing. All sums are aggregates: one small matrix and two numbers for each level reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.fold_in import gram
from sparkrec.operators.sizing import broadcast_if_small
from sparkrec.session import checkpoint_root

#: Groups of tracks from wide to narrow.
LEVELS = (("artist",), ("artist", "album"))
RIDGE = 1.0


def name_key(column: str) -> Column:
    """Names that differ only in case or outer spaces are one."""
    return F.lower(F.trim(F.col(column)))


def measures() -> Column:
    """What the regression sees. A missing year or duration has a flag of its own and adds nothing else."""
    seconds = F.col("duration").cast("double")
    year = F.when(F.col("year") > 0, (F.col("year") - 1990) / 20)
    duration = F.when((seconds > 0) & ~F.isnan(seconds), F.least(F.log(seconds) - 5.4, F.lit(5.0)))
    parts = [F.lit(1), year.isNotNull(), year, year * year, duration.isNotNull(), duration]
    return F.array(*[F.coalesce(part.cast("double"), F.lit(0.0)) for part in parts])


def _described(tracks: DataFrame, *columns: str) -> DataFrame:
    return tracks.select("track_id", *columns, name_key("artist_name").alias("artist"),
                         name_key("release").alias("album"), measures().alias("measures"))


def _regression(known: DataFrame, rank: int) -> Column:
    """The regression's estimate from ``measures``, fitted on ``known``."""
    both = gram(known.select(F.concat("measures", "features").alias("features")))
    n = len(both) - rank
    if n <= 0:
        return F.array_repeat(F.lit(0.0), rank)
    weights = np.linalg.solve(both[:n, :n] + RIDGE * np.eye(n), both[:n, n:])
    return F.array(*[sum((F.col("measures")[i] * float(w) for i, w in enumerate(column)), F.lit(0.0))
                     for column in weights.T])


def _plus(a: str, b: str, sign: int = 1) -> Column:
    """Sum or difference of two vectors; a missing second one counts as zero."""
    return F.coalesce(F.zip_with(a, b, lambda x, y: x + sign * y), F.col(a))


def _effects(known: DataFrame, level: tuple[str, ...], rank: int) -> DataFrame:
    """``level`` and the shrunk mean deviation (``effect``) of the known tracks of each group."""
    squares = F.aggregate("rest", F.lit(0.0), lambda total, x: total + x * x)
    groups = known.dropna(subset=list(level)).groupBy(*level).agg(
        F.count("*").alias("n"), F.sum(squares).alias("squares"),
        F.array(*[F.sum(F.col("rest")[i]) for i in range(rank)]).alias("sums")).checkpoint()
    means = F.aggregate("sums", F.lit(0.0), lambda total, x: total + x * x) / F.col("n")
    n_groups, rows, all_squares, explained = groups.agg(F.count("*"), F.sum("n"), F.sum("squares"), F.sum(means)).first()
    within = between = 0.0
    if n_groups and rows > n_groups:
        within = max(0.0, (all_squares - explained) / (rows - n_groups))
        between = max(0.0, (explained - n_groups * within) / rows)
    weight = F.lit(between) / (F.col("n") * between + within) if between else F.lit(0.0)
    effects = groups.select(*level, F.transform("sums", lambda x: x * weight).alias("effect"))
    return broadcast_if_small(effects, 8 * rank + 200, rows=n_groups)


def estimate_vectors(known: DataFrame, tracks: DataFrame, rank: int) -> DataFrame:
    """``track_id, features array<float>`` for every row of ``tracks``, learned from ``known``.

    Both have ``track_id, artist_name, release, year, duration``; ``known`` also has ``features`` of ``rank`` values.
    Equal metadata give equal vectors. Without known tracks all estimates are zero.
    """
    checkpoint_root(known.sparkSession)
    learned = _described(known, F.col("features").cast("array<double>").alias("features"))
    regression = _regression(learned, rank)
    learned = learned.withColumn("fit", regression).withColumn("rest", _plus("features", "fit", -1))
    found = _described(tracks).withColumn("estimate", regression)
    for level in LEVELS:
        effects = _effects(learned, level, rank)
        learned = learned.join(effects, list(level), "left").withColumn("rest", _plus("rest", "effect", -1)).drop("effect")
        found = found.join(effects, list(level), "left").withColumn("estimate", _plus("estimate", "effect")).drop("effect")
    return found.select("track_id", F.col("estimate").cast("array<float>").alias("features"))
