"""Ranking quality: truth sets, ranked lists and mean average precision.

MAP is computed in long form by joins, so neither a listener's relevant set nor
a ranked list is ever gathered into one array for scoring: predicted
``(user, pos, item)`` rows are semi-joined to the distinct relevant pairs, each
hit is numbered within its user by a window (at most k rows per user), and
``AP = sum(hit number / pos) / |relevant|``. Listeners with no predictions or no
hits stay in the mean with AP 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def eval_users(held_out: DataFrame, user: str = "user_id") -> DataFrame:
    """Distinct non-null listeners of a held-out table."""
    return held_out.select(user).where(F.col(user).isNotNull()).distinct()


def relevant_pairs(held_out: DataFrame, user: str = "user_id", item: str = "track_id") -> DataFrame:
    """Distinct non-null (user, item) pairs; counts are ignored, so every row is relevant."""
    return (held_out.select(user, item)
                    .where(F.col(user).isNotNull() & F.col(item).isNotNull())
                    .distinct())


def truth_lists(held_out: DataFrame, user: str = "user_id", item: str = "track_id",
                out: str = "tracks") -> DataFrame:
    """Each listener's distinct relevant items, sorted ascending (binary order)."""
    pairs = relevant_pairs(held_out, user, item)
    return pairs.groupBy(user).agg(F.sort_array(F.collect_list(item)).alias(out))


def average_precision_long(ranked: DataFrame, relevant: DataFrame, user: str = "user_id",
                           item: str = "track_id") -> DataFrame:
    """``user, ap`` for every user of ``relevant``.

    ``ranked``: ``user, pos, item`` with distinct items per user. ``relevant``:
    distinct ``user, item`` pairs.
    """
    hits = ranked.select(user, "pos", item).join(relevant, on=[user, item], how="left_semi")
    return average_precision_from_hits(hits, relevant, user)


def average_precision_from_hits(hits: DataFrame, relevant: DataFrame, user: str = "user_id") -> DataFrame:
    """``user, ap`` from the ranked positions that hit a relevant item (``user, pos``)."""
    sizes = relevant.groupBy(user).agg(F.count(F.lit(1)).alias("_relevant"))
    order = Window.partitionBy(user).orderBy("pos")
    sums = (hits.withColumn("_n", F.row_number().over(order))
                .groupBy(user)
                .agg(F.sum(F.col("_n").cast("double") / F.col("pos").cast("double")).alias("_sum")))
    return (sizes.join(sums, on=user, how="left")
                 .select(user, (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_relevant")).alias("ap")))


def mean_average_precision(ap: DataFrame) -> DataFrame:
    """One row: ``map`` (0 when there are no users) and ``users``."""
    return ap.agg(F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"),
                  F.count(F.lit(1)).alias("users"))


def map_value(ap: DataFrame) -> float:
    row = mean_average_precision(ap).first()
    return float(row["map"])
