"""Dense integer dictionaries for string ids.

Matrix factorisation needs ids 0..n-1. The dictionary orders ids by row
frequency (most frequent first), ties by id in binary order, exactly as a
frequency-ordered string indexer does, but without holding all labels on the
driver or ranking them in one task: the frequency table is range-partitioned by
the order, each partition numbers its rows locally, and a per-partition offset
(one row per partition) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkrec.operators.sizing import broadcast_if_small
from sparkrec.session import checkpoint_root


def index_in_order(df: DataFrame, order: list[Column], name: str = "idx",
                   partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 along the total order ``order``.

    The range partitioning is materialised with ``checkpoint()`` so that the
    sampled range bounds cannot change between computing offsets and ranks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    part = F.spark_partition_id().cast("bigint")
    located = ranged.withColumn("_part", part).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = located.join(F.broadcast(offsets), on="_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_part", "_pos", "_offset")


def fit_dictionary(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """``<name> string, idx int, freq bigint`` fitted on the non-null values of ``col``.

    ``freq`` counts rows (repeats included); the count column plays no part.
    """
    name = name or col
    freq = (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias(name))
              .agg(F.count(F.lit(1)).alias("freq")))
    indexed = index_in_order(freq, [F.col("freq").desc(), F.col(name).asc()])
    return indexed.select(name, "idx", "freq")


def ids_dictionary(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Dictionary of distinct ids ordered by id (every freq is 1): for tables of unique ids."""
    name = name or col
    ids = df.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()
    return index_in_order(ids, [F.col(name).asc()]).select(name, "idx", F.lit(1).cast("bigint").alias("freq"))


def lookup(dictionary: DataFrame, key: str, idx_name: str, small_rows: int | None = None) -> DataFrame:
    """The (key, idx) pairs of a dictionary, broadcast when counted small."""
    pairs = dictionary.select(key, F.col("idx").alias(idx_name))
    return broadcast_if_small(pairs, row_bytes=96, rows=small_rows)


def encode(df: DataFrame, users: DataFrame, items: DataFrame, user: str = "user_id",
           item: str = "track_id", keep: tuple[str, ...] = ("count",)) -> DataFrame:
    """Replace raw ids by dictionary indices; rows with a null or unknown id are skipped.

    Two inner equi-joins. The track dictionary is broadcast when small; a large
    dictionary is shuffle-joined, with adaptive execution splitting hot keys.
    """
    u = lookup(users.withColumnRenamed(users.columns[0], user), user, "user_idx")
    i = lookup(items.withColumnRenamed(items.columns[0], item), item, "item_idx")
    out = df.where(F.col(user).isNotNull() & F.col(item).isNotNull()).join(u, on=user).join(i, on=item)
    return out.select("user_idx", "item_idx", *keep)


def decode(df: DataFrame, users: DataFrame, items: DataFrame, user: str = "user_id",
           item: str = "track_id") -> DataFrame:
    """Map ``user_idx``/``item_idx`` back to raw ids by joining the dictionaries."""
    u = lookup(users.withColumnRenamed(users.columns[0], user), user, "user_idx")
    i = lookup(items.withColumnRenamed(items.columns[0], item), item, "item_idx")
    return df.join(u, on="user_idx").join(i, on="item_idx").drop("user_idx", "item_idx")
