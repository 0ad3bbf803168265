"""Folding listeners into a fitted model: their vectors follow from their counts while the tracks stay as they are.

Each listener's vector solves one regularised least-squares equation. Its sums are taken over sorted rows as
they stream by, so a listener's history is never held as a whole. The task that has all rows of a listener solves the
equation at once; only very long histories go to several tasks, which pass on their sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import checkpoint_root

#: A listener with more than one in so many of all rows is heavy: fewer than so many are. Their rows go to ``PARTS`` tasks.
HEAVY, PARTS = 1_000, 64


def gram(vectors: DataFrame) -> np.ndarray:
    """The sum of every vector's product with itself: one small matrix from each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                values = np.asarray(batch.column(0).flatten(), float).reshape(batch.num_rows, -1)
                total = total + values.T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = vectors.select("features").mapInArrow(run, "at long, value double")
    values = [r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]
    side = round(len(values) ** 0.5)
    return np.array(values).reshape(side, side)


def _sums_by_user(batches, row_sums, result, names):
    """Add up ``row_sums`` of neighbouring rows with the same user and yield ``result`` of each user's total."""
    user, total = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        users, values = np.asarray(batch.column(0).to_pylist(), object), row_sums(batch)
        starts = np.concatenate([[0], np.flatnonzero(users[1:] != users[:-1]) + 1])
        sums, out = np.add.reduceat(values, starts, axis=0), []
        for own, value in zip(users[starts], sums):
            if own == user:
                total = total + value
                continue
            if user is not None:
                out.append((user, result(total)))
            user, total = own, value
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
    if user is not None:
        yield pa.RecordBatch.from_arrays([pa.array([user]), pa.array([result(total)])], names)


def fold_in(pairs: DataFrame, items: DataFrame, reg_param: float = 0.1, alpha: float = 1.0) -> DataFrame:
    """``user_id, features array<double>`` for every listener of ``pairs`` (``user_id, track_id, count``, once each).

    Solves ``(YtY + sum of alpha r y yt + reg_param n I) x = sum of (1 + alpha r) y`` over the listener's ``n`` pairs with
    a positive count ``r`` and a track of ``items`` (``track_id, features``). Other pairs are ignored.
    """
    checkpoint_root(pairs.sparkSession)
    whole = gram(items)
    side = len(whole)
    positive = pairs.where("count > 0").select("user_id", "track_id", "count")
    sizes = positive.groupBy("user_id").agg(F.count("*").alias("n")).checkpoint()
    heavy = F.broadcast(sizes.where(F.col("n") * HEAVY > (sizes.agg(F.sum("n")).first()[0] or 0)).select("user_id"))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.asarray(batch.column(1), float)[:, None] * alpha
        vectors = np.asarray(batch.column(2).flatten(), float).reshape(batch.num_rows, side)
        squares = (vectors[:, :, None] * vectors[:, None, :]).reshape(batch.num_rows, -1)
        return np.hstack([counts * squares, (1 + counts) * vectors, np.ones((batch.num_rows, 1))])

    def solve(total: np.ndarray) -> np.ndarray:
        squares, right, n = total[:side * side].reshape(side, side), total[side * side:-1], total[-1]
        return np.linalg.solve(whole + squares + reg_param * n * np.eye(side), right)

    def summed(result, name):
        def run(batches):
            small = (batch.slice(at, 1_000) for batch in batches for at in range(0, batch.num_rows, 1_000))
            return _sums_by_user(small, products, result, ["user_id", name])

        return run

    def final(batches):
        def sums(batch):
            return np.asarray(batch.column(1).flatten(), float).reshape(batch.num_rows, -1)

        return _sums_by_user(batches, sums, solve, ["user_id", "features"])

    def dealt(listeners: str, *keys):
        """Rows of the heavy listeners (``left_semi``) or of all others (``left_anti``), sorted within each task."""
        rows = positive.join(heavy, "user_id", listeners).join(items.select("track_id", "features"), "track_id")
        return rows.repartition("user_id", *keys).sortWithinPartitions("user_id").select("user_id", "count", "features")

    schema = "user_id string, features array<double>"
    light = dealt("left_anti").mapInArrow(summed(solve, "features"), schema)
    sums = dealt("left_semi", F.pmod(F.xxhash64("track_id"), F.lit(PARTS))).mapInArrow(
        summed(lambda total: total, "sums"), "user_id string, sums array<double>")
    return light.union(sums.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(final, schema))
