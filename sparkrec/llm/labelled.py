"""Labelled documents to fit classifiers on, and the calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.tables import keep, read


def held_out(parts: int, part: int) -> Column:
    """Rows that no classifier may learn from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_sample(spark: SparkSession, folder: str, label: str, held: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents that aren't held out.

    The sample follows from the ids alone. Only its ids are broadcast.
    """
    labels = read(spark, folder, "labels").where(F.col(label).isin(0, 1) & ~held)
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    documents = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return keep(documents.join(F.broadcast(chosen), "doc_id"), f"{label}-sample")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of standardised logistic regression, the constant last, for the features as they are."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - scaled @ mean)


def probability(logit: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
