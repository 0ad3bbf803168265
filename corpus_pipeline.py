"""From raw documents to packed training sequences, one filter after the other.

Every stage takes what the one before kept, written as Parquet, and returns the columns of documents; the last
returns where each piece of each document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import digests, fingerprints, packing, quality, toxicity
from sparkrec.llm.tables import keep, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages don't look toxic."""
    return docs.where(toxicity.toxicity_column(toxicity.toxicity_model(spark, sf_dir)) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return docs.where(quality.quality_column(quality.quality_model(spark, sf_dir)) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    copies = digests.exact_duplicates(docs).where("NOT kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by 3 differing bits or fewer."""
    prints = keep(fingerprints.fingerprints(docs, words=3), "document-fingerprints")
    copies = fingerprints.near_duplicate_groups(prints, distance=3).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
