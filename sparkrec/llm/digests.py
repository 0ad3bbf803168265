"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, in a folder that outlives the session. New
data meets it in a sort-merge anti-join, for which only the new digests are shuffled, and what the index
doesn't know yet is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.tables import join_heavy, keep, read
from sparkrec.session import new_work_dir

#: A new index has a bucket for so many rows, and ``BUCKETS`` at least.
BUCKET_ROWS, BUCKETS = 1_000_000, 64

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` and ``points``, the length of the original text in code points."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.col(id_col).alias("doc_id"), text_digest(text).alias("digest"), F.length(text).alias("points"))


class DigestIndex:
    """Which document stands for each text, in a folder. Opening an existing folder again continues it."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.buckets, self.name = spark, buckets, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name).hint("merge")

    def deduplicate(self, rows: DataFrame) -> DataFrame:
        """Add ``keep_id`` and ``group_size`` to new rows of ``digests`` and append their new texts to the index.

        Of equal new texts the one with the most code points stands for all, then that with the smallest id,
        unless the index has the text already. ``group_size`` counts the new rows. Deduplicating
        the same rows again gives the same result. Texts that very many rows share are looked up in a bounded
        broadcast, so their rows don't meet in one task. ``rows`` is read several times.
        """
        best = F.min(F.struct((-F.col("points")).alias("points"), "doc_id"))["doc_id"]
        groups = keep(rows.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
        new = groups.join(self.table(), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        found = groups.drop("keep_id").join(self.table(), "digest").withColumn("times", F.col("group_size"))
        return join_heavy(rows, keep(found, "digest-results"), "digest", "times")


def exact_duplicates(df: DataFrame) -> DataFrame:
    """For every document the one that stays of those with the same text, found through a new index.

    Gives ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null and blank texts are equal.
    """
    rows = keep(digests(df), "digests")
    buckets = max(BUCKETS, rows.count() // BUCKET_ROWS)
    found = DigestIndex(df.sparkSession, new_work_dir(df.sparkSession, "digest-index"), buckets).deduplicate(rows)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document whose text another document has, apart from white space."""
    return exact_duplicates(read(spark, folder, "documents"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH rows AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS kept,
       text_sha256
FROM rows
"""
