"""Counts per listener and track that take in new plays, each event once, whatever stops in between.

Each merge adds a folder with the new ``counts`` and the ids of the events it took in (``events``). The table
``versions`` gets a row for it last, which makes both valid at once: a merge that stops before changes nothing and
can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import plays
from sparkrec.sources.writers import committed

VERSION = "number int, folder string"


class PlayCounts:
    """``user_id, count, track_id``, each pair once, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folders(self) -> list[str]:
        """One for each merge, the latest last."""
        if not committed(self.spark, f"{self.path}/versions"):
            return []
        rows = self.spark.read.schema(VERSION).parquet(f"{self.path}/versions").orderBy("number").collect()
        return [f"{self.path}/{row['folder']}" for row in rows]

    def counts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._folders()[-1]}/counts")

    def _add(self, counts: DataFrame, events: DataFrame) -> None:
        number = len(self._folders()) + 1
        folder = f"{number}-{uuid.uuid4().hex}"  # a stopped merge may have left a folder of the same number
        counts.select("user_id", "count", "track_id").write.parquet(f"{self.path}/{folder}/counts")
        events.select("event_id").write.parquet(f"{self.path}/{folder}/events")
        self._commit(number, folder)

    def _commit(self, number: int, folder: str) -> None:
        self.spark.createDataFrame([(number, folder)], VERSION).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def start(self, counts: DataFrame) -> "PlayCounts":
        """Store the first counts; an existing store is an error."""
        if self._folders():
            raise FileExistsError(f"{self.path} holds counts already")
        self._add(counts, self.spark.createDataFrame([], "event_id long"))
        return self

    def merge(self, feed: DataFrame) -> DataFrame:
        """Add a play for each usable event that no earlier merge took in, and return the new counts."""
        known = self.spark.read.parquet(*[f"{folder}/events" for folder in self._folders()])
        events = plays.clean_events(feed, ("event_id", "user_id", "track_id")).join(known, "event_id", "left_anti").checkpoint()  # feeds both tables
        new = events.groupBy("user_id", "track_id").agg(F.count("*").alias("plays"))
        total = F.coalesce("count", F.lit(0)) + F.coalesce("plays", F.lit(0))
        self._add(self.counts().join(new, ["user_id", "track_id"], "full_outer").withColumn("count", total.cast("bigint")), events)
        return self.counts()
