"""Factor models on storage, with their id dictionaries.

A model folder holds plain Parquet tables, so any Spark job can read it. Each save adds a folder for its version:

* ``als`` - the fitted Spark ``ALSModel`` (its factors keyed by index), when the
  model came from a fit; otherwise ``user_factors`` and ``item_factors``,
  ``idx int, features array<float>``
* ``user_dictionary``, ``item_dictionary`` - ``id string, idx int, freq bigint``, unless an earlier version has the same

``versions`` has a row for each complete version, written last; the highest ``number`` is the current one.

Factors are keyed by dense index and decoded by joining the dictionaries, so
results can always be reported with raw ids. Floats round-trip bit for bit.
"""

from __future__ import annotations

import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators.dictionary import ids_dictionary
from sparkrec.sources.writers import committed

VERSION = "number int, folder string, dictionaries string, content string, rank int, has_als boolean"


class FactorModel:
    """User and item factors keyed by raw id, optionally backed by a fitted ``ALSModel``."""

    def __init__(self, user_factors: DataFrame, item_factors: DataFrame, user_dictionary: DataFrame,
                 item_dictionary: DataFrame, als: ALSModel | None = None, rank: int | None = None):
        self.user_factors_idx = user_factors      # idx int, features
        self.item_factors_idx = item_factors      # idx int, features
        self.user_dictionary = user_dictionary    # id, idx, freq
        self.item_dictionary = item_dictionary
        self.als = als
        self.rank = rank if rank is not None else (als.rank if als is not None else None)

    @classmethod
    def from_als(cls, als: ALSModel, user_dictionary: DataFrame, item_dictionary: DataFrame) -> "FactorModel":
        def norm(d):
            return d.select(F.col(d.columns[0]).alias("id"), "idx", "freq")
        return cls(als.userFactors.select(F.col("id").alias("idx"), "features"),
                   als.itemFactors.select(F.col("id").alias("idx"), "features"),
                   norm(user_dictionary), norm(item_dictionary), als)

    @classmethod
    def from_vectors(cls, users: DataFrame, items: DataFrame, user_col: str = "user_id",
                     item_col: str = "track_id") -> "FactorModel":
        """Wrap exported factors keyed by raw id; dictionaries number the ids in id order."""
        udict = ids_dictionary(users, user_col, "id")
        idict = ids_dictionary(items, item_col, "id")
        uf = users.join(udict.select(F.col("id").alias(user_col), "idx"), user_col).select("idx", "features")
        itf = items.join(idict.select(F.col("id").alias(item_col), "idx"), item_col).select("idx", "features")
        return cls(uf, itf, udict, idict)

    def factors(self, side: str) -> DataFrame:
        """``id string, features`` for side 'user' or 'item'."""
        f, d = ((self.user_factors_idx, self.user_dictionary) if side == "user"
                else (self.item_factors_idx, self.item_dictionary))
        return f.join(d.select("id", "idx"), "idx").select("id", "features")

    def factor_table(self) -> DataFrame:
        return (self.factors("user").select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.factors("item").select(F.lit("item").alias("side"), "id", "features")))

    def save(self, path: str, overwrite: bool = False) -> str:
        """Write the model as a new version of the folder, then switch to it.

        The last step adds the version's row to ``versions``, so a save that stops before leaves the previous model
        in use. An existing model is replaced only when ``overwrite`` is set; its version stays readable for jobs
        that still use it. Dictionaries equal to the previous version's are shared with it, not written again.
        """
        path, spark = path.rstrip("/"), self.user_factors_idx.sparkSession
        previous = self._current(spark, path)
        if previous and not overwrite:
            raise FileExistsError(f"{path} holds a model: set overwrite to replace it")
        number = previous["number"] + 1 if previous else 1
        folder = f"{number}-{uuid.uuid4().hex}"  # a stopped save may have left a folder of the same number
        if self.als is not None:
            self.als.write().save(f"{path}/{folder}/als")
        else:
            self.user_factors_idx.write.parquet(f"{path}/{folder}/user_factors")
            self.item_factors_idx.write.parquet(f"{path}/{folder}/item_factors")
        content = f"{_content(self.user_dictionary)} {_content(self.item_dictionary)}"
        if previous and previous["content"] == content:
            dictionaries = previous["dictionaries"]
        else:
            dictionaries = folder
            self.user_dictionary.write.parquet(f"{path}/{folder}/user_dictionary")
            self.item_dictionary.write.parquet(f"{path}/{folder}/item_dictionary")
        version = spark.createDataFrame([(number, folder, dictionaries, content, self.rank, self.als is not None)], VERSION)
        version.coalesce(1).write.mode("append").parquet(f"{path}/versions")
        return path

    @staticmethod
    def _current(spark: SparkSession, path: str) -> Row | None:
        if not FactorModel.exists(spark, path):
            return None
        return spark.read.schema(VERSION).parquet(f"{path}/versions").orderBy(F.desc("number"), "folder").first()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Whether a complete model was saved at ``path``."""
        return committed(spark, f"{path.rstrip('/')}/versions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """The latest complete version."""
        path = path.rstrip("/")
        version = cls._current(spark, path)
        if version is None:
            raise FileNotFoundError(f"{path} holds no complete model")
        folder = f"{path}/{version['folder']}"
        users = spark.read.parquet(f"{path}/{version['dictionaries']}/user_dictionary")
        items = spark.read.parquet(f"{path}/{version['dictionaries']}/item_dictionary")
        if version["has_als"]:
            return cls.from_als(ALSModel.load(f"{folder}/als"), users, items)
        return cls(spark.read.parquet(f"{folder}/user_factors"), spark.read.parquet(f"{folder}/item_factors"),
                   users, items, None, version["rank"])


def _content(dictionary: DataFrame) -> str:
    """Row count and checksum of a dictionary (no id comes twice in it, so XOR loses no row)."""
    return "{}/{}".format(*dictionary.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "idx", "freq"))).first())
