"""Typed access to the listening tables.

Every reader checks column names and types against the footer schema before a
single row is read, and fails with a message that names the offending column.
Extra columns are ignored; the checked columns are returned in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """A table lacks a column or holds it with the wrong type."""


INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Expected columns per table: name -> accepted Spark type classes.
TRIPLES = {"user_id": (T.StringType,), "count": INTEGRAL, "track_id": (T.StringType,)}
PLAYS = {
    "event_id": INTEGRAL,
    "user_id": (T.StringType,),
    "track_id": (T.StringType,),
    "played_at": (T.TimestampType, T.TimestampNTZType),
    "ms_played": INTEGRAL,
    "source": (T.StringType,),
    "ingested_at": (T.TimestampType, T.TimestampNTZType),
}
CATALOG = {
    "track_id": (T.StringType,),
    "title": (T.StringType,),
    "artist_name": (T.StringType,),
    "release": (T.StringType,),
    "year": INTEGRAL,
    "duration": (T.DoubleType, T.FloatType),
}
TRIALS = {
    "run_name": (T.StringType,),
    "trial": INTEGRAL,
    "variant": (T.StringType,),
    "rank": INTEGRAL,
    "reg_param": (T.DoubleType, T.FloatType),
    "alpha": (T.DoubleType, T.FloatType),
    "max_iter": INTEGRAL,
    "map": (T.DoubleType, T.FloatType),
    "seconds": (T.DoubleType, T.FloatType),
    "finished_at": (T.TimestampType, T.TimestampNTZType),
}

SPLITS = ("train", "validation", "test")
SPLIT_TABLES = {"train": "listens_train", "validation": "listens_validation", "test": "listens_test"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: dict, table: str) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, accepted in expected.items():
        if name not in fields:
            raise SchemaError(f"{table}: missing column '{name}'")
        if not isinstance(fields[name], accepted):
            want = " or ".join(t.__name__.replace("Type", "").lower() for t in accepted)
            raise SchemaError(
                f"{table}: column '{name}' has type {fields[name].simpleString()}, expected {want}"
            )


def check_vectors(df: DataFrame, id_col: str, table: str) -> None:
    check_schema(df, {id_col: (T.StringType,), "features": (T.ArrayType,)}, table)
    element = df.schema["features"].dataType.elementType
    if not isinstance(element, (T.FloatType, T.DoubleType)):
        raise SchemaError(f"{table}: column 'features' must be an array of float, got {element.simpleString()}")


def read_checked(spark: SparkSession, path: str, expected: dict, table: str) -> DataFrame:
    df = spark.read.parquet(path)
    check_schema(df, expected, table)
    return df.select(*expected.keys())


def read_triples(spark: SparkSession, path: str, table: str = "triples") -> DataFrame:
    """``user_id string, count bigint, track_id string`` with the schema checked first."""
    df = read_checked(spark, path, TRIPLES, table)
    return df.select("user_id", F.col("count").cast("bigint").alias("count"), "track_id")


class Tables:
    """The tables of one data folder, read lazily with their schemas checked."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def triples(self, split: str) -> DataFrame:
        name = SPLIT_TABLES[split]
        return read_triples(self.spark, self.path(name), name)

    def train(self) -> DataFrame:
        return self.triples("train")

    def validation(self) -> DataFrame:
        return self.triples("validation")

    def test(self) -> DataFrame:
        return self.triples("test")

    def all_splits(self) -> DataFrame:
        """Rows of the three triple tables, each labelled with its split."""
        parts = [self.triples(s).select(F.lit(s).alias("split"), "*") for s in SPLITS]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def plays(self) -> DataFrame:
        df = read_checked(self.spark, self.path("play_log"), PLAYS, "play_log")
        return df.withColumn("event_id", F.col("event_id").cast("bigint")).withColumn(
            "ms_played", F.col("ms_played").cast("bigint")
        )

    def catalog(self) -> DataFrame:
        return read_checked(self.spark, self.path("track_catalog"), CATALOG, "track_catalog")

    def vectors(self, side: str) -> DataFrame:
        """Exported factors: ``id string, features array<float>`` for side 'user' or 'item'."""
        name, id_col = ("user_vectors", "user_id") if side == "user" else ("track_vectors", "track_id")
        df = self.spark.read.parquet(self.path(name))
        check_vectors(df, id_col, name)
        return df.select(id_col, F.col("features").cast("array<float>").alias("features"))

    def user_vectors(self) -> DataFrame:
        return self.vectors("user")

    def track_vectors(self) -> DataFrame:
        return self.vectors("item")

    def candidates(self) -> DataFrame:
        """Candidate lists of tuning runs in the form of a trial log; a run tries them in order of ``candidate_id``."""
        order = Window.partitionBy("run_name").orderBy("candidate_id")
        df = self.spark.read.parquet(self.path("search_candidates")).withColumn("trial", F.row_number().over(order) - 1)
        return self._trials(df, "search_candidates")

    def trials(self) -> DataFrame:
        return self._trials(self.spark.read.parquet(self.path("tuning_trials")), "tuning_trials")

    def _trials(self, df: DataFrame, table: str) -> DataFrame:
        check_schema(df, TRIALS, table)
        casts = {"trial": "int", "rank": "int", "max_iter": "int", "reg_param": "double",
                 "alpha": "double", "map": "double", "seconds": "double"}
        return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in TRIALS])
