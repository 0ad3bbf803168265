"""Reading the corpus tables, keeping intermediate results, and running a function over every text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from sparkrec.session import new_work_dir

#: Texts go to a function in groups of so many, or fewer if they reach so many characters, which bounds its memory.
GROUP_ROWS, GROUP_CHARS = 1_000, 1_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back: later steps survive lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_heavy(rows: DataFrame, found: DataFrame, key: str, times: str, share: int = 1_000) -> DataFrame:
    """Join ``rows`` to ``found``, which has one row for each key and says in ``times`` how many rows have it.

    Keys that more than one in ``share`` rows have are fewer than ``share``. They are looked up in a broadcast, so that
    their rows stay where they are instead of meeting in one task. ``rows`` and ``found`` are read twice. ``times`` is dropped.
    """
    total = found.agg(F.sum(times)).first()[0] or 0
    heavy = F.col(times) * share > total
    common, rare = found.where(heavy).drop(times), found.where(~heavy).drop(times)
    spread = rows.join(F.broadcast(common), key)
    return spread.unionByName(rows.join(F.broadcast(common.select(key)), key, "left_anti").join(rare, key))


def map_texts(df: DataFrame, start: Callable[[], Callable[[list[str]], Iterable]], schema: str,
              id_col: str = "doc_id", text_col: str = "text", several: bool = False) -> DataFrame:
    """Rows of ``id_col`` and what a Python function makes of the text (null counts as empty).

    ``start`` runs once in each task and returns the function. It gets a list of texts and gives a tuple
    for each, or with ``several`` a list of tuples. Only the id and the text leave the JVM, so other
    columns of ``df``, whatever their names, neither cost nor clash.
    """
    narrow = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = narrow.schema[0].dataType.simpleString()
    fields = to_arrow_schema(df.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, {schema}").schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at, texts in groups(batch.column(1)):
                made = list(function(texts))
                counts = [len(x) for x in made] if several else [1] * len(made)
                rows = [row for x in made for row in x] if several else made
                if rows:
                    ids = batch.column(0).take(pa.array(np.repeat(np.arange(at, at + len(made)), counts)))
                    values = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(fields)[1:])]
                    yield pa.RecordBatch.from_arrays([ids.cast(fields[0].type), *values], schema=fields)

    return narrow.mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def groups(texts: Iterable) -> Iterator[tuple[int, list[str]]]:
    """Groups of neighbouring texts (Arrow or plain strings) with the position of the first."""
    group, chars, first = [], 0, 0
    for text in texts:
        group.append(text if isinstance(text, str) else text.as_py())
        chars += len(group[-1])
        if len(group) >= GROUP_ROWS or chars >= GROUP_CHARS:
            yield first, group
            group, chars, first = [], 0, first + len(group)
    if group:
        yield first, group


def text_column(start: Callable[[], Callable[[list[str]], Iterable[float]]], text_col: str = "text") -> Column:
    """What such a function makes of the text as a column of doubles, for filters that keep all other columns."""
    @F.pandas_udf(DoubleType())
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        function = start()
        for batch in batches:
            yield pd.Series([x for _, group in groups(batch) for x in function(group)], dtype="float64")

    return column(F.coalesce(F.col(text_col), F.lit("")))
