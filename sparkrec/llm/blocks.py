"""Comparing all rows of a group with each other in tasks of bounded size, however large the group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(df: DataFrame, keys: list[str], salt: str, size: int) -> DataFrame:
    """Split groups of over ``size`` rows into blocks and copy each row to every pair of blocks that its own is in.

    Adds ``low`` and ``high``, the pair, and ``block``, the row's own. Every two rows of a group meet in
    exactly one pair: that of their blocks. Rows without a partner in their group leave.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("rows_of_key")).where("rows_of_key > 1")
    blocks = F.ceil(F.col("rows_of_key") / size).cast("int")
    placed = df.join(counts, keys).withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64(salt), "blocks").cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(*df.columns, "block", F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"))


def map_groups(df: DataFrame, keys: list[str], compare: Callable[[pa.Table, np.ndarray], dict | None],
               schema: str) -> DataFrame:
    """Run a function over groups of rows that are equal in ``keys``, many small groups in one call.

    ``compare`` gets a table sorted by the keys and where its groups begin, and gives columns.
    """
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for table, starts in whole_groups(batches, held, keys):
            if made := compare(table, starts):
                yield pa.RecordBatch.from_arrays([pa.array(made[c]) for c in columns], columns)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], held: list, keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a sorted stream of batches between groups."""
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(pa.Table.from_batches([*held[-1:], batch]), keys)
        ends_inside = len(starts) > 1 if held else True
        held.append(batch)
        if ends_inside:
            table = pa.Table.from_batches(held)
            starts = group_starts(table, keys)
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
                held[:] = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, group_starts(table, keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    values = [table[k].to_numpy() for k in keys]
    changes = np.any([v[1:] != v[:-1] for v in values], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1])
