"""Near-duplicate vectors by counting collisions in one-dimensional projections.

Vectors are projected on many random directions, and each projection is sorted. Around each query a window
holds the vectors that lie near it in one projection. Near-duplicates fall into most of a query's
windows, other vectors into few. Pairs with enough collisions have their cosine computed.

Large groups are first cut into cells by slabs of a few other projections, several times with new ones, so that
near-duplicates share a cell at least once. A vector then goes to a number of tasks that hardly grows with its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.blocks import block_pairs, map_groups
from sparkrec.llm.components import connected_components, merge
from sparkrec.llm.tables import keep, read

#: Vectors of a group that are compared in one task; larger groups are split into pairs of blocks.
BLOCK = 2_048
#: A window's half width, in standard deviations of the difference that a pair at the threshold has.
WIDTH = 2.0
#: The width of a slab, in the same unit, and the most projections that cut a group into cells.
SLAB, MOST_CUTS = 5.0, 30


def least_collisions(projections: int, missed: float) -> int:
    """The count that a pair at the threshold fails to reach with a probability of at most ``missed``."""
    inside, below = math.erf(WIDTH / math.sqrt(2)), 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * inside ** count * (1 - inside) ** (projections - count)
        if below > missed:
            return count
    return projections


def same_slab(width: float) -> float:
    """How likely two values share a slab of ``width`` standard deviations of their difference, placed at random."""
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))


@lru_cache(maxsize=10_000)
def cuts_and_trials(rows: int, least: float, missed: float, block: int) -> tuple[int, int]:
    """How many projections cut a group of ``rows`` vectors into cells, and how often: what copies a vector least.

    A pair at the threshold ``least`` shares no cell in any trial with a probability of at most ``missed``. Cells
    of more than ``block`` vectors cost further copies. Without cuts the group is one cell.
    """
    spread = math.sqrt(max(1e-12, 2 - 2 * least))
    close, far = same_slab(SLAB), same_slab(SLAB * spread / math.sqrt(2))
    trials = [1] + [math.ceil(math.log(missed) / math.log1p(-close ** cuts)) for cuts in range(1, MOST_CUTS + 1)]
    copies = [n * max(1.0, rows * far ** cuts / block) for cuts, n in enumerate(trials)]
    best = int(np.argmin(copies))
    return best, trials[best]


def cells_of(vectors: np.ndarray, cuts: int, trials: int, width: float) -> np.ndarray:
    """A number for each vector's cell in every trial; equal cells have equal numbers."""
    draw = np.random.default_rng(12)
    axes, shifts = draw.standard_normal((vectors.shape[1], trials * cuts)), draw.random(trials * cuts)
    factors = draw.integers(1, 1 << 62, cuts) | 1
    slabs = np.floor(vectors @ axes / width + shifts).astype(np.int64).reshape(len(vectors), trials, cuts)
    return (slabs * factors).sum(axis=2) >> 32


def with_cells(df: DataFrame, least: float, missed: float, block: int) -> DataFrame:
    """Add ``cells`` to distinct vectors (``vector``, and ``rows``, the number in their group)."""
    width = SLAB * math.sqrt(max(1e-12, 2 - 2 * least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = batch.column("vector"), batch.column("rows").to_pylist()
            sizes = vectors.value_lengths().to_pylist()
            kinds = [(size, *cuts_and_trials(n, least, missed, block)) for size, n in zip(sizes, rows)]
            cells: list = [None] * len(kinds)
            for kind in set(kinds):
                size, cuts, trials = kind
                at = [i for i, k in enumerate(kinds) if k == kind]
                found = cells_of(unit_vectors(vectors.take(pa.array(at))), cuts, trials, width) if cuts else np.zeros((len(at), 1), np.int64)
                for i, row in zip(at, found):
                    cells[i] = row
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)
    return df.mapInArrow(run, f"{schema}, cells array<bigint>")


def unit_vectors(values: pa.Array) -> np.ndarray:
    vectors = np.asarray(values.flatten(), float).reshape(len(values), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_between(table: pa.Table, starts: np.ndarray, least: float, directions: int, missed: float) -> dict | None:
    """Count links of the vectors of each group, and join those that are connected.

    Gives a row (``node``, ``root``, ``links``) for each vector with a link. Copies of a vector count each. Pairs
    that already shared a cell in an earlier trial are left out, so that each counts once.
    """
    nodes, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    low, high, ends = table["low"].to_numpy(), table["high"].to_numpy(), [*starts[1:], len(nodes)]
    reach, enough, out = WIDTH * math.sqrt(max(0.0, 2 - 2 * least)), least_collisions(directions, missed), []
    for start, end in zip(starts, ends):
        n, own = end - start, block[start:end]
        vectors = unit_vectors(table["vector"].slice(start, n).combine_chunks())
        trial = table["trial"][int(start)].as_py()
        cells = np.asarray(table["cells"].slice(start, n).combine_chunks().flatten()).reshape(n, -1)[:, :trial]
        axes = np.random.default_rng(11).standard_normal((vectors.shape[1], directions))
        projected = np.ascontiguousarray((vectors @ axes).T)
        order = np.argsort(projected, axis=1)
        ranked = np.take_along_axis(projected, order, axis=1)
        first = np.stack([np.searchsorted(r, p - reach) for r, p in zip(ranked, projected)])
        last = np.stack([np.searchsorted(r, p + reach, "right") for r, p in zip(ranked, projected)])
        roots, links, same = np.arange(n), np.zeros(n, np.int64), low[start] == high[start]
        for query in np.flatnonzero(own == low[start]):
            windows = [order[d, first[d, query]:last[d, query]] for d in range(directions)]
            found = np.flatnonzero(np.bincount(np.concatenate(windows), minlength=n) >= enough)
            found = found[(found > query) if same else (own[found] != own[query])]
            found = found[vectors[found] @ vectors[query] >= least]
            found = found[~(cells[found] == cells[query]).any(axis=1)]
            if len(found):
                links[found] += copies[start + query]
                links[query] += copies[start + found].sum()
                merge(roots, np.append(found, query))
        linked = np.flatnonzero(links)
        out.append((nodes[start + linked], nodes[start + roots[linked]], links[linked]))
    columns = [np.concatenate(x) for x in zip(*out)]
    return dict(zip(("node", "root", "links"), columns)) if len(columns[0]) else None


def near_duplicate_vectors(df: DataFrame, least: float = 0.98, directions: int = 32, missed: float = 1e-9,
                           id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of the same group whose cosine is at least ``least``.

    Gives ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id that links
    reach) and ``kept``, true for one vector of each component. Null groups and vectors that are null, empty,
    zero or not finite have no links. Vectors of different lengths are never compared. Cells and counts each
    miss a pair at the threshold with probability ``missed``, closer pairs with less.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(finite & F.col(group_col).isNotNull(), F.lit(False))
    rows = df.select(F.col(id_col).alias("vec_id"), F.when(usable, vector).alias("vector"), F.xxhash64(group_col, F.size(vector)).alias("group"))
    rows = keep(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct("group", F.xxhash64("vector"), F.hash("vector")))), "vectors")
    sizes = rows.where("key IS NOT NULL").groupBy("key.group").agg(F.approx_count_distinct("key").alias("rows"))
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = distinct.withColumn("group", F.col("key.group")).join(sizes, "group")
    distinct = keep(with_cells(distinct, least, missed, BLOCK), "distinct-vectors")
    placed = distinct.select("node", "copies", "vector", "group", "cells", F.posexplode("cells").alias("trial", "cell"))
    pairs = block_pairs(placed, ["group", "trial", "cell"], "node", BLOCK)
    linked = keep(map_groups(pairs, ["group", "trial", "cell", "low", "high"], lambda t, s: links_between(t, s, least, directions, missed),
                             "node long, root long, links long"), "vector-links")
    components = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
    known = distinct.join(counts, "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.join(known, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                    F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicates among the embeddings of each label."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
