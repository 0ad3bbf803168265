"""Connected components of a graph held as a table of links, whatever its size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (``a``, ``b`` long).

    Each round points the larger neighbours of every node, then all its smaller ones, at the
    smallest it knows, until only stars around the smallest nodes are left. A node's neighbours are never
    gathered: they meet its minimum in a join, which splits nodes with very many links.
    Null ends and links of a node to itself are ignored; no links give no rows.
    """
    a, b = F.col("a"), F.col("b")
    links = keep(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = keep(larger, "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        pairs = larger.join(smallest, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        links = keep(pairs.where("a != b").distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def merge(roots: np.ndarray, members: np.ndarray) -> None:
    """Make one set of the sets that hold the members; ``roots`` names the set of each position."""
    first, *others = np.unique(roots[members])
    if others:
        roots[np.isin(roots, others)] = first
