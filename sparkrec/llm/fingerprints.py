"""Near-duplicate documents by SimHash: fingerprints, and forests of vantage-point trees to search them.

A vantage-point tree deals fingerprints out by their Hamming distance to fixed points, one
point on each level. Two fingerprints that differ in r bits have distances that differ by r at most, so
a search for r bits needs only the branches within r of its own distance.

Over whole 64-bit fingerprints that bound prunes little: unrelated ones lie at 32 bits, give or take 4, from
any point. So the bits are cut into parts, and the forest has a tree for each choice of some parts. The d bits in
which two fingerprints differ can't be in all parts alike, so one tree finds them with a smaller radius:
for 3 bits and trees of 1 of 4, 2 of 5 or 3 of 6 parts it is 0, and no search crosses a boundary. Trees of more parts
have more branches, and there are more of them: the number of fingerprints decides.
"""

from __future__ import annotations

import functools
import itertools
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.blocks import block_pairs, map_groups
from sparkrec.llm.components import connected_components, merge
from sparkrec.llm.tables import keep, map_texts, read

#: Rows of a branch that are compared in one task; larger branches are split into pairs of blocks.
BLOCK = 2_048
#: Most parts of the bits that a tree covers.
MOST_JOINED = 4


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The bits that over half of the hashes of word shingles have, as a signed 64-bit integer; 0 without words."""
    import xxhash

    found = text.encode().lower().split()  # of bytes: only A-Z change, and only ASCII white space splits
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = map(functools.partial(xxhash.xxh64_intdigest, seed=seed), map(b" ".join, shingles))
    hashes = np.fromiter(hashes, ">u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 100_000 + 1))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(df: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` of every whole text; null and blank texts have fingerprint 0."""
    return map_texts(df, lambda: lambda texts: [(fingerprint(text, words),) for text in texts], "fingerprint long",
                     id_col, text_col)


def parts_of_trees(rows: int, distance: int) -> int:
    """How many parts each tree covers so that ``rows`` fingerprints are copied least; each tree has one copy.

    With ``distance`` parts more than that, some tree has radius 0. Branches of more than ``BLOCK`` rows cost further copies.
    """
    def copies(joined: int) -> float:
        parts = distance + joined
        return math.comb(parts, joined) * max(1.0, rows / 2 ** (64 * joined // parts) / BLOCK)

    return min(range(1, MOST_JOINED + 1), key=copies)


def deal_to_branches(points: DataFrame, distance: int, parts: int = 4, joined: int = 1, levels: int = 10, seed: int = 7) -> DataFrame:
    """One row of ``points`` (with ``fingerprint``) for each tree and branch that a search for it must visit.

    There is a tree for every ``joined`` of the ``parts`` that the bits are cut into. Adds ``tree``, ``branch`` and
    ``home``, true in the branch that the fingerprint itself lies in.
    """
    each, more = divmod(distance, parts)  # differing bits spread evenly leave the fewest parts with few
    radius = each * joined + max(0, joined - (parts - more))
    draw, pieces = random.Random(seed), np.array_split(np.arange(64), parts)
    ring = 2 * radius + 1  # a search meets two rings at most
    dealt = []
    for tree, own in enumerate(itertools.combinations(pieces, joined)):
        mask = sum(1 << int(b) for b in np.concatenate(own))
        df = points.withColumns({"tree": F.lit(tree), "branch": F.lit(0).cast("long"), "home": F.lit(True)})
        for _ in range(levels):
            vantage, signed = draw.getrandbits(64) & mask, lambda x: x - (1 << 64) if x >> 63 else x
            away = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(vantage))))
            here = F.floor(away / ring)
            if radius:
                rings = F.array_distinct(F.array(F.floor((away - radius) / ring), F.floor((away + radius) / ring)))
                df = df.withColumn("ring", F.explode(rings)).withColumn("home", F.col("home") & (F.col("ring") == here))
                here = F.col("ring")
            df = df.withColumn("branch", F.col("branch") * 66 + here + 1)
            df = df.drop("ring")
        dealt.append(df)
    return functools.reduce(DataFrame.union, dealt)


def links_within(table: pa.Table, starts: np.ndarray, distance: int) -> dict | None:
    """Links that join all rows of each group which are connected by differences of ``distance`` bits or fewer."""
    bits, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
    block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
    home = table["home"].to_numpy(zero_copy_only=False)
    sizes, out = np.diff([*starts, len(bits)]), []
    group = np.repeat(np.arange(len(starts)), sizes)
    near = np.zeros(len(starts), bool)  # small groups all at once: which of them have a link at all
    for shift in range(1, min(int(sizes.max()), 64)):
        close = (group[shift:] == group[:-shift]) & (np.bitwise_count(bits[shift:] ^ bits[:-shift]) <= distance)
        near[group[:-shift][close]] = True
    for g in np.flatnonzero(near | (sizes > 64)):
        own = slice(starts[g], starts[g] + sizes[g])
        b, n, at, in_home = bits[own], nodes[own], block[own], home[own]
        roots, same = np.arange(len(b)), low[own][0] == high[own][0]
        for i in np.flatnonzero(at == low[own][0]):
            hits = np.bitwise_count(b ^ b[i]) <= distance
            hits &= (in_home | in_home[i]) & (same | (at != at[i]))
            hits[i] = True
            merge(roots, np.flatnonzero(hits))
        moved = roots != np.arange(len(b))
        out.append((n[moved], n[roots[moved]]))
    return {"a": np.concatenate([x for x, _ in out]), "b": np.concatenate([y for _, y in out])} if out else None


def near_duplicate_groups(prints: DataFrame, distance: int = 3, parts: int | None = None, joined: int | None = None,
                          id_col: str = "doc_id") -> DataFrame:
    """Add ``component_id``, the smallest id reachable over fingerprints that differ in ``distance`` bits or fewer.

    Equal fingerprints are searched once. The result is exact for any ``parts`` and ``joined`` (see
    :func:`deal_to_branches`), which follow from the number of fingerprints if not given.
    """
    points = keep(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "fingerprints")
    joined = joined or (1 if parts else parts_of_trees(points.count(), distance))
    branches = deal_to_branches(points, distance, parts or distance + joined, joined)
    pairs = block_pairs(branches, ["tree", "branch"], "fingerprint", BLOCK)
    links = map_groups(pairs, ["tree", "branch", "low", "high"], lambda t, s: links_within(t, s, distance), "a long, b long")
    found = connected_components(links)
    components = points.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(components, "fingerprint")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    prints = keep(fingerprints(read(spark, folder, "documents")), "document-fingerprints")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(prints).select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
