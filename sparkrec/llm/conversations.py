"""A prefix trie over conversations: what they share from their first turn on, and what storing it once saves.

Conversations are hashed in blocks of a fixed number of turns. A block's digest covers everything before
it, so conversations with the same digest are the same up to there, and each distinct block is grouped once however
many conversations have it. Turns are looked at one by one only inside blocks whose siblings diverge.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.tables import join_heavy, keep

#: Turns in a block.
BLOCK = 4
#: Ids of ended conversations that are joined to one string at a time.
IDS = 4_096

_TURNS = pa.struct([("node", pa.binary()), ("size", pa.int64()), ("before", pa.int64())])
_BLOCKS = pa.schema([("conv_id", pa.int64()), ("first_depth", pa.int64()), ("parent", pa.binary()), ("block", pa.binary()),
                     ("ended", pa.bool_()), ("turns", pa.list_(_TURNS))])
_BLOCKS_SQL = ("conv_id long, first_depth long, parent binary, block binary, ended boolean, "
               "turns array<struct<node: binary, size: long, before: long>>")


def turn_digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def hash_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Chain the digests of sorted turns (``conv_id``, ``turn`` digest or null for the root, ``size``) into blocks.

    One block is in memory at a time, however long a conversation is.
    """
    rows, turns, ends = [], [], [0]
    conversation, node, parent, depth, before = None, b"", b"", 0, 0

    def close(ended: bool) -> None:
        rows.append((conversation, depth - len(turns) + ends[-1], parent, node, ended))
        ends.append(len(turns))

    def made() -> pa.RecordBatch:
        values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*turns), _TURNS)], fields=list(_TURNS))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCKS)]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], schema=_BLOCKS)

    for batch in batches:
        for conv, digest, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv != conversation:
                if conversation is not None:
                    close(True)
                conversation, node, parent, depth, before = conv, b"", b"", 0, 0
            elif len(turns) - ends[-1] == length:
                close(False)
                parent = node
            if len(rows) >= 10_000:
                yield made()
                rows, turns, ends = [], [], [0]
            node = xxhash.xxh3_128_digest(node + (digest or b"root"))
            turns.append((node, size, before))
            before, depth = before + size, depth + 1
    if conversation is not None:
        close(True)
        yield made()


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted id strings, joined by commas, with one string in memory at a time."""
    node, digest = None, None
    for batch in batches:
        out = []
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = own, sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def by_node(blocks: DataFrame, sums: dict[str, Column], facts: bool = False) -> DataFrame:
    """Aggregate a value of each conversation for every node on its way.

    ``sums`` are aggregates that can be summed again. With ``facts`` the nodes' own values come along.
    """
    distinct = blocks.groupBy("block").agg(F.first("parent").alias("parent"), F.first("first_depth").alias("first_depth"),
                                           F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"),
                                           *(value.alias(name) for name, value in sums.items()))
    distinct = keep(distinct, "conversation-blocks")
    # A block without siblings is shared as a whole: its turns need no grouping.
    alone = distinct.groupBy("parent").agg(F.count("*").alias("siblings")).where("siblings = 1")
    turns = [*sums, "conv_id", "parent", "first_depth", F.posexplode("turns").alias("at", "turn"), F.col("turns").alias("all")]

    def unfolded(some: DataFrame) -> DataFrame:
        parent = F.when(F.col("at") > 0, F.get("all", F.col("at") - 1)["node"]).otherwise(F.col("parent"))
        return some.select(turns).select(*sums, "conv_id", parent.alias("parent"),
                                         (F.col("first_depth") + F.col("at")).alias("depth"), "turn.*")

    own = ["parent", "depth", "size", "before"] if facts else []
    whole = unfolded(distinct.join(alone, "parent", "left_semi")).select("node", "conv_id", *sums, *own)
    split = unfolded(distinct.join(alone, "parent", "left_anti")).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in sums), *(F.first(c).alias(c) for c in own))
    return whole.unionByName(split)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, length: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns (``conv_id``, ``turn``, ``role``, ``text``), the root included.

    Gives ``conv_id`` (the smallest that starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (of the subtree: repeated bytes that a shared prefix saves), and ``ends_sha256``
    (of the sorted ids of conversations that end there, joined by commas). ``conversations`` (``conv_id``) may name some
    without turns. Turns are in order of ``turn``, null first; of equal ones in a fixed order. A null role or
    text is empty, a null ``conv_id`` is left out, repeated rows are turns of their own, and no rows give no nodes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_digest(role, text).alias("digest"),
        F.octet_length(text).cast("long").alias("size"), F.lit(1).alias("own"), F.col("turn").alias("turn"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id IS NOT NULL").distinct().select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast("binary").alias("digest"),
        F.lit(0).cast("long").alias("size"), F.lit(0).alias("own"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    ordered = rows.union(roots).repartition("conv_id").sortWithinPartitions("conv_id", "own", "turn", "digest")
    blocks = keep(ordered.select("conv_id", "digest", "size").mapInArrow(lambda x: hash_blocks(x, length), _BLOCKS_SQL), "blocks")

    nodes = keep(by_node(blocks, {"n_convs": F.count("*")}, facts=True), "trie-nodes")
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = keep(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    # Each node belongs to its smallest conversation, and each conversation owns its nodes from some depth on. What lies
    # before them it shares with a smaller one.
    owners = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"),
                                          F.min_by("n_children", -F.col("depth")).alias("below"))
    total = blocks.where("ended").select("conv_id", (F.element_at("turns", -1)["before"] + F.element_at("turns", -1)["size"]).alias("total"))
    shares = total.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce(F.col("below") == 0, F.lit(False)).cast("long").alias("leaf"))
    shares = keep(shares, "conversation-shares")
    sums = by_node(blocks.join(shares, "conv_id"), {"all_shared": F.sum("shared"), "n_leaves": F.sum("leaf")}).drop("conv_id")
    nodes = nodes.join(sums, "node").join(shares.select("conv_id", F.col("shared").alias("own_shared")), "conv_id")
    saved = F.col("all_shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")

    ended = blocks.where("ended").groupBy(F.col("block").alias("node"), F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ended = ended.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    ends = ended.mapInArrow(hash_ids, "node binary, ends_sha256 string")
    nodes = keep(nodes.withColumn("saved_tokens", saved).join(ends, "node", "left"), "trie-nodes")

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    placed = join_heavy(nodes.where("depth > 0"), parents, "parent", "n_children").unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
