"""Dealing documents out to shards that are equal in bytes, tokens and rows at once, by vector bin packing.

Documents with equal text go to the same shard, unless they are more than a shard holds: then they go in as few
parts as fit. Large groups are placed one by one, small ones in bundles, so that the number of things to place doesn't
grow with the data. Each, largest first, goes where the dot product of its size and the shard's residual
capacity is highest.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.packing import word_encoder
from sparkrec.llm.tables import keep, read, text_column

#: Bundles of small groups. A group with more bytes than a bundle's share is placed alone.
BUNDLES = 8_192
SIZES = ["size", "tokens", "rows"]


def place(bundles: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each bundle (rows of sizes), in order of falling size."""
    shares = bundles / np.maximum(bundles.sum(axis=0), 1) * shards
    residual, chosen = np.ones((shards, bundles.shape[1])), np.zeros(len(bundles), int)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(residual @ shares[i])
        residual[chosen[i]] -= shares[i]
    return chosen


def shard(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
          tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and 8 for the id), ``tokens``, ``text_crc32``, ``shard``, ``slot``.

    Tokens are those that the text has in packed training sequences. Slots count the rows of a shard from 0 without
    gaps. A null text has size 8 and no tokens. A table without rows gives none.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def start():
        ids_of = word_encoder(tokenizer)
        return lambda texts: [len(ids) // 4 for ids in ids_of(texts)]

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = keep(df.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                          text_column(start, text_col).cast("long").alias("tokens"), F.crc32(text).alias("text_crc32"),
                          F.xxhash64(text).alias("group")), "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"))
    large = groups.where(F.col("group_size") * BUNDLES > total)  # fewer than there are bundles
    parts = F.ceil(F.col("group_size") * shards / F.lit(total)).cast("long")
    rows = rows.join(F.broadcast(large.select("group", parts.alias("parts"))), "group", "left")
    part = F.concat_ws("/", "group", F.pmod(F.xxhash64("doc_id"), "parts"))
    rows = rows.withColumn("bundle", F.coalesce(F.when(F.col("parts").isNotNull(), part),
                                                F.pmod("group", F.lit(BUNDLES)).cast("string")))
    bundles = rows.withColumn("rows", F.lit(1)).groupBy("bundle").agg(*(F.sum(c).alias(c) for c in SIZES))
    bundles = bundles.orderBy("bundle").toArrow().to_pandas()
    bundles["shard"] = place(bundles[SIZES].to_numpy(float), shards)
    places = df.sparkSession.createDataFrame(bundles[["bundle", "shard"]], "bundle string, shard int")
    placed = rows.join(F.broadcast(places), "bundle").withColumn("part", F.spark_partition_id())
    return numbered(keep(placed.select("doc_id", "size", "tokens", "text_crc32", "shard", "part"), "placed"))


def numbered(placed: DataFrame) -> DataFrame:
    """Number each shard's rows: within each part of the table, after the rows that its earlier parts have."""
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    rows = placed.withColumn("own", own).join(offsets, ["shard", "part"])
    return rows.withColumn("slot", F.col("own") + F.col("offset")).drop("part", "own", "offset")


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Deal the corpus out to 24 shards of near equal bytes, tokens and rows."""
    placed = shard(read(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
