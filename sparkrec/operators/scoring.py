"""Blocked top-k retrieval by dot product.

Exact top-k must score every (query, item) pair, but no pair ever becomes a row.
The items are stored once, sorted by id, in the shared checkpoint folder. Each task takes
some queries, reads the items block by block, scores a block with NumPy and keeps only each
query's k best so far. So what is shuffled and written grows with queries and items, not
with their product, and a task holds one block of items whatever their number.

* With cells, a task scores only the items in the cells that a query probes.
* A caller that only asks where some items rank (``only``) gets their rows alone: the
  lists are the same, but stay in the task that made them.

That needs a folder which all machines mount. With any other store the blocks travel instead:
query blocks are joined to the item blocks of their cell by an equi-join on ``(cell, item block)``.

* Item blocks are broadcast when their counted size is within a limit; above it
  the join shuffles, on a key with a salt: where there are fewer item blocks than
  cores, each goes to several tasks, which share its query blocks.
* Pairs of blocks are dealt out to as many tasks as there are pairs. Few and small rows
  with much work behind them are otherwise merged into one task.
* Query blocks are sized per cell from its query count, so a hot cell becomes
  many blocks rather than one huge task.
* A query that probes several cells meets them all in one task, which merges its
  lists and passes on k rows. Where the item blocks are too large to broadcast, or a
  search without cells has several, a per-query window merges the partial lists.

Scores are dot products in double precision computed from the stored floats.
Ties go to the smaller item id (binary order), also inside a block.

Memory per Python worker stays bounded: an item block is at most
``ITEM_BLOCK_BYTES`` of vectors, Arrow batches are capped by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``), so a batch carries about one
pair, and the score matrix is computed in chunks of ``SCORE_CHUNK_CELLS``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.operators.kernels import HELD_QUERIES, block_scorer, merging_scorer, stored_search
from sparkrec.operators.sizing import DEFAULT_BROADCAST_BYTES
from sparkrec.session import checkpoint_root, mounted, new_work_dir

# Default bounds: bytes of item vectors per block and queries per block.
ITEM_BLOCK_BYTES = 32 * 1024 * 1024
QUERY_BLOCK_ROWS = 2048
MIN_QUERY_BLOCK_ROWS = 32
# Most tasks that block pairs are dealt to.
MAX_TASKS = 20_000
# Most rows (query, probed cell) of the queries whose lists one task merges at a time.
MERGED_ROWS = 8_192

PARTIAL_SCHEMA = "_qid string, _pos int, _iid string, _dot double, _dist double"


def blocked_top_k(queries: DataFrame, items: DataFrame, k: int, *, query_id: str = "user_id",
                  item_id: str = "track_id", query_cell: str | None = None, item_cell: str | None = None,
                  exclude: DataFrame | None = None, only: DataFrame | None = None,
                  with_distance: bool = False, item_block_bytes: int = ITEM_BLOCK_BYTES,
                  query_block_rows: int = QUERY_BLOCK_ROWS,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, folder: str | None = None,
                  lists: bool = False) -> DataFrame:
    """Top ``k`` items per query by dot product, searched only within matching cells.

    ``queries``: ``query_id``, ``features`` and optionally ``query_cell`` (a query
    may appear once per probed cell). ``items``: ``item_id``, ``features`` and
    optionally ``item_cell``. Without cells every query meets every item. Query
    ids are expected to be distinct within a cell. ``exclude``: ``query_id`` and
    ``item_id`` of pairs that are left out before the cut to ``k``. ``only``: such
    pairs to which the result is reduced after the cut, with the positions they have in the whole lists.
    ``folder``: a new folder for the stored items, for callers that delete it once they have used the result.
    ``lists``: return one row per query instead, ``query_id`` and the ids of its items in order as ``tracks``.

    Returns ``query_id, pos int, item_id, score double`` and, with
    ``with_distance``, ``distance double`` (1 - cosine similarity). Ids are
    handled as strings: they come back as strings and ties follow their binary
    string order.
    """
    spark = queries.sparkSession
    element = items.schema["features"].dataType.elementType
    element_bytes = 8 if isinstance(element, T.DoubleType) else 4
    # The queries feed both the per-cell statistics and the blocks; a checkpoint in the
    # shared folder computes them once (a join or a probing step upstream is not re-run).
    checkpoint_root(spark)
    if lists and mounted(spark, checkpoint_root(spark)) is None:
        ranked = blocked_top_k(queries, items, k, query_id=query_id, item_id=item_id, query_cell=query_cell,
                               item_cell=item_cell, exclude=exclude, only=only, item_block_bytes=item_block_bytes,
                               query_block_rows=query_block_rows, broadcast_bytes=broadcast_bytes)
        return pack_ranked(ranked, query_id, item_id)
    q = queries.select(F.col(query_id).cast("string").alias("_qid"), F.col("features").alias("_f"),
                       (F.col(query_cell) if query_cell else F.lit(0)).cast("int").alias("_cell"))
    query = ["_qid AS id", "_f AS f"]
    if exclude is not None:
        q = q.join(_listed(exclude, query_id, item_id, "_x"), "_qid", "left")
        query.append("_x AS x")
    i = items.select(F.col(item_id).cast("string").alias("_iid"), F.col("features").alias("_f"),
                     (F.col(item_cell) if item_cell else F.lit(0)).cast("int").alias("_cell"))

    result_cols = [F.col("_qid").alias(query_id), F.col("_pos").alias("pos"), F.col("_iid").alias(item_id),
                   F.col("_dot").alias("score")]
    if with_distance:
        result_cols.append(F.col("_dist").alias("distance"))
    folder = mounted(spark, folder or new_work_dir(spark, "items"))
    if folder is not None:
        if query_cell:
            others = [F.first(c).alias(c) for c in q.columns if c not in ("_qid", "_cell")]
            q = q.groupBy("_qid").agg(*others, F.collect_set("_cell").alias("_cells"))
        else:
            q, i = q.drop("_cell"), i.drop("_cell")
        if only is not None:
            q = q.join(_listed(only, query_id, item_id, "_r"), "_qid")
        if lists:
            result_cols = [F.col("_qid").alias(query_id), F.col("_iids").alias("tracks")]
        return _search_stored(q.checkpoint(), i, folder, k, with_distance, item_block_bytes, lists).select(*result_cols)
    q = q.checkpoint()

    # One row per cell: bounded by the index setting, so it may go to the driver.
    item_stats = i.groupBy("_cell").agg(F.count(F.lit(1)).alias("_ni"), F.max(F.size("_f")).alias("_dim"))
    query_stats = q.groupBy("_cell").agg(F.count(F.lit(1)).alias("_nq"))
    stats = item_stats.join(query_stats, on="_cell").collect()
    if not stats:
        return spark.createDataFrame([], PARTIAL_SCHEMA).select(*result_cols)

    plan_rows, item_bytes, single_block = [], 0, True
    cores = spark.sparkContext.defaultParallelism
    for row in stats:
        vec_bytes = max(1, int(row["_dim"] or 0)) * element_bytes + 64
        n_ib = max(1, math.ceil(row["_ni"] * vec_bytes / item_block_bytes))
        # Bounded blocks, but at least one per core while each keeps a useful size.
        spread = min(cores, math.ceil(row["_nq"] / MIN_QUERY_BLOCK_ROWS)) if len(stats) == 1 else 1
        n_qb = max(1, math.ceil(row["_nq"] / query_block_rows), spread)
        plan_rows.append((int(row["_cell"]), n_ib, n_qb))
        item_bytes += row["_ni"] * vec_bytes
        single_block = single_block and n_ib == 1
    merged = query_cell is not None and item_bytes <= broadcast_bytes
    if merged:  # a query is in the same block for every cell
        rows = sum(row["_nq"] for row in stats)
        n_qb = max(math.ceil(rows / MERGED_ROWS), min(cores, math.ceil(rows / MIN_QUERY_BLOCK_ROWS)))
        plan_rows = [(cell, n_ib, n_qb) for cell, n_ib, _ in plan_rows]
    if query_cell is None and item_cell is None:
        _, n_ib, n_qb = plan_rows[0]
        items_sized = i.withColumn("_nib", F.lit(n_ib))
        queries_sized = q.withColumn("_nib", F.lit(n_ib)).withColumn("_nqb", F.lit(n_qb))
    else:
        plan = F.broadcast(spark.createDataFrame(plan_rows, "_cell int, _nib int, _nqb int"))
        items_sized = i.join(plan, on="_cell")
        queries_sized = q.join(plan, on="_cell")

    packed = F.collect_list(F.struct(F.col("_iid").alias("id"), F.col("_f").alias("f")))
    item_blocks = (items_sized
                    .withColumn("_ib", F.pmod(F.xxhash64("_iid"), F.col("_nib")).cast("int"))
                    .groupBy("_cell", "_ib").agg(packed.alias("_items")))
    query_blocks = (queries_sized
                     .withColumn("_qb", F.pmod(F.xxhash64("_qid"), F.col("_nqb")).cast("int"))
                     .groupBy("_cell", "_qb", "_nib")
                     .agg(F.collect_list(F.struct(*map(F.expr, query))).alias("_queries"))
                     .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_nib") - 1))))
    n_pairs = min(sum(n_ib * n_qb for _, n_ib, n_qb in plan_rows), MAX_TASKS)
    if merged:
        tasks = min(n_qb, MAX_TASKS)
        sorted_blocks = query_blocks.repartitionById(tasks, F.col("_qb") % tasks).sortWithinPartitions("_qb")
        pairs = sorted_blocks.join(F.broadcast(item_blocks), on=["_cell", "_ib"]).select("_qb", "_queries", "_items")
        merged_lists = pairs.mapInArrow(merging_scorer(k, with_distance), PARTIAL_SCHEMA)
        return _reduced(merged_lists.select(*result_cols), only, query_id, item_id)
    if item_bytes <= broadcast_bytes:
        pairs = query_blocks.repartition(n_pairs).join(F.broadcast(item_blocks), on=["_cell", "_ib"])
    else:
        most, salts = max(n_ib for _, n_ib, _ in plan_rows), math.ceil(cores / sum(n_ib for _, n_ib, _ in plan_rows))
        salted = item_blocks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        # One number for cell, item block and salt: a constant among several keys would undo the partitioning.
        key = ((F.col("_cell").cast("long") * most + F.col("_ib")) * salts + F.col("_salt")).alias("_key")
        sides = [side.select(key, column).repartition(n_pairs, "_key") for side, column in
                 ((query_blocks.withColumn("_salt", F.col("_qb") % salts), "_queries"), (salted, "_items"))]
        pairs = sides[0].join(sides[1].hint("merge"), on="_key")
    pairs = pairs.select("_queries", "_items")
    partial = pairs.mapInArrow(block_scorer(k, with_distance), PARTIAL_SCHEMA)

    one_partial = single_block and query_cell is None
    if not one_partial:
        best = Window.partitionBy("_qid").orderBy(F.col("_dot").desc(), F.col("_iid").asc())
        partial = (partial.withColumn("_pos", F.row_number().over(best))
                          .where(F.col("_pos") <= k))
    return _reduced(partial.select(*result_cols), only, query_id, item_id)


def _listed(pairs: DataFrame, query_id: str, item_id: str, name: str) -> DataFrame:
    """The distinct items of each query's pairs as one list."""
    pairs = pairs.select(F.col(query_id).cast("string").alias("_qid"), F.col(item_id).cast("string").alias(name))
    return pairs.groupBy("_qid").agg(F.collect_set(name).alias(name))


def _reduced(ranked: DataFrame, only: DataFrame | None, query_id: str, item_id: str) -> DataFrame:
    if only is None:
        return ranked
    pairs = only.select(*[F.col(c).cast("string").alias(c) for c in (query_id, item_id)])
    return ranked.join(pairs, [query_id, item_id], "left_semi")


def _search_stored(queries: DataFrame, items: DataFrame, folder: str, k: int, with_distance: bool,
                   block_bytes: int, lists: bool) -> DataFrame:
    """Store the items by ascending id in ``folder``, where the tasks that share the queries read them."""
    stored = items.repartitionByRange("_iid").sortWithinPartitions("_iid")
    stored.write.options(compression="none", **{"parquet.enable.dictionary": "false", "parquet.block.size": 16 << 20}).parquet(
        f"file://{folder}")
    rows, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, math.ceil(rows / HELD_QUERIES), min(cores, math.ceil(rows / MIN_QUERY_BLOCK_ROWS)))
    spread = queries.repartition(min(tasks, MAX_TASKS), "_qid")
    return spread.mapInArrow(stored_search(folder, int(k), with_distance, block_bytes, lists),
                             "_qid string, _iids array<string>" if lists else PARTIAL_SCHEMA)


def pack_ranked(ranked: DataFrame, query_id: str = "user_id", item_id: str = "track_id",
                out: str = "tracks") -> DataFrame:
    """One row per query with its item ids ordered by ``pos`` (at most k per query)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col(item_id))))
    return ranked.groupBy(query_id).agg(F.transform(ordered, lambda s: s[item_id]).alias(out))
