"""Code that runs inside Python workers: block scoring and cell choice.

This module depends only on NumPy, pandas and PyArrow. It is registered for
pickling by value, so the functions Spark ships to Python workers carry their
own code and workers need no installed copy of this package.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Score-matrix cells computed at once inside a task (doubles).
SCORE_CHUNK_CELLS = 1 << 22
# Queries whose best items a task holds at a time, rows of one batch it gives, and item ids held before unused ones go.
HELD_QUERIES, GIVEN_ROWS, HELD_IDS = 1_024, 1 << 17, 1 << 20


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A (n, d) float64 matrix from a (possibly sliced) Arrow list array of equal-length vectors."""
    n = len(vectors)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if n == 0:
        return np.zeros((0, 0))
    d = len(flat) // n
    if d * n != len(flat):
        raise ValueError("vectors in one search have different lengths")
    return flat.reshape(n, d)


def _unpack(block) -> tuple[np.ndarray, np.ndarray, list | None]:
    """Ids (object array), matrix and excluded item ids (if any) of one packed block (an Arrow list scalar of structs)."""
    ids, vecs, *excluded = block.values.flatten()
    return np.asarray(ids.to_pylist(), dtype=object), _matrix(vecs), excluded[0].to_pylist() if excluded else None


def top_k_in_block(q_ids, Q, i_ids, I, k: int, with_distance: bool, excluded: list | None = None):
    """Top-k items per query for one pair of blocks, without those that ``excluded`` lists for each query.

    Returns lists of per-query pieces: query ids, positions, item ids, dot
    products and (with ``with_distance``) cosine distances, NaN where undefined.
    """
    order = np.argsort(i_ids, kind="stable")
    i_ids, I = i_ids[order], I[order]
    n_items = len(i_ids)
    kk = min(k, n_items)
    out_q, out_pos, out_i, out_dot, out_dist = [], [], [], [], []
    if kk == 0 or len(q_ids) == 0:
        return out_q, out_pos, out_i, out_dot, out_dist
    i_norm = np.sqrt(np.einsum("ij,ij->i", I, I)) if with_distance else None
    place = {item: at for at, item in enumerate(i_ids)} if excluded else {}
    chunk = max(1, SCORE_CHUNK_CELLS // max(1, n_items))
    for start in range(0, len(q_ids), chunk):
        Qc = Q[start:start + chunk]
        S = Qc @ I.T
        if excluded:
            for r, items in enumerate(excluded[start:start + chunk]):
                S[r, [place[item] for item in items or () if item in place]] = -np.inf
        if kk < n_items:
            cuts = np.partition(S, n_items - kk, axis=1)[:, n_items - kk]
        q_norm = np.sqrt(np.einsum("ij,ij->i", Qc, Qc)) if with_distance else None
        for r in range(S.shape[0]):
            s = S[r]
            cand = np.flatnonzero(s >= cuts[r]) if kk < n_items else np.arange(n_items)
            if excluded:
                cand = cand[s[cand] > -np.inf]
            top = cand[np.lexsort((cand, -s[cand]))[:kk]]
            out_q.append(np.repeat(q_ids[start + r:start + r + 1], len(top)))
            out_pos.append(np.arange(1, len(top) + 1, dtype=np.int32))
            out_i.append(i_ids[top])
            out_dot.append(s[top])
            if with_distance:
                denom = q_norm[r] * i_norm[top]
                with np.errstate(divide="ignore", invalid="ignore"):
                    dist = np.where(denom > 0, 1.0 - s[top] / np.where(denom > 0, denom, 1.0), np.nan)
                out_dist.append(dist)
    return out_q, out_pos, out_i, out_dot, out_dist


def _ranked_batch(q: list, pos: list, iid: list, dot: list, dist: list) -> pa.RecordBatch:
    """Pieces of ranked lists as one batch of rows; distances are null where there are none."""
    dots = np.concatenate(dot)
    distances = np.concatenate(dist) if dist else np.full(len(dots), np.nan)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(q).tolist(), pa.string()), pa.array(np.concatenate(pos)),
         pa.array(np.concatenate(iid).tolist(), pa.string()), pa.array(dots),
         pa.array(distances, mask=np.isnan(distances))], names=["_qid", "_pos", "_iid", "_dot", "_dist"])


def best_of(pieces: list[tuple], k: int) -> tuple:
    """The ``k`` best of several lists (item ids, dot products, distances), ties to the smaller id."""
    ids, dots, dists = (np.concatenate(column) for column in zip(*pieces))
    if len(dots) > k:
        among = dots >= np.partition(dots, len(dots) - k)[len(dots) - k]
        ids, dots, dists = ids[among], dots[among], dists[among]
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(-dots[by_id], kind="stable")][:k]
    return ids[order], dots[order], dists[order]


def merging_scorer(k: int, with_distance: bool):
    """Scores pairs of blocks that come sorted by query block, and gives each query's ``k`` best over all of them."""
    def ranked(held: dict) -> pa.RecordBatch:
        best = {q: best_of(pieces, k) for q, pieces in held.items()}
        ids, dots, dists = zip(*best.values())
        return _ranked_batch([np.repeat(np.array([q], object), len(i)) for q, i in zip(best, ids)],
                             [np.arange(1, len(i) + 1, dtype=np.int32) for i in ids], ids, dots, dists)

    def score_pairs(batches):
        held, current = {}, None
        for batch in batches:
            queries, items = batch.column("_queries"), batch.column("_items")
            for r, block in enumerate(batch.column("_qb").to_pylist()):
                if block != current and held:
                    yield ranked(held)
                    held = {}
                current = block
                q_ids, Q, excluded = _unpack(queries[r])
                i_ids, I, _ = _unpack(items[r])
                q, _, iid, dot, dist = top_k_in_block(q_ids, Q, i_ids, I, k, with_distance, excluded)
                for at, own in enumerate(q):
                    if len(own):
                        pieces = held.setdefault(own[0], [])
                        pieces.append((iid[at], dot[at], dist[at] if dist else np.full(len(own), np.nan)))
                        if len(pieces) > 4:  # so that a query never holds more than a few times k items
                            pieces[:] = [best_of(pieces, k)]
        if held:
            yield ranked(held)

    return score_pairs


def block_scorer(k: int, with_distance: bool):
    def score_pairs(batches):
        for batch in batches:
            queries, items = batch.column("_queries"), batch.column("_items")
            for r in range(batch.num_rows):
                q_ids, Q, excluded = _unpack(queries[r])
                i_ids, I, _ = _unpack(items[r])
                found = top_k_in_block(q_ids, Q, i_ids, I, k, with_distance, excluded)
                if found[0]:
                    yield _ranked_batch(*found)

    return score_pairs


def _stored_items(folder: str, block_bytes: int):
    """Blocks (ids, matrix, cells or None) of the items in ``folder``, by ascending id."""
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with pq.ParquetFile(f"{folder}/{name}") as file:
                meta = file.metadata
                held = sum(meta.row_group(g).total_byte_size for g in range(meta.num_row_groups))
                for block in file.iter_batches(max(1, block_bytes * meta.num_rows // max(held, 1)), use_threads=False):
                    cells = block.column("_cell").to_numpy() if "_cell" in block.schema.names else None
                    yield block.column("_iid"), _matrix(block.column("_f")), cells


def _flat_pairs(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row number and value of each entry of a column of lists."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


def _scores(Q: np.ndarray, I: np.ndarray, cells: np.ndarray | None, probed: np.ndarray | None) -> np.ndarray:
    """Dot products, computed only where a query probes the item's cell; minus infinity elsewhere."""
    if cells is None:
        return Q @ I.T
    S = np.full((len(Q), len(I)), -np.inf)
    for cell in np.unique(cells):
        rows, columns = np.flatnonzero(probed[:, cell]), np.flatnonzero(cells == cell)
        if len(rows):
            S[np.ix_(rows, columns)] = Q[rows] @ I[columns].T
    return S


def _best_stored(folder: str, queries: pa.RecordBatch, k: int, block_bytes: int):
    """Row of ``queries``, position, item id, dot product and item norm of each query's ``k`` best items.

    Blocks come by ascending id and sorting is stable, so equal scores keep the order of their ids.
    """
    Q, names = _matrix(queries.column("_f")), queries.schema.names
    probed = None
    if "_cells" in names:
        row, cell = _flat_pairs(queries.column("_cells"))
        cell = cell.to_numpy()
        probed = np.zeros((len(Q), 1 + max(cell, default=0)), bool)
        probed[row, cell] = True
    excluded = _flat_pairs(queries.column("_x")) if "_x" in names else None
    least = np.full(len(Q), -np.inf)  # a query with k items needs better ones than its last
    rows, at, dots, norms = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    known = pa.array([], pa.string())
    for ids, I, cells in _stored_items(folder, block_bytes):
        if probed is not None:
            inside = np.flatnonzero(cells < probed.shape[1])
            ids, I, cells = ids.take(pa.array(inside)), I[inside], cells[inside]
        if not len(I):
            continue
        if excluded is not None:
            column = pc.index_in(excluded[1], value_set=ids)
            present = column.is_valid().to_numpy(zero_copy_only=False)
            out_row, out_column = excluded[0][present], column.drop_null().to_numpy()
        found, chunk = [(rows, at, dots, norms)], max(1, SCORE_CHUNK_CELLS // len(I))
        length = np.sqrt(np.einsum("ij,ij->i", I, I))
        for start in range(0, len(Q), chunk):
            part = slice(start, start + chunk)
            S = _scores(Q[part], I, cells, None if probed is None else probed[part])
            if excluded is not None:
                some = slice(*np.searchsorted(out_row, (start, start + chunk)))
                S[out_row[some] - start, out_column[some]] = -np.inf
            better = S > least[part, None]
            if len(I) > k and np.isneginf(least[part]).any():
                better &= S >= np.partition(S, len(I) - k, axis=1)[:, len(I) - k, None]
            row, column = np.nonzero(better)
            found.append((row + start, column + len(known), S[row, column], length[column]))
        rows, at, dots, norms = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((-dots, rows))
        starts = np.searchsorted(rows[order], np.arange(len(Q) + 1))
        order = order[np.arange(len(order)) - starts[rows[order]] < k]
        rows, at, dots, norms = rows[order], at[order], dots[order], norms[order]
        ends = np.searchsorted(rows, np.arange(len(Q)), side="right")
        full = np.bincount(rows, minlength=len(Q)) == k
        least[full] = dots[ends[full] - 1]
        known = pa.concat_arrays([known, ids])
        if len(known) > HELD_IDS:
            used, at = np.unique(at, return_inverse=True)
            known = known.take(pa.array(used))
    position = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    return rows, position.astype(np.int32), known.take(pa.array(at)), dots, norms


def _is_wanted(rows: np.ndarray, ids: pa.Array, wanted: pa.Array) -> np.ndarray:
    """Whether each (row, id) is in the row's list of ``wanted`` ids."""
    row, values = _flat_pairs(wanted)
    names = values.unique()
    keys, given = (r.astype(np.int64) * (len(names) + 1) + pc.fill_null(pc.index_in(i, value_set=names), len(names)).to_numpy()
                   for r, i in ((rows, ids), (row, values)))
    return np.isin(keys, given)


def stored_search(folder: str, k: int, with_distance: bool, block_bytes: int, lists: bool = False):
    """Ranks the items stored in ``folder`` for each query; a task holds one block of them at a time.

    With ``lists`` it gives one row for each query with the ids of its items in order.
    """
    def search(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, HELD_QUERIES):
                queries = batch.slice(start, HELD_QUERIES)
                rows, position, ids, dots, norms = _best_stored(folder, queries, k, block_bytes)
                if "_r" in queries.schema.names:
                    some = np.flatnonzero(_is_wanted(rows, ids, queries.column("_r")))
                    rows, position, ids, dots, norms = rows[some], position[some], ids.take(pa.array(some)), dots[some], norms[some]
                if lists:
                    ends = np.searchsorted(rows, np.arange(queries.num_rows + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([queries.column("_qid"), pa.ListArray.from_arrays(pa.array(ends), ids)],
                                                     names=["_qid", "_iids"])
                    continue
                distance = np.full(len(rows), np.nan)
                if with_distance:
                    size = np.linalg.norm(_matrix(queries.column("_f")), axis=1)[rows] * norms
                    np.divide(dots, size, out=distance, where=size > 0)
                    distance = 1.0 - distance
                for at in range(0, len(rows), GIVEN_ROWS):
                    part = slice(at, at + GIVEN_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [queries.column("_qid").take(pa.array(rows[part])), pa.array(position[part]), ids[part],
                         pa.array(dots[part]), pa.array(distance[part], mask=np.isnan(distance[part]))],
                        names=["_qid", "_pos", "_iid", "_dot", "_dist"])

    return search


def nearest_cells(centroids: np.ndarray, n_probe: int):
    """A pandas UDF body: the ``n_probe`` most cosine-similar centroids of each vector, ties to the lower cell."""
    unit = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-300)

    def nearest(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=object)
        X = np.stack([np.asarray(v, dtype=np.float64) for v in features])
        sims = X @ unit.T
        order = np.argsort(-sims, axis=1, kind="stable")[:, :n_probe]
        return pd.Series(order.astype(np.int32).tolist())

    return nearest


cloudpickle.register_pickle_by_value(sys.modules[__name__])
