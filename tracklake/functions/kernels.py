"""Vectorised NumPy and Arrow kernels that run on executors, one batch at a time."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the relative rounding error of a dot product, used as a margin when pruning.
ROUNDING_TOLERANCE = 1e-12

_QUERY_BATCH_SIZE = 1024
_MAX_ITEM_BATCH_SIZE = 2048
_SCORE_BATCH_SIZE = 2**20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], dtype: type, num_columns: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``number`` and its ``block``, decoded as a matrix with a row per packed column."""
    for batch in batches:
        for block_id, block in zip(
            batch["number"].to_pylist(), batch["block"], strict=True
        ):
            yield block_id, np.frombuffer(block.as_buffer(), dtype).reshape(
                num_columns, -1
            )


def top_k_items(
    queries: np.ndarray, items: np.ndarray, k: int, excluded_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` items by dot product.

    Ties are broken by the lower index. ``excluded_pairs`` lists pairs to skip, encoded as
    ``query_idx * len(items) + item_idx``. If a query has fewer than ``k`` eligible items, its
    scores are padded with ``-inf``.
    """
    top_items = np.zeros((len(queries), k), dtype=np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    excluded_pairs = np.append(np.sort(excluded_pairs), np.iinfo(np.int64).max)
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    tolerance = ROUNDING_TOLERANCE * query_norms * item_norms.max()

    def scan_items(active: np.ndarray, order: np.ndarray) -> None:
        start = 0
        while start < len(order):
            chunk = order[start : start + min(max(start, 2 * k), _MAX_ITEM_BATCH_SIZE)]
            start += len(chunk)
            threshold = top_scores[active, -1] - tolerance[active]
            can_improve = query_norms[active] * item_norms[chunk[0]] > threshold
            active = active[can_improve]
            threshold = threshold[can_improve]
            if not len(active):
                return
            rows, columns = np.nonzero(
                queries[active] @ items[chunk].T > threshold[:, None]
            )
            query_idx, item_idx = active[rows], chunk[columns]
            pair_keys = query_idx * len(items) + item_idx
            is_eligible = (
                excluded_pairs[np.searchsorted(excluded_pairs, pair_keys)] != pair_keys
            )
            query_idx = query_idx[is_eligible]
            item_idx = item_idx[is_eligible]
            # Matrix products may sum in any order. Rescore so equal vectors get equal scores.
            scores = np.cumsum(queries[query_idx] * items[item_idx], axis=1)[:, -1]
            _merge_top_k(top_items, top_scores, query_idx, item_idx, scores)

    # Scan by descending norm so a query can stop once no remaining item can enter its top k.
    # A zero vector scores 0 on every item, so it only needs the first eligible items by index.
    orders = (np.argsort(-item_norms, kind="stable"), np.arange(len(items)))
    for query_mask, order in zip(
        (query_norms > 0, query_norms == 0), orders, strict=True
    ):
        query_rows = np.flatnonzero(query_mask)
        for batch_start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            scan_items(query_rows[batch_start : batch_start + _QUERY_BATCH_SIZE], order)
    return top_items, top_scores


def _merge_top_k(
    top_items: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    item_idx: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge (query, item, score) candidates into ``top_items`` and ``top_scores`` in place."""
    k = top_items.shape[1]
    affected_rows = np.unique(query_idx)
    query_idx = np.concatenate([np.repeat(affected_rows, k), query_idx])
    item_idx = np.concatenate([top_items[affected_rows].ravel(), item_idx])
    scores = np.concatenate([top_scores[affected_rows].ravel(), scores])
    order = np.lexsort((item_idx, -scores, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], affected_rows)[:, None] + np.arange(k)
    ]
    top_items[affected_rows], top_scores[affected_rows] = item_idx[top_k], scores[top_k]


def top_k_columns(
    queries: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each query's top ``k`` scores, unsorted.

    ``score_fn`` returns ``num_columns`` scores per query and is called in batches to limit memory.
    """
    k = min(k, num_columns)
    batch_size = max(1, _SCORE_BATCH_SIZE // num_columns)
    indices = np.empty((len(queries), k), dtype=np.int32)
    values = np.empty((len(queries), k))
    for start in range(0, len(queries), batch_size):
        rows = slice(start, start + batch_size)
        scores = score_fn(queries[start : start + batch_size])
        indices[rows] = (
            scores.argmax(1)[:, None] if k == 1 else scores.argpartition(-k)[:, -k:]
        )
        values[rows] = np.take_along_axis(scores, indices[rows], axis=1)
    return indices, values


def top_k_in_probed_lists(
    queries: np.ndarray,
    probed_lists: np.ndarray,
    items: np.ndarray,
    bias: np.ndarray,
    list_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and item indices for each query's top ``k`` by dot product plus ``bias``.

    ``list_ids`` gives each item's inverted list and must be sorted in ascending order. Each query
    searches only the lists in its row of ``probed_lists``.
    """
    candidates = np.zeros((probed_lists.size, k), np.int32)
    scores = np.full((probed_lists.size, k), -np.inf)
    probe_order = np.argsort(probed_lists, axis=None, kind="stable")
    sorted_probes = probed_lists.ravel()[probe_order]
    for list_id in np.intersect1d(sorted_probes, list_ids):
        probe_idx = probe_order[
            slice(*np.searchsorted(sorted_probes, [list_id, list_id + 1]))
        ]
        start, end = np.searchsorted(list_ids, [list_id, list_id + 1])
        list_items, list_bias = items[start:end].T, bias[start:end]
        indices, values = top_k_columns(
            queries[probe_idx // probed_lists.shape[1]],
            lambda batch: batch @ list_items + list_bias,
            end - start,
            k,
        )
        candidates[probe_idx, : end - start], scores[probe_idx, : end - start] = (
            start + indices,
            values,
        )
    candidates = candidates.reshape(len(queries), -1)
    scores = scores.reshape(len(queries), -1)
    indices, values = top_k_columns(scores, np.asarray, scores.shape[1], k)
    query_idx, column_idx = np.nonzero(values > -np.inf)
    return query_idx, candidates[query_idx, indices[query_idx, column_idx]]


def solve_non_negative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise x'Ax - 2b'x subject to ``x >= 0`` for each positive definite ``A`` and vector ``b``.

    Uses Murty's principal pivoting: solve for the free variables with the rest fixed at zero, then
    pivot on the first variable that violates an optimality condition. This terminates at the
    exact minimum.
    """
    solutions = np.zeros_like(targets)
    is_free = np.ones(targets.shape, dtype=bool)
    pending = np.arange(len(targets))
    while len(pending):
        matrix = matrices[pending]
        target = targets[pending]
        free = is_free[pending]
        reduced = np.where(
            free[:, :, None] & free[:, None, :], matrix, np.eye(targets.shape[1])
        )
        values = np.linalg.solve(reduced, (target * free)[:, :, None])[:, :, 0]
        gradient = np.einsum("nij,nj->ni", matrix, values) - target
        tolerance = 1e-9 * np.abs(target).max(axis=1, keepdims=True)
        violations = np.where(free, values < 0, gradient < -tolerance)
        solutions[pending] = values
        unconverged = violations.any(axis=1)
        pending = pending[unconverged]
        is_free[pending, violations[unconverged].argmax(axis=1)] ^= True
    return np.abs(solutions)


def first_occurrence_mask(keys: pa.Array) -> pa.Array:
    """Return a boolean mask marking the first occurrence of each struct key in a batch."""
    table = pa.Table.from_struct_array(keys)
    row_indices = pa.array(np.arange(len(keys)))
    groups = table.append_column("_row", row_indices).group_by(
        table.column_names, use_threads=False
    )
    return pc.is_in(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
