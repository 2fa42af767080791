"""Kernels for spatial partitioning and nearest-neighbour search within a cell."""

import math
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

from tracklake.functions.kernels import top_k_columns, top_k_in_probed_lists

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf's cell ID, or a hyperplane split: (direction, offset, left subtree, right subtree).
PartitionTree = int | tuple

_QUERY_BATCH_SIZE = 25_000


def build_partition_tree(
    sample: np.ndarray, max_cells: int, min_samples: int, first_cell_id: int = 0
) -> PartitionTree:
    """Split ``sample`` into up to ``max_cells`` balanced cells of at least ``min_samples`` rows.

    Each split uses the direction with the lowest sample density around the split point.
    """
    if max_cells == 1 or len(sample) < 2 * min_samples:
        return first_cell_id
    left_cells = max_cells // 2
    centred = sample - sample.mean(axis=0)
    directions = np.hstack(
        [np.eye(sample.shape[1]), np.linalg.eigh(centred.T @ centred)[1]]
    )
    quantiles = left_cells / max_cells + np.array([-0.1, 0, 0.1])
    lower, offsets, upper = np.quantile(sample @ directions, quantiles, axis=0)
    best = np.minimum(offsets - lower, upper - offsets).argmax()
    direction = directions[:, best]
    offset = offsets[best]
    is_left = _signed_distances(sample, direction, offset) <= 0
    if not min_samples <= is_left.sum() <= len(sample) - min_samples:
        return first_cell_id
    left = build_partition_tree(sample[is_left], left_cells, min_samples, first_cell_id)
    return (
        direction,
        offset,
        left,
        build_partition_tree(
            sample[~is_left],
            max_cells - left_cells,
            min_samples,
            first_cell_id + left_cells,
        ),
    )


def find_cells_within_radius(
    tree: PartitionTree, vectors: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return row indices and cell IDs for each vector's own cell and those within its radius."""
    matches = [np.empty((2, 0), np.int32)]
    stack = [(tree, np.arange(len(vectors)), radii**2)]
    while stack:
        node, rows, radii_sq = stack.pop()
        if isinstance(node, int):
            matches.append(np.stack([rows, np.full(len(rows), node)]))
        elif len(rows):
            direction, offset, left, right = node
            distances = _signed_distances(vectors[rows], direction, offset)
            for child, crosses_plane in (
                (left, distances > 0),
                (right, distances <= 0),
            ):
                remaining_sq = radii_sq - crosses_plane * distances**2
                should_visit = ~crosses_plane | (remaining_sq > 0)
                stack.append((child, rows[should_visit], remaining_sq[should_visit]))
    return np.hstack(matches).astype(np.int32)


def find_nearest_in_cell(
    vectors: np.ndarray,
    random_keys: np.ndarray,
    query_rows: np.ndarray,
    k: int,
    num_probes: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query row, rank, neighbour row, distance) arrays for the ``k`` nearest neighbours.

    Each query searches ``num_probes`` inverted lists and excludes itself. ``random_keys``
    selects the initial list centres. Ties are broken by the lower row index.
    """
    centre_rows = np.argsort(random_keys % len(vectors), kind="stable")[
        : math.isqrt(len(vectors))
    ]
    list_ids = _nearest_centres(vectors, vectors[centre_rows], 1)[:, 0]
    order = np.argsort(list_ids, kind="stable")
    items, list_ids = vectors[order], list_ids[order]
    unique_ids, starts, sizes = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    centroids = np.add.reduceat(items, starts) / sizes[:, None]
    bias = (items**2).sum(axis=1) / -2
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        probed_lists = np.sort(
            unique_ids[_nearest_centres(vectors[batch], centroids, num_probes)]
        )
        query_idx, item_idx = top_k_in_probed_lists(
            vectors[batch], probed_lists, items, bias, list_ids, k + 1
        )
        is_not_self = batch[query_idx] != order[item_idx]
        rows = batch[query_idx[is_not_self]]
        neighbours = order[item_idx[is_not_self]]
        distances = np.sqrt(
            np.cumsum((vectors[rows] - vectors[neighbours]) ** 2, axis=1)[:, -1]
        )
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        top_k = np.lexsort((neighbours, distances, rows))[ranks <= k]
        yield rows[top_k], ranks[ranks <= k].astype(np.int32), neighbours[
            top_k
        ], distances[top_k]


def _signed_distances(
    vectors: np.ndarray, direction: np.ndarray, offset: float
) -> np.ndarray:
    """Compute each vector's signed distance to a hyperplane.

    Unlike a matrix product, ``cumsum`` has a fixed summation order, so a vector is always
    assigned to the same side.
    """
    return np.cumsum(vectors * direction, axis=1)[:, -1] - offset


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    return top_k_columns(
        vectors, lambda batch: batch @ centres.T - half_sq_norms, len(centres), k
    )[0]
