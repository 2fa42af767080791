"""NumPy utilities for hashing, ragged arrays and sorted runs."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def shard_by_hash(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each 64-bit hash, treated as unsigned, to one of ``num_shards`` equal ranges."""
    return ((hashes.view(np.uint64) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list ``lengths`` to start offsets, followed by the end offset of the last list."""
    offsets = np.empty(len(lengths) + 1, dtype=np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return np.cumsum(offsets, out=offsets)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_ids(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based run id, given a mask of run starts."""
    ids = is_run_start.astype(np.int64)
    ids[:1] = 0
    return np.cumsum(ids, out=ids)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in ``mask``, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values``, and their positions in it."""
    if not len(sorted_values):
        return np.arange(0), np.arange(0)
    positions = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    matches = np.flatnonzero(sorted_values[positions] == queries)
    return matches, positions[matches]


def find_hashes(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``find_in_sorted``, but optimized for hash lookups with a low hit rate.

    A bitmap of the low bits rejects most queries before the binary search.
    """
    num_slots = 32 << len(sorted_hashes).bit_length()
    is_occupied = np.zeros(num_slots, dtype=bool)
    is_occupied[sorted_hashes & (num_slots - 1)] = True
    candidates = np.flatnonzero(is_occupied.take(queries & (num_slots - 1)))
    matches, positions = find_in_sorted(sorted_hashes, queries[candidates])
    return candidates[matches], positions


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in lexicographic order, and the dense rank of every row.

    Columns must hold non-negative integers. As many as fit alongside the row index are packed into
    one key, since sorting plain integers is several times faster than an argsort.
    """
    keys = np.zeros(len(columns[0]), dtype=np.int64)
    capacity = 2 ** (64 - len(keys).bit_length())
    key_range = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix > capacity:
            unique_indices, keys = _dense_rank(keys, key_range <= capacity)
            key_range = len(unique_indices)
        keys = keys * radix + column
        key_range = key_range * radix
    return _dense_rank(keys, key_range <= capacity)


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose ``sizes`` sum to under ``limit``, excluding each last row."""
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of an Arrow list array."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _dense_rank(
    keys: np.ndarray, can_pack_index: bool
) -> tuple[np.ndarray, np.ndarray]:
    if can_pack_index:
        index_bits = len(keys).bit_length()
        packed = np.sort(
            (keys << index_bits | np.arange(len(keys))).view(np.uint64)
        ).view(np.int64)
        order = packed & (2**index_bits - 1)
        is_run_start = run_start_mask(packed >> index_bits)
    else:
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
    ranks = np.empty_like(order)
    ranks[order] = run_ids(is_run_start)
    return order[np.flatnonzero(is_run_start)], ranks
