"""Elias-Fano encoding of sorted integers, with random access and search without decompression."""

import numpy as np

from tracklake.llm.kernels.arrays import sliding_uint64_view

_HEADER_BYTES = 24
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing ``values`` in about 2 + log2(mean gap) bits each.

    The low bits of each value are stored verbatim. The high bits select a bucket, and are unary
    coded in a bit vector with a zero before each bucket and a one for each value in it.
    """
    values = np.ascontiguousarray(values, dtype="<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, width, "little")
    high = np.zeros(count + (max_value >> width) + 3, dtype=bool)
    high[(values >> width) + np.arange(count) + 1] = True
    header = np.array([count, width, max_value], dtype="<i8").view(np.uint8)
    packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
    return np.concatenate([header, *packed, np.zeros(8, dtype=np.uint8)])


class EliasFano:
    """A view over the bytes returned by ``encode``. All methods are vectorized.

    The low bits make up most of the data and are read in place. The positions of the ones and
    zeros in the bit vector are computed once, at construction.
    """

    def __init__(self, data: np.ndarray):
        count, self._width, self._top = data[:_HEADER_BYTES].view("<i8").tolist()
        self._low, self._mask = (
            sliding_uint64_view(data[_HEADER_BYTES:]),
            (1 << self._width) - 1,
        )
        high = data[_HEADER_BYTES + (count * self._width + 7) // 8 :]
        bits = np.unpackbits(high, bitorder="little").view(bool)
        self._ones, self._zeros = (
            np.flatnonzero(mask).astype(np.int32) for mask in (bits, ~bits)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices - 1) << self._width | self._low_bits(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._top + 1)
        buckets = values >> self._width
        targets = values & self._mask
        starts = self._zeros[buckets] - buckets
        sizes = self._zeros[buckets + 1] - buckets - 1 - starts
        indices = self._bisect(starts, sizes, targets)
        differences = np.where(sizes > 0, self._low_bits(indices) - targets, 1)
        return indices + (differences < 0), differences == 0

    def _bisect(
        self, starts: np.ndarray, sizes: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each bucket's first index with low bits >= its target, or else its last index."""
        steps = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.uint8)
        longest_first = np.argsort(~steps, kind="stable")[: np.count_nonzero(steps)]
        pos = starts[longest_first]
        remaining = sizes[longest_first]
        keys = targets[longest_first]
        for active in (len(steps) - np.cumsum(np.bincount(steps))).tolist():
            half = remaining[:active] >> 1
            pos[:active] += half * (
                self._low_bits(pos[:active] + half - 1) < keys[:active]
            )
            remaining[:active] -= half
        indices = starts.copy()
        indices[longest_first] = pos
        return indices

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & self._mask
        )
