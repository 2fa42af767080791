"""Varint encoding of non-negative integers: seven bits per byte, so small values stay compact."""

from itertools import count

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.arrays import lengths_to_offsets
from tracklake.llm.kernels.words import from_binary, to_binary


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode ``values`` as a binary column: one row per list, or one in all without ``offsets``."""
    max_value = int(values.max(initial=1))
    values = values.astype(np.min_scalar_type(max_value))
    shifts = range(0, max_value.bit_length(), 7)
    widths = np.ones(len(values), dtype=np.uint8)
    for shift in shifts[1:]:
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1] + len(shifts), dtype=np.uint8)
    # Write high bytes first: any past a value's end are overwritten by a later value's lower bytes.
    for shift in reversed(shifts):
        shifted = values >> shift
        data[shift // 7 :][byte_offsets[:-1]] = shifted.astype(np.uint8) | (
            shifted > 127
        ) * np.uint8(128)
    return to_binary(
        data[: byte_offsets[-1]], byte_offsets[[0, -1] if offsets is None else offsets]
    )


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``pack`` into a flat array of integers, in row order."""
    data = np.frombuffer(from_binary(column)[0], dtype=np.uint8)
    last_indices = np.flatnonzero(data < 128)
    values = data.take(last_indices).astype(np.int32)
    has_more = np.ones(len(last_indices), dtype=np.uint8)
    for lookback in count(1):
        prev_bytes = np.roll(data, lookback).take(last_indices)
        has_more &= prev_bytes >> 7
        if not has_more.any():
            return values.astype(np.int64, copy=False)
        if 7 * (lookback + 1) > 31:
            values = values.astype(np.int64, copy=False)
        values <<= 7 * has_more
        values |= (prev_bytes & 127) * has_more
