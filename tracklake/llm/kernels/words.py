"""Word tokenization and hashing for a batch of texts, without materializing Python strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

# Lookup tables for which bytes count as part of a word. Both include all non-ASCII bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: the UTF-8 bytes of all texts, padded with eight zero bytes.
        starts, ends: byte offsets of each word in ``data``.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word at ``indices``."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def take(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        return to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(
        self, indices: np.ndarray | slice = slice(None), most_bytes: int = 2**62
    ) -> np.ndarray:
        """Return 64-bit hashes of the words at ``indices``, truncating words to ``most_bytes``."""
        starts = self.starts[indices]
        lengths = np.minimum(self.ends[indices] - starts, most_bytes)
        hashes = (
            self._hash_eight(starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        tail_hashes = self._hash_eight(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        )
        tail_hashes = mix64(tail_hashes + chunk_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def _hash_eight(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            sliding_uint64_view(self.data)[starts]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )


def split_words(texts: pa.Array, word_bytes: bytes, *, lower: bool = True) -> Words:
    """Split each text into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII only."""
    data, offsets = from_binary(texts)
    starts, ends = find_true_runs(
        np.frombuffer(data.translate(word_bytes), dtype=bool), offsets
    )
    padded = np.frombuffer((data.lower() if lower else data) + bytes(8), dtype=np.uint8)
    return Words(padded, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts, NON_WHITESPACE)
    offsets = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(offsets[-1] + width, dtype=np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + offsets[-1]]
    shingles = mix64(rolling_hashes).view(np.int64)
    ends = offsets[:-1] + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(offsets[:-1], ends, strict=True)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a data buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
