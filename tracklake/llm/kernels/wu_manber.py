"""Wu-Manber (1994) multi-pattern search over word sequences, using words as the alphabet."""

import numpy as np
import pyarrow.compute as pc

from tracklake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    distinct_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tracklake.llm.kernels.words import Words

_BLOCK_WORDS = 2

# Blocks that collide in the shift table get the smaller shift, so keep the load factor low.
_SLOTS_PER_BLOCK, _SPARE_SLOTS = 8, 2**16

# Number of words scanned per cursor. All cursors in a batch advance in one vectorized step.
_SEGMENT_WORDS = 64


class PatternSet:
    """Shift table and hash buckets for patterns of the same length.

    Args:
        words: the tokenized texts that the patterns are extracted from.
        starts: the index of each pattern's first word. Identical patterns are deduplicated.
        length: the number of words in each pattern.
    """

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.words = words
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        word_ids = words.take().dictionary_encode().indices.to_numpy()
        unique_indices, pattern_ids = distinct_rows(
            [word_ids[starts + offset] for offset in range(length)]
        )
        self.firsts = starts[unique_indices]

        text_ids = words.text_of(starts)
        pair_indices = distinct_rows([pattern_ids, text_ids])[0]
        self.users = text_ids[pair_indices]
        self.user_offsets = lengths_to_offsets(np.bincount(pattern_ids[pair_indices]))

        max_shift = length - self.block + 1
        max_blocks = min(len(words.starts), len(self.firsts) * max_shift)
        num_slots = 2 ** (_SLOTS_PER_BLOCK * max_blocks + _SPARE_SLOTS).bit_length()
        self.shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(words, self.firsts + length - 1 - shift)] = shift

        keys = self._bucket_keys(words, self.firsts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of every match within a single text."""
        ends = self._unshifted(words)
        starts = ends - self.length + 1
        starts = starts[words.text_of(starts) == words.text_of(ends)]
        keys = self._bucket_keys(words, starts)
        cursors = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        pattern_ids = np.full(len(starts), -1)
        while len(
            pending := np.flatnonzero((cursors < bucket_ends) & (pattern_ids < 0))
        ):
            candidates = self.by_key[cursors[pending]]
            pattern_ids[pending] = np.where(
                self._are_equal(words, starts[pending], candidates), candidates, -1
            )
            cursors[pending] += 1
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def users_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of source texts per pattern and their concatenated text IDs."""
        counts = self.user_offsets[pattern_ids + 1] - self.user_offsets[pattern_ids]
        return counts, self.users[concat_ranges(self.user_offsets[pattern_ids], counts)]

    def _unshifted(self, words: Words) -> np.ndarray:
        """Return candidate match end positions. Words skipped by a shift are never read."""
        cursors = np.arange(self.length - 1, len(words.starts), _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, len(words.starts))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _are_equal(
        self, words: Words, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        are_equal = np.ones(len(starts), dtype=bool)
        for offset in range(self.length):
            expected = self.words.take(self.firsts[pattern_ids] + offset)
            are_equal &= np.asarray(pc.equal(words.take(starts + offset), expected))
        return are_equal

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash (selects the bucket) and the prefix hash (filters within it)."""
        suffix_hashes = self._block_hashes(words, starts + self.length - 1)
        return (suffix_hashes << 32) | (
            self._block_hashes(words, starts + self.block - 1) >> 32
        )

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, ends) & (len(self.shifts) - 1)

    def _block_hashes(self, words: Words, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes(ends)
        for offset in range(1, self.block):
            hashes = hashes * GOLDEN_RATIO_64 + words.hashes(ends - offset)
        return mix64(hashes)


def build_pattern_sets(words: Words, window: int) -> list[PatternSet]:
    """Build pattern sets from all n-grams of ``window`` words and all shorter non-empty texts.

    Each pattern length gets its own tables, so one short text does not reduce every shift.
    """
    lengths = np.minimum(words.counts, window)
    pattern_sets = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        text_ids = np.flatnonzero(lengths == length)
        starts = concat_ranges(
            words.offsets[text_ids], words.counts[text_ids] - length + 1
        )
        pattern_sets.append(PatternSet(words, starts, length))
    return pattern_sets
