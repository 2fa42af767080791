"""BPE token counting using a heap of adjacent pairs over a linked list of symbols."""

import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tracklake.llm.kernels.arrays import lengths_to_offsets
from tracklake.llm.kernels.words import from_binary, to_binary

# Lookup table: whether a UTF-8 character with this leading byte is guaranteed to be non-whitespace.
_STARTS_VISIBLE = bytes(
    byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)

_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHED_LENGTH = 40


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer would produce.

    Only pre-tokenization is delegated to the tokenizer library, so that both agree on which
    characters are letters. Each pre-tokenized piece has one symbol per byte.

    Args:
        merges: mergeable symbol pairs, in rank order.
        special_tokens: strings that always count as a single token. Must not contain spaces.
    """

    def __init__(
        self, merges: Sequence[tuple[str, str]], special_tokens: Sequence[str]
    ):
        self.merges = merges
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.splitter = ByteLevel(add_prefix_space=False)
        self.remembered: dict[bytes | str, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text.

        A space before a non-whitespace character always starts a new piece, so texts are split
        into segments at those positions and each distinct segment is counted only once.
        """
        data, offsets = from_binary(texts)
        values = np.frombuffer(data, dtype=np.uint8)
        is_non_whitespace = np.frombuffer(data.translate(_STARTS_VISIBLE), dtype=bool)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (values[:-1] == ord(" ")) & is_non_whitespace[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary(values, boundaries).dictionary_encode()
        if len(self.remembered) > _MAX_CACHE_ENTRIES:
            self.remembered.clear()
        get_cached = self.remembered.get
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [get_cached(seg) or self._count_stretch(seg) for seg in distinct], np.int64
        )
        cumulative_counts = lengths_to_offsets(counts[segments.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])

    def count_piece(self, piece: str) -> int:
        """Count the tokens in ``piece`` after applying merges, lowest rank first, then leftmost.

        Pairs invalidated by a merge stay in the heap and are skipped if their symbols have changed.
        """
        get_rank = self.ranks.get
        merges = self.merges
        count = len(piece)
        symbols = [*piece, None]
        next_links = list(range(1, count + 2))
        prev_links = list(range(-1, count))
        ranks = map(get_rank, pairwise(piece))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            merged = left + right
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, None
            next_links[pos], prev_links[next_pos] = next_pos, pos
            count -= 1
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return count

    def _count_stretch(self, segment: bytes) -> int:
        text_parts = self.specials.split(segment.decode(errors="replace"))
        count = len(text_parts) - 1
        get_cached = self.remembered.get
        for text in text_parts:
            for piece, _ in self.splitter.pre_tokenize_str(text):
                count += get_cached(piece) or self._remember(
                    piece, self.count_piece(piece)
                )
        return self._remember(segment, count)

    def _remember(self, text: bytes | str, count: int) -> int:
        if len(text) <= _MAX_CACHED_LENGTH:
            self.remembered[text] = count
        return count
