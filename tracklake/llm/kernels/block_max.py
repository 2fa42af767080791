"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tracklake.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_BLOCK_ROWS = 64


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR layout. Each row has ascending ``terms`` and positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.terms[row_slice], self.weights[row_slice]

    def normalized(self) -> Self:
        """Return the L2-normalized vectors."""
        rows = parent_indices(np.diff(self.offsets))
        norms = np.sqrt(np.bincount(rows, self.weights**2))
        return type(self)(self.terms, self.weights / norms[rows], self.offsets)

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Return the deduplicated vectors sorted by terms, and each input row's index into them."""
        terms = self.terms.astype(">u4")
        keys = [
            (terms[start:end].tobytes(), self.weights[start:end].tobytes())
            for start, end in pairwise(self.offsets.tolist())
        ]
        row_by_key = dict(sorted({key: row for row, key in enumerate(keys)}.items()))
        index_by_key = {key: index for index, key in enumerate(row_by_key)}
        rows = np.fromiter(row_by_key.values(), np.int64)
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        vectors = type(self)(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )
        return vectors, np.fromiter(map(index_by_key.get, keys), np.int64)


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's max weight."""

    def __init__(self, vectors: SparseRows, term_count: int):
        self.blocks = len(vectors) // _BLOCK_ROWS + 1
        rows = parent_indices(np.diff(vectors.offsets))
        cells = vectors.terms.astype(np.int64) * self.blocks + rows // _BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        self.places = (rows[order] % _BLOCK_ROWS).astype(np.uint8)
        self.weights = vectors.weights[order]
        sizes = np.bincount(cells, minlength=term_count * self.blocks)
        self.offsets = lengths_to_offsets(sizes).astype(np.int32)
        self.largest = np.zeros((term_count, self.blocks))
        np.maximum.at(self.largest.reshape(-1), cells, vectors.weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores.

        Ties go to the lower row index. Blocks are scored in descending order of upper bound, in
        batches that double in size, until no remaining block can reach the top ``k``.
        """
        upper_bounds = weights @ self.largest[terms] * (1 + 1e-12)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.arange(0)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            new_scores = self._score(terms, weights, batch)
            hits = np.flatnonzero(
                new_scores >= scores[-1] if len(scores) == k else new_scores > 0
            )
            rows = np.append(
                rows, batch[hits // _BLOCK_ROWS] * _BLOCK_ROWS + hits % _BLOCK_ROWS
            )
            scores = np.append(scores, new_scores[hits])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(scores) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        sizes = self.offsets[cells + 1] - self.offsets[cells]
        postings = concat_ranges(self.offsets[cells], sizes)
        products = self.weights[postings] * np.repeat(
            np.repeat(weights, len(blocks)), sizes
        )
        block_starts = np.tile(np.arange(len(blocks)) * _BLOCK_ROWS, len(terms))
        score_indices = np.repeat(block_starts, sizes) + self.places[postings]
        return np.bincount(score_indices, products, len(blocks) * _BLOCK_ROWS)
