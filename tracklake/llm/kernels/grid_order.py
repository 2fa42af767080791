"""Epsilon grid order similarity join (Böhm et al., 2001) of two bounded sequences of vectors."""

import math

import numpy as np

from tracklake.llm.kernels.arrays import component_roots

_LEAF_ROWS = 512

# Stops rounding error from accepting or pruning a borderline pair before its cosine is computed.
_MARGIN = 1e-6


class Grid:
    """A grid over the leading ``axes``, with cells of width epsilon.

    Epsilon is the distance between unit vectors with cosine similarity ``threshold``. The number of
    axes is capped so that a cell's lexicographic rank fits in a single integer.
    """

    def __init__(self, axes: np.ndarray, threshold: float):
        self.threshold = threshold
        self.epsilon = math.sqrt(2 - 2 * threshold) + _MARGIN
        self.reach = math.ceil(1 / self.epsilon) + 1
        self.axes = axes[:, : int(62 / math.log2(2 * self.reach + 1))]
        self.outline_axes = axes[:, : len(axes) // 3 + 1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lexicographic rank of each unit vector's cell."""
        coords = (
            np.floor(vectors @ self.axes / self.epsilon).astype(np.int64) + self.reach
        )
        return coords @ (2 * self.reach + 1) ** np.arange(coords.shape[1])[::-1]

    def outlines(self, vectors: np.ndarray) -> np.ndarray:
        """Reduce each unit vector to its leading coordinates and residual norm, as float32.

        By the Cauchy-Schwarz inequality, the dot product of two reduced vectors is an upper bound
        on the cosine similarity of the originals.
        """
        leading = vectors @ self.outline_axes
        residual_norms = np.sqrt(np.maximum(1 - np.square(leading).sum(axis=1), 0))
        return np.column_stack([leading, residual_norms]).astype(np.float32)

    def join(
        self, vectors: np.ndarray, copies: np.ndarray, left: range, right: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's neighbour count, weighted by ``copies``, and its component's first row.

        ``left`` and ``right`` must be identical or disjoint ranges of the unit ``vectors``. They
        are halved until they are small enough to compare directly, their bounding boxes on the axes
        are more than epsilon apart (which covers ranges separated by a whole cell), or they are so
        close that every pair matches.
        """
        links = _Links(self, vectors, copies)
        stack = [(left, right)]
        points = np.ascontiguousarray((vectors @ self.axes).T)
        while stack:
            larger, smaller = sorted(stack.pop(), key=len, reverse=True)
            first = slice(larger.start, larger.stop)
            second = slice(smaller.start, smaller.stop)
            gap, extent = _gap_and_extent(points[:, first], points[:, second])
            if gap > self.epsilon:
                continue
            if extent < self.epsilon and self._are_all_close(
                vectors[first], vectors[second]
            ):
                links.add_all(first, second)
            elif len(larger) <= _LEAF_ROWS:
                links.add_similar(first, second)
            else:
                head = larger[: len(larger) // 2]
                tail = larger[len(larger) // 2 :]
                self_joins = [(head, head), (head, tail), (tail, tail)]
                stack += (
                    self_joins
                    if larger == smaller
                    else [(head, smaller), (tail, smaller)]
                )
        return links.partners, links.roots

    def _are_all_close(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the triangle inequality via the centre puts every pair within epsilon."""
        centre = (left.mean(axis=0) + right.mean(axis=0)) / 2
        radii = (np.linalg.norm(side - centre, axis=1).max() for side in (left, right))
        return sum(radii) < self.epsilon - 2 * _MARGIN


class _Links:
    """Accumulates per-row neighbour counts and connected components without storing the edges."""

    def __init__(self, grid: Grid, vectors: np.ndarray, copies: np.ndarray):
        self.units = vectors
        self.copies = copies
        self.outlines = grid.outlines(vectors)
        self.threshold = grid.threshold
        self.least_bound = grid.threshold - (vectors.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        self.partners = np.zeros(len(vectors), dtype=np.int64)
        self.roots = np.arange(len(vectors))

    def add_all(self, left: slice, right: slice) -> None:
        """Link every row in ``left`` to every row in ``right`` without computing similarities."""
        self.partners[left] += self.copies[right].sum()
        if left == right:
            self.partners[left] -= self.copies[left]
        else:
            self.partners[right] += self.copies[left].sum()
        roots = np.union1d(self.roots[left], self.roots[right])
        self._connect(roots[1:], np.full(len(roots) - 1, roots[0]))

    def add_similar(self, left: slice, right: slice) -> None:
        """Link similar rows of two small ranges, pruning by upper bound before computing cosines."""
        upper_bounds = (self.outlines[right] @ self.outlines[left].T).max(axis=0)
        rows = left.start + np.flatnonzero(upper_bounds >= self.least_bound)
        if not len(rows):
            return
        is_match = self.units[rows] @ self.units[right].T >= self.threshold
        if left == right:
            is_match &= rows[:, None] < np.arange(right.start, right.stop)
        self.partners[rows] += np.einsum("ij,j", is_match, self.copies[right])
        self.partners[right] += np.einsum("ij,i", is_match, self.copies[rows])
        left_roots = self.roots[rows]
        right_roots = self.roots[right]
        edges = np.flatnonzero(is_match & (left_roots[:, None] != right_roots))
        self._connect(
            left_roots[edges // len(right_roots)], right_roots[edges % len(right_roots)]
        )

    def _connect(self, left_roots: np.ndarray, right_roots: np.ndarray) -> None:
        if len(left_roots):
            self.roots = component_roots(len(self.roots), left_roots, right_roots)[
                self.roots
            ]


def _gap_and_extent(left: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Return the bounding-box distance and the max single-axis distance between two point sets."""
    gap_above = left.min(axis=1) - right.max(axis=1)
    gap_below = right.min(axis=1) - left.max(axis=1)
    gaps = np.maximum(np.maximum(gap_above, gap_below), 0)
    return np.linalg.norm(gaps), -min(gap_above.min(), gap_below.min())


def to_unit_vectors(values: np.ndarray, dim: int) -> np.ndarray:
    """Reshape ``values`` into L2-normalized float64 vectors of size ``dim``. None may be zero."""
    vectors = values.reshape(-1, dim).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
