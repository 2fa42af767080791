"""Cluster a bounded tile of sets: bottom-k sketches find candidates, exact Jaccard verifies them."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np

from tracklake.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Probability that the sketch filter drops a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-9


class Similarity:
    """Matching parameters: the minimum Jaccard similarity ``threshold`` and the sketch ``size``.

    For a matching pair, at least ``least_shared`` values of the union sketch are in both sets,
    except with probability ``FALSE_NEGATIVE_RATE``.
    """

    def __init__(self, threshold: float, size: int):
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.size = size
        probs = (
            math.comb(size, hits)
            * self.threshold**hits
            * (1 - self.threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        self.least_shared = max(
            1, sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(probs))
        )


def link_sets(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    num_probes: int,
    similarity: Similarity,
) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Sets are connected if they are similar or have equal ``labels``. Each of the first
    ``num_probes`` sets is compared with all later sets not yet in its component, so a cluster of
    near-duplicates costs about one comparison per member.
    """
    tile = _Tile(sets, similarity)
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for probe in range(num_probes):
        candidates = probe + 1 + np.flatnonzero(roots[probe + 1 :] != roots[probe])
        for predicate in (
            tile.of_like_size,
            tile.estimated_similar,
            tile.truly_similar,
        ):
            candidates = (
                candidates[predicate(probe, candidates)]
                if len(candidates)
                else candidates
            )
        if len(candidates):
            roots_to_merge = np.append(roots[candidates], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


class _Tile:
    """A batch of non-empty sorted sets, with each hash replaced by its dense rank in the batch."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity):
        self.similarity = similarity
        distinct, self.values = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(values) for values in sets])
        self.offsets = lengths_to_offsets(self.sizes)
        self.kept = np.minimum(self.sizes, similarity.size)
        self.sketches = np.full((len(sets), similarity.size), len(distinct))
        bottom_k = self.values[concat_ranges(self.offsets[:-1], self.kept)]
        self.sketches[parent_indices(self.kept), concat_ranges(0, self.kept)] = bottom_k
        self.marks = np.zeros(len(distinct) + 1, dtype=np.int16)

    def of_like_size(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self.sizes[probe], self.sizes[candidates]
        return self._reaches_threshold(np.minimum(*sizes), np.maximum(*sizes))

    def estimated_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return whether enough of each pair's bottom-k union values appear in both sketches."""
        size = self.similarity.size
        sketch = self.sketches[probe, : self.kept[probe]]
        probe_ranks = self._look_up(
            sketch, np.arange(1, len(sketch) + 1), self.sketches[candidates]
        )
        is_shared = probe_ranks > 0
        shared_cumsum = np.cumsum(is_shared, axis=1, dtype=np.int16)
        union_ranks = (
            probe_ranks + np.arange(1, size + 1, dtype=np.int16) - shared_cumsum
        )
        overlap = np.count_nonzero(is_shared & (union_ranks <= size), axis=1)
        union_sizes = np.clip(
            len(sketch) + self.kept[candidates] - shared_cumsum[:, -1], 1, size
        )
        return overlap * size >= self.similarity.least_shared * union_sizes

    def truly_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = self.values[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        hits = self._look_up(
            probe_set, 1, self.values[concat_ranges(self.offsets[candidates], sizes)]
        )
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return self._reaches_threshold(overlap, len(probe_set) + sizes - overlap)

    def _reaches_threshold(
        self, numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        threshold = self.similarity.threshold
        return threshold.denominator * numerator >= threshold.numerator * denominator

    def _look_up(
        self, keys: np.ndarray, values: np.ndarray | int, queries: np.ndarray
    ) -> np.ndarray:
        self.marks[keys] = values
        results = self.marks[queries]
        self.marks[keys] = 0
        return results
