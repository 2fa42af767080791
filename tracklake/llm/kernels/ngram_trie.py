"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level stores its nodes' word ids, offset by the last value of the previous sibling group so
that the whole level is monotonic. The child pointers are monotonic too. To look up a word in a
context, search for its id plus the value just before the context's child range.

Smoothing is interpolated absolute discounting. Each node stores its discounted probability,
``(count - discount) / context count``, and its backoff weight, quantized to one byte each.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tracklake.llm.kernels.arrays import find_hashes, lengths_to_offsets
from tracklake.llm.kernels.elias_fano import EliasFano, encode
from tracklake.llm.kernels.forests import Forest

# Codebook for the 256 quantization codes: 1 down to 1e-14, finest near 1, with a final code for 0.
_DECADES, _LAST_STEP, _NOTHING = 14, 254, 255
PROBABILITIES = np.append(
    10 ** (-_DECADES * (np.arange(_NOTHING) / _LAST_STEP) ** 2), 0.0
)


@dataclass(frozen=True)
class HotPrefixes:
    """Global counts for the prefixes whose continuations span multiple shards.

    Attributes:
        hashes: prefix hashes, in ascending order.
        counts, children: each prefix's occurrence count and number of distinct next words.
        context_counts: occurrence count of each prefix without its last word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    children: np.ndarray
    context_counts: np.ndarray


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize positive probabilities to one-byte codes."""
    steps = _LAST_STEP * np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(steps).astype(np.uint8)


def hot_prefix_partial_counts(
    tree: Forest, leaf_counts: np.ndarray, crown: np.ndarray
) -> np.ndarray:
    """Return the ``crown`` index, count and non-hot child count of each hot prefix in ``tree``."""
    counts = _node_counts(tree, leaf_counts)
    hot_matches = [
        find_hashes(crown, hashes) for hashes in (*tree.prefix_hashes(), np.arange(0))
    ]
    partials = []
    for level, (nodes, hot_indices) in enumerate(hot_matches[:-1]):
        parents = np.delete(tree.parents[level + 1], hot_matches[level + 1][0])
        num_children = np.bincount(parents, minlength=len(counts[level]))
        partials.append(
            np.stack([hot_indices, counts[level][nodes], num_children[nodes]])
        )
    return np.hstack(partials)


def build_levels(
    tree: Forest, leaf_counts: np.ndarray, crown: HotPrefixes, discount: float
) -> dict[str, np.ndarray]:
    """Encode one tree of n-grams and their counts as the trie's per-level byte arrays."""
    counts = _node_counts(tree, leaf_counts)
    levels = {
        "counts": encode(lengths_to_offsets(counts[0])),
        "words_0": encode(tree.words[0]),
    }
    for level, hashes in enumerate(tree.prefix_hashes()):
        words = tree.words[level + 1]
        parents = tree.parents[level + 1]
        num_children = np.bincount(parents)
        totals = counts[level].copy()
        hot_nodes, hot_indices = find_hashes(crown.hashes, hashes)
        totals[hot_nodes] = crown.counts[hot_indices]
        pointers = lengths_to_offsets(num_children)
        bases = lengths_to_offsets(words[pointers[1:] - 1])
        levels[f"pointers_{level}"] = encode(pointers)
        levels[f"backoffs_{level}"] = quantize(discount * num_children / totals)
        levels[f"words_{level + 1}"] = encode(words + bases[parents])
        levels[f"shares_{level + 1}"] = quantize(
            (counts[level + 1] - discount) / totals[parents]
        )
    return levels


class Trie:
    """A view over the arrays returned by ``build_levels``."""

    def __init__(
        self, levels: Mapping[str, np.ndarray], crown: HotPrefixes, discount: float
    ):
        self.crown, self.discount = crown, discount
        self.levels = {
            name: data if name.startswith(("backoffs", "shares")) else EliasFano(data)
            for name, data in levels.items()
        }

    def look_up(self, query: Forest) -> dict[str, np.ndarray]:
        """Return ``counts_0`` and per-level ``backoffs`` and ``shares`` codes for ``query`` nodes.

        An unseen n-gram has count 0, discounted probability (``shares``) 0 and backoff weight 1.
        """
        nodes, is_found = self.levels["words_0"].successor(query.words[0])
        found = np.flatnonzero(is_found)
        nodes, sums = nodes[found], self.levels["counts"]
        results = {
            "counts_0": _scatter(sums[nodes + 1] - sums[nodes], found, len(is_found), 0)
        }
        for level, hashes in enumerate(query.prefix_hashes()):
            backoffs = self.levels[f"backoffs_{level}"][nodes]
            results[f"backoffs_{level}"] = _scatter(backoffs, found, len(hashes), 0)
            self._use_crown(results, level, hashes)
            words = query.words[level + 1]
            contexts = _scatter(np.arange(len(found)), found, len(hashes), -1)
            found, nodes = self._children(
                level, nodes, contexts[query.parents[level + 1]], words
            )
            prob_codes = self.levels[f"shares_{level + 1}"][nodes]
            results[f"shares_{level + 1}"] = _scatter(
                prob_codes, found, len(words), _NOTHING
            )
        return results

    def _children(
        self, level: int, nodes: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``words`` found under their contexts, and their trie nodes.

        ``contexts`` holds indices into ``nodes``, or -1 for an unseen context.
        """
        pointers = self.levels[f"pointers_{level}"]
        child_words = self.levels[f"words_{level + 1}"]
        starts = pointers[nodes]
        ends = pointers[nodes + 1]
        bases = np.where(starts > 0, child_words[np.maximum(starts - 1, 0)], 0)
        candidates = np.flatnonzero((contexts >= 0) & (words > 0))
        indices, is_equal = child_words.successor(
            bases[contexts[candidates]] + words[candidates]
        )
        found = np.flatnonzero(is_equal & (indices < ends[contexts[candidates]]))
        return candidates[found], indices[found]

    def _use_crown(
        self, results: dict[str, np.ndarray], level: int, hashes: np.ndarray
    ) -> None:
        hot_nodes, hot_indices = find_hashes(self.crown.hashes, hashes)
        counts = self.crown.counts[hot_indices]
        backoffs = self.discount * self.crown.children[hot_indices] / counts
        results[f"backoffs_{level}"][hot_nodes] = quantize(backoffs)
        if level:
            discounted_probs = (counts - self.discount) / self.crown.context_counts[
                hot_indices
            ]
            results[f"shares_{level}"][hot_nodes] = quantize(discounted_probs)
        else:
            results["counts_0"][hot_nodes] = counts


def _node_counts(tree: Forest, leaf_counts: np.ndarray) -> list[np.ndarray]:
    counts = [leaf_counts]
    for parents in tree.parents[:0:-1]:
        counts.append(np.bincount(parents, counts[-1]).astype(np.int64))
    return counts[::-1]


def _scatter(
    values: np.ndarray, indices: np.ndarray, size: int, default: int
) -> np.ndarray:
    result = np.full(size, default, dtype=values.dtype)
    result[indices] = values
    return result
