"""Random forest kernels for class histograms, split selection and prediction.

Each example is bit-packed into one integer code, with the bin index of each feature in the low
bits and the class label above them.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_BITS = 5
BINS = 2**BIN_BITS

_CODE_BATCH_SIZE = 2**14
_VOTE_BATCH_SIZE = 2**16

# Lookup table from a 16-bit random number to a Poisson(1) bootstrap weight.
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class Frontier(NamedTuple):
    """A partial tree with the ``nodes`` to split next and their candidate features (``tried``).

    Traversal takes ``depth`` steps. From node ``i``, a code moves to ``lefts[i]``, or to
    ``lefts[i] + 1`` if ``code & masks[i]`` exceeds ``limits[i]``. Leaves point to themselves.
    """

    lefts: np.ndarray
    masks: np.ndarray
    limits: np.ndarray
    depth: int
    nodes: np.ndarray
    tried: np.ndarray


class Tree(NamedTuple):
    """A fitted tree of the given ``depth``, with per-node class probabilities in ``shares``.

    From node ``i``, a vector moves to ``children[2 * i + 1]`` if its value for ``features[i]`` is
    at most ``thresholds[i]``, and to ``children[2 * i]`` otherwise. Leaves point to themselves.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int


def encode(
    labels: np.ndarray, features: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Bit-pack examples into codes. A value's bin is the number of feature thresholds below it."""
    codes = labels.astype(np.int64) << BIN_BITS * len(features)
    for i, values in enumerate(features):
        codes |= np.searchsorted(thresholds[i], values) << BIN_BITS * i
    return codes


def count_classes(
    codes: np.ndarray,
    frontier: Frontier,
    num_features: int,
    num_classes: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Count a seeded bootstrap sample of ``codes`` by candidate feature, node, class and bin."""
    left_children, masks, limits, depth, nodes, candidate_features = frontier
    # Codes that reach a leaf outside the frontier are counted in an extra, discarded slot.
    slots = np.full(len(left_children), len(nodes))
    slots[nodes] = np.arange(len(nodes))
    shifts = np.zeros((candidate_features.shape[1], len(left_children)), np.int64)
    shifts[:, nodes] = candidate_features.T * BIN_BITS
    counts = np.zeros((len(shifts), (len(nodes) + 1) * num_classes * BINS), np.int32)
    offsets = slots * num_classes * BINS
    rng = np.random.PCG64(seed)
    for start in range(0, len(codes), _CODE_BATCH_SIZE):
        batch = codes[start : start + _CODE_BATCH_SIZE]
        random_values = rng.random_raw(math.ceil(len(batch) / 4)).view(np.uint16)
        weights = _take_unchecked(_BOOTSTRAP_WEIGHTS, random_values[: len(batch)])
        sampled = np.flatnonzero(weights > 0)
        batch = _take_unchecked(batch, sampled)
        weights = _take_unchecked(weights, sampled).astype(np.int32)
        node = np.int64(0)
        for _ in range(depth):
            node = _take_unchecked(left_children, node) + (
                (batch & _take_unchecked(masks, node)) > _take_unchecked(limits, node)
            )
        class_offsets = _take_unchecked(offsets, node) + (
            batch >> BIN_BITS * num_features << BIN_BITS
        )
        for histogram, shift in zip(counts, shifts, strict=True):
            bins = batch >> _take_unchecked(shift, node)
            bins &= BINS - 1
            bins += class_offsets
            np.add.at(histogram, bins, weights)
    return counts.reshape(len(shifts), -1, num_classes, BINS)[:, :-1]


def find_best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the split that minimises Gini impurity at each node.

    Returns the candidate feature index, the last bin assigned to the left child, and the left and
    right class counts. If no split separates a node's examples, one child is empty.
    """
    left_counts = counts.cumsum(axis=3, dtype=np.float64)
    right_counts = left_counts[..., -1:] - left_counts
    sum_squares = [
        np.einsum("tncb,tncb->ntb", side, side) for side in (left_counts, right_counts)
    ]
    sizes = [
        side.sum(axis=2).transpose(1, 0, 2) for side in (left_counts, right_counts)
    ]
    purity = sum_squares[0] / np.maximum(sizes[0], 1) + sum_squares[1] / np.maximum(
        sizes[1], 1
    )
    feature_idx, split_bin = np.divmod(
        purity.reshape(len(purity), -1).argmax(axis=1), BINS
    )
    node_idx = np.arange(len(feature_idx))
    return (
        feature_idx,
        split_bin,
        left_counts[feature_idx, node_idx, :, split_bin],
        right_counts[feature_idx, node_idx, :, split_bin],
    )


def vote(trees: Sequence[Tree], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's predicted class and its probability, using MLlib's summation order."""
    num_classes = trees[0].shares.shape[1]
    predictions = np.empty(len(vectors), np.int32)
    probabilities = np.empty(len(vectors))
    batch_size = max(_VOTE_BATCH_SIZE // num_classes, 64)
    for start in range(0, len(vectors), batch_size):
        rows = slice(start, start + batch_size)
        values = vectors[rows].ravel()
        offsets = np.arange(0, len(values), vectors.shape[1])
        votes = np.zeros((len(offsets), num_classes))
        for features, thresholds, children, class_probabilities, depth in trees:
            node = np.int64(0)
            for _ in range(depth):
                node = children[
                    2 * node + (values[offsets + features[node]] <= thresholds[node])
                ]
            votes += class_probabilities.take(node, axis=0)
        votes /= votes.cumsum(axis=1)[:, -1:]
        predictions[rows], probabilities[rows] = votes.argmax(axis=1), votes.max(axis=1)
    return predictions, probabilities


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for in-range indices. Clipping is faster than bounds checking."""
    return values.take(indices, axis=0, mode="clip")
