"""Word n-grams from a block of documents, stored as one small prefix tree per model shard.

Each document is a boundary token followed by its words, with an n-gram starting at every position.
The next boundary token serves as its end token and pads the n-grams that extend past it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    distinct_rows,
    find_hashes,
    mix64,
    run_ids,
    run_start_mask,
    shard_by_hash,
)
from tracklake.llm.kernels.varints import pack, unpack

# Word id of the document boundary token. Id 0 is reserved for out-of-vocabulary words.
BOUNDARY = 1


@dataclass(frozen=True)
class Forest:
    """Equal-depth prefix trees, stored per level as word ids and parent indices in sorted order.

    For a first-level node, the parent index is the index of its tree.
    """

    words: list[np.ndarray]
    parents: list[np.ndarray]

    @classmethod
    def of_sorted(cls, tree_ids: np.ndarray, columns: Sequence[np.ndarray]) -> Self:
        """Build a forest with one leaf per row, from distinct rows sorted by tree, then words."""
        is_new_node = run_start_mask(tree_ids)
        words = []
        parents = []
        for column in columns:
            is_first_child = is_new_node
            is_new_node = is_new_node | run_start_mask(column)
            nodes = np.flatnonzero(is_new_node)
            words.append(column[nodes])
            parents.append(run_ids(is_first_child.take(nodes)))
        return cls(words, parents)

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, depth: int) -> Self:
        """Deserialize a forest from a ``batch`` with the columns produced by ``packed``."""
        words, parents = [], []
        for level in range(depth):
            values = unpack(batch[f"level_{level}"])
            deltas = values >> 1
            is_first_child = (values.astype(np.uint8) & 1).view(bool)
            sums = np.cumsum(deltas)
            parents.append(run_ids(is_first_child))
            words.append(
                sums - (sums - deltas)[np.flatnonzero(is_first_child)][parents[-1]]
            )
        return cls(words, parents)

    def packed(self) -> dict[str, pa.Array]:
        """Serialize to one row per tree, as deltas between siblings plus a first-child bit."""
        columns = {}
        for level, offsets in enumerate(self.tree_offsets()):
            words = self.words[level]
            is_first_child = run_start_mask(self.parents[level])
            deltas = words - np.roll(words, 1) * ~is_first_child
            columns[f"level_{level}"] = pack(2 * deltas + is_first_child, offsets)
        return columns

    def tree_offsets(self) -> list[np.ndarray]:
        """Return, per level, the start offset of each tree's nodes and the final end offset."""
        offsets = [np.arange(self.parents[0].max(initial=-1) + 2)]
        for parents in self.parents:
            offsets.append(np.searchsorted(parents, offsets[-1]))
        return offsets[1:]

    def ancestors(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the nodes on the paths to ``leaves``."""
        nodes = [leaves]
        for parents in self.parents[:0:-1]:
            nodes.append(parents[nodes[-1]])
        return nodes[::-1]

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hash of the prefix ending at each node, for every level except the last."""
        hashes = np.zeros(len(self.words[0]), dtype=np.int64)
        for words, parents in zip(self.words[:-1], self.parents[:-1], strict=True):
            yield (hashes := extend_hashes(hashes[parents], words))

    def merged(self, counts: np.ndarray) -> tuple[Self, np.ndarray]:
        """Merge all trees into one and return it with the summed ``counts`` for each leaf."""
        nodes = self.ancestors(np.arange(len(counts)))
        columns = [
            words[indices] for words, indices in zip(self.words, nodes, strict=True)
        ]
        unique_rows, inverse = distinct_rows(columns)
        tree = self.of_sorted(
            np.zeros(len(unique_rows), np.int8),
            [words[unique_rows] for words in columns],
        )
        return tree, np.bincount(inverse, counts).astype(np.int64)


def extend_hashes(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hashes of the sequences formed by appending one word to each prefix."""
    return mix64(
        prefix_hashes.view(np.uint64) * GOLDEN_RATIO_64 + words.view(np.uint64)
    ).view(np.int64)


def sliding_windows(
    word_ids: np.ndarray, tokens: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram at each position as ``order`` columns. Tokens index into ``word_ids``."""
    columns = [tokens, np.roll(tokens, -1)]
    boundary = int(np.searchsorted(word_ids, BOUNDARY))
    while len(columns) < order:
        columns.append(
            np.where(columns[-1] == boundary, boundary, np.roll(columns[-1], -1))
        )
    return columns


def build_forest(
    word_ids: np.ndarray,
    tokens: np.ndarray,
    order: int,
    hot_hashes: np.ndarray,
    num_shards: int,
) -> tuple[np.ndarray, Forest, np.ndarray]:
    """Shard a block's n-grams, returning the shard ids, a tree per shard, and each n-gram's leaf.

    The shard key is the hash of the n-gram's shortest prefix that is not in ``hot_hashes``. This
    co-locates all continuations of a rare prefix and spreads those of a hot prefix across shards.

    Args:
        word_ids: the block's distinct word ids, in ascending order.
        tokens: the block's documents, as indices into ``word_ids``.
        hot_hashes: hashes of the frequent prefixes, in ascending order.
    """
    columns = sliding_windows(word_ids, tokens.astype(np.int32), order)
    unique_rows, inverse = distinct_rows(columns)
    first_tokens = tokens[unique_rows]
    word_hashes = extend_hashes(np.zeros_like(word_ids), word_ids)
    shard_ids = shard_by_hash(word_hashes, num_shards).take(first_tokens)
    is_hot = np.zeros(len(word_ids), dtype=bool)
    is_hot[find_hashes(hot_hashes, word_hashes)[0]] = True
    hot_rows = np.flatnonzero(is_hot.take(first_tokens))
    hashes = word_hashes[first_tokens[hot_rows]]
    for column in columns[1:]:
        hashes = extend_hashes(
            hashes, word_ids.take(column.take(unique_rows[hot_rows]))
        )
        shard_ids[hot_rows] = shard_by_hash(hashes, num_shards)
        still_hot = find_hashes(hot_hashes, hashes)[0]
        hot_rows = hot_rows[still_hot]
        hashes = hashes[still_hot]
    shard_order = np.argsort(shard_ids, kind="stable")
    leaves = np.empty_like(shard_order)
    leaves[shard_order] = np.arange(len(shard_order))
    shard_ids, unique_rows = shard_ids.take(shard_order), unique_rows.take(shard_order)
    forest = Forest.of_sorted(
        shard_ids, [column.take(unique_rows) for column in columns]
    )
    forest = Forest([word_ids.take(words) for words in forest.words], forest.parents)
    return shard_ids[run_start_mask(shard_ids)], forest, leaves.take(inverse)
