"""Histogram-based random forest training for large tables, saved in MLlib's model format.

Follows MLlib's defaults: a Poisson bootstrap of all rows per tree, 32 bins per feature,
sqrt(num_features) candidate features per node, and Gini impurity. Each row takes eight bytes in
shared storage instead of hundreds in executor memory. Each pass builds class histograms for the
frontier nodes of all trees, aggregates them per tree, and collects only the best splits.
"""

import json
import math
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, pmod, xxhash64

from tracklake.functions.kernels import unpack_blocks, to_list_array, to_matrix
from tracklake.functions.tree_kernels import (
    BIN_BITS,
    BINS,
    Frontier,
    Tree,
    find_best_splits,
    count_classes,
    encode,
)
from tracklake.models.training import SEED, materialize_blocks, repartition_for_training
from tracklake.operators.frames import create_small_dataframe
from tracklake.sources.workspace import new_scratch_path

# Sample size for computing bin thresholds, as in MLlib. The trees are trained on all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000

# Histogram entry budget per tree, which limits how many nodes are expanded in one pass.
_MOST_COUNTS = 2**21

# Smaller gains are rounding errors.
_MIN_INFO_GAIN = 1e-12

_SPLITS_SCHEMA = "tree int, slot bigint, place bigint, cut bigint, low array<double>, high array<double>"
_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


@dataclass
class _Node:
    """Routes ``feature`` bins <= ``cut`` to ``left``, others to ``left + 1``; a leaf if ``left == 0``."""

    depth: int
    counts: np.ndarray | None = None
    feature: int = 0
    cut: int = 0
    left: int = 0
    gain: float = -1.0


def fit_forests(
    examples: DataFrame,
    row_count: int,
    classes: int,
    num_trees: int,
    depths: Sequence[int],
) -> list[str]:
    """Fit and save one forest per depth, and return the model paths.

    ``examples`` has a class index column followed by up to nine features. Trees grow level by
    level, so the shallower forests are truncations of the deepest one.
    """
    thresholds = _find_thresholds(examples.select(examples.columns[1:]), row_count)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *features = (column.to_numpy() for column in batch.columns)
            yield pa.record_batch({"code": encode(labels, features, thresholds)})

    blocks = materialize_blocks(
        repartition_for_training(
            examples.mapInArrow(encode_batches, "code bigint"), row_count
        )
    )
    trees = _grow_trees(blocks, len(thresholds), classes, num_trees, max(depths))
    return [
        _save_forest(examples.sparkSession, trees, thresholds, depth)
        for depth in depths
    ]


def read_trees(spark: SparkSession, path: str) -> list[Tree] | None:
    """Load the trees of the MLlib forest at ``path``; return None if any split is categorical."""
    nodes = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{path}/data")
    threshold = get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold")
    table = nodes.select(
        "treeID", "nodeData.*", "nodeData.split.*", threshold
    ).toArrow()
    if (table["numCategories"].to_numpy() >= 0).any():
        return None
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, starts, sizes = np.unique(table["treeID"], return_index=True, return_counts=True)
    return [
        _as_tree(table.slice(start, size))
        for start, size in zip(starts, sizes, strict=True)
    ]


def _as_tree(nodes: pa.Table) -> Tree:
    children = np.column_stack([nodes["rightChild"], nodes["leftChild"]])
    depth, level = 0, children[0]
    while len(level := level[level >= 0]):
        depth, level = depth + 1, children[level]
    counts = to_matrix(nodes["impurityStats"])
    totals = counts.cumsum(axis=1)[:, -1:]
    return Tree(
        features=np.maximum(nodes["featureIndex"].to_numpy(), 0, dtype=np.int64),
        thresholds=nodes["threshold"].fill_null(0.0).to_numpy(),
        children=np.where(
            children < 0, np.arange(len(nodes))[:, None], children
        ).ravel(),
        shares=counts / np.where(totals, totals, 1),
        depth=depth,
    )


def _find_thresholds(features: DataFrame, row_count: int) -> list[np.ndarray]:
    """Compute quantile bin thresholds per feature from a hash-based sample of distinct rows."""
    hash_bucket = pmod(xxhash64(*features.columns), lit(row_count))
    cutoff = 2 * _THRESHOLD_SAMPLE_ROWS
    while True:
        sampled_df = (
            features.filter(hash_bucket < cutoff)
            .distinct()
            .sort(hash_bucket, *features.columns)
        )
        sample = sampled_df.limit(_THRESHOLD_SAMPLE_ROWS).toArrow()
        if len(sample) == _THRESHOLD_SAMPLE_ROWS or cutoff >= row_count:
            break
        cutoff *= 32
    thresholds = []
    for column in sample.columns:
        values, counts = np.unique(column, return_counts=True)
        bin_ends = np.arange(len(values) - 1)
        if len(values) > BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * len(sample) / BINS
            )
            bin_ends = np.unique(np.minimum(quantile_indices, bin_ends[-1]))
        thresholds.append((values[bin_ends] + values[bin_ends + 1]) / 2)
    return thresholds


def _grow_trees(
    blocks: DataFrame, features: int, classes: int, num_trees: int, depth: int
) -> list[list[_Node]]:
    features_per_node = math.ceil(math.sqrt(features))
    nodes_per_pass = max(1, _MOST_COUNTS // (features_per_node * classes * BINS))
    trees = [[_Node(0)] for _ in range(num_trees)]
    queues = [deque([0]) for _ in range(num_trees)]
    rngs = [np.random.default_rng([SEED, tree_id]) for tree_id in range(num_trees)]
    while any(queues):
        frontiers = {}
        for tree_id, queue in enumerate(queues):
            if frontier_ids := [
                queue.popleft() for _ in range(min(nodes_per_pass, len(queue)))
            ]:
                feature_subsets = (
                    rngs[tree_id]
                    .random((len(frontier_ids), features))
                    .argsort()[:, :features_per_node]
                )
                frontiers[tree_id] = _build_frontier(
                    trees[tree_id], frontier_ids, feature_subsets
                )
        for tree_id, slot, subset_index, split_bin, *child_counts in _choose_splits(
            blocks, frontiers, features, classes
        ):
            nodes = trees[tree_id]
            frontier = frontiers[tree_id]
            node = nodes[frontier.nodes[slot]]
            node.counts = sum(child_counts)
            weighted_impurity = sum(
                _gini_impurity(counts) * counts.sum() for counts in child_counts
            )
            gain = _gini_impurity(node.counts) - weighted_impurity / max(
                node.counts.sum(), 1
            )
            if gain > _MIN_INFO_GAIN:
                node.feature, node.cut = (
                    int(frontier.tried[slot, subset_index]),
                    split_bin,
                )
                node.left, node.gain = len(nodes), gain
                for counts in child_counts:
                    if node.depth + 1 < depth and np.count_nonzero(counts) > 1:
                        queues[tree_id].append(len(nodes))
                    nodes.append(_Node(node.depth + 1, counts))
    return trees


def _build_frontier(
    nodes: list[_Node], frontier_ids: list[int], tried: np.ndarray
) -> Frontier:
    left_ids, features, split_bins = np.array(
        [(node.left, node.feature, node.cut) for node in nodes]
    ).T
    return Frontier(
        lefts=np.where(left_ids, left_ids, np.arange(len(nodes))),
        masks=np.where(left_ids, (BINS - 1) << BIN_BITS * features, 0),
        limits=split_bins << BIN_BITS * features,
        depth=nodes[frontier_ids[-1]].depth,
        nodes=np.array(frontier_ids),
        tried=tried,
    )


def _choose_splits(
    blocks: DataFrame, frontiers: dict[int, Frontier], features: int, classes: int
) -> Iterator[tuple]:
    """Return each frontier node's tree id, slot and ``find_best_splits`` result in one pass."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_blocks := dict(unpack_blocks(batches, np.int64, 1)):
            codes = np.hstack(list(partition_blocks.values()))[0]
            for tree_id, frontier in frontiers.items():
                seed = SEED, tree_id, 1 + min(partition_blocks)
                counts = count_classes(codes, frontier, features, classes, seed)
                compressed = pa.compress(counts.tobytes(), "zstd", asbytes=True)
                yield pa.record_batch(
                    {"tree": np.int32([tree_id]), "counts": [compressed]}
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree_id, compressed in zip(
                batch["tree"].to_pylist(), batch["counts"], strict=True
            ):
                if tree_id not in totals:
                    totals[tree_id] = np.zeros(
                        (*frontiers[tree_id].tried.T.shape, classes, BINS)
                    )
                buffer = pa.decompress(
                    compressed.as_buffer(), 4 * totals[tree_id].size, "zstd"
                )
                totals[tree_id] += np.frombuffer(buffer, np.int32).reshape(
                    totals[tree_id].shape
                )
        for tree_id, counts in totals.items():
            subset_indices, split_bins, left_counts, right_counts = find_best_splits(
                counts
            )
            nodes = {
                "tree": np.full(len(split_bins), tree_id, np.int32),
                "slot": np.arange(len(split_bins)),
            }
            child_counts = {
                "low": to_list_array(left_counts),
                "high": to_list_array(right_counts),
            }
            yield pa.record_batch(
                nodes | {"place": subset_indices, "cut": split_bins} | child_counts
            )

    num_tasks = min(len(frontiers), blocks.sparkSession.sparkContext.defaultParallelism)
    histograms = blocks.mapInArrow(build_histograms, "tree int, counts binary")
    splits = histograms.repartitionById(num_tasks, col("tree") % num_tasks).mapInArrow(
        select_splits, _SPLITS_SCHEMA
    )
    *index_columns, left_counts, right_counts = splits.toArrow().sort_by(
        [("tree", "ascending"), ("slot", "ascending")]
    )
    index_columns = (column.to_pylist() for column in index_columns)
    return zip(
        *index_columns, to_matrix(left_counts), to_matrix(right_counts), strict=True
    )


def _gini_impurity(counts: np.ndarray) -> float:
    total = counts.sum()
    return 1 - counts @ counts / total**2 if total else 0.0


def _save_forest(
    spark: SparkSession,
    trees: list[list[_Node]],
    thresholds: list[np.ndarray],
    depth: int,
) -> str:
    """Save ``trees``, truncated to ``depth``, in MLlib's model format and return the new path."""

    def build_metadata(model_type: str, **params: int) -> dict:
        return {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{model_type}_{uuid.uuid4().hex}",
            "paramMap": {"impurity": "gini", "maxDepth": depth, "seed": SEED, **params},
            "defaultParamMap": {},
        }

    dimensions = {"numFeatures": len(thresholds), "numClasses": len(trees[0][0].counts)}
    forest_metadata = (
        build_metadata("RandomForest", numTrees=len(trees))
        | dimensions
        | {"numTrees": len(trees)}
    )
    tree_metadata = [
        (tree_id, json.dumps(build_metadata("DecisionTree")), 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in _serialize_tree(tree, thresholds, depth)
    ]
    path = new_scratch_path(spark, "forest")
    create_small_dataframe(
        spark, [[json.dumps(forest_metadata)]], "value string"
    ).write.text(f"{path}/metadata")
    create_small_dataframe(spark, tree_metadata, _SAVED_TREES_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/treesMetadata")
    create_small_dataframe(spark, nodes, _SAVED_NODES_SCHEMA).write.parquet(
        f"{path}/data"
    )
    return path


def _serialize_tree(
    tree: list[_Node], thresholds: list[np.ndarray], depth: int
) -> list[dict]:
    """Serialize nodes in preorder. As in MLlib, sibling leaves with equal predictions are merged."""

    def serialize_split(feature: int, *split_thresholds: float) -> dict:
        return {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": split_thresholds,
            "numCategories": -1,
        }

    def serialize_subtree(node: _Node, node_id: int) -> list[dict]:
        leaf = {
            "id": node_id,
            "prediction": float(node.counts.argmax()),
            "impurity": _gini_impurity(node.counts),
            "impurityStats": node.counts,
            "rawCount": int(node.counts.sum()),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": serialize_split(-1),
        }
        if not node.left or node.depth == depth:
            return [leaf]
        left = serialize_subtree(tree[node.left], node_id + 1)
        right = serialize_subtree(tree[node.left + 1], node_id + 1 + len(left))
        if (
            len(left) == len(right) == 1
            and left[0]["prediction"] == right[0]["prediction"]
        ):
            return [leaf]
        split_fields = {
            "gain": node.gain,
            "leftChild": left[0]["id"],
            "rightChild": right[0]["id"],
            "split": serialize_split(node.feature, thresholds[node.feature][node.cut]),
        }
        return [leaf | split_fields, *left, *right]

    return serialize_subtree(tree[0], 0)
