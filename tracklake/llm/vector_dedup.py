"""Near-duplicate embedding detection using an exact epsilon grid order (EGO) similarity join.

Distinct vectors are sorted by grid cell on the leading principal axes and split into blocks. Block
ranges are paired top-down, pruning pairs that are provably too far apart. Each task recursively
prunes a candidate block pair in the same way, and returns neighbour counts and a spanning forest
instead of the full edge list.

Pruning effectiveness depends on the variance explained by the leading axes. If variance is spread
evenly over many dimensions, most block pairs still have to be compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    hypot,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tracklake.llm.components import connected_components
from tracklake.llm.frames import Columns, map_partitions, map_partition_groups
from tracklake.llm.kernels.arrays import flatten, to_list_array
from tracklake.llm.kernels.grid_order import Grid, to_unit_vectors
from tracklake.llm.scratch import ScratchDir
from tracklake.operators.frames import skew_join
from tracklake.operators.positions import number_rows
from tracklake.session import get_parallelism
from tracklake.sources.workspace import materialize

# Each level splits a block range into 2 ** _SPLIT_BITS subranges.
_SPLIT_BITS = 4


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_values: int = 2**21
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its minimum id, and that vector is kept. ``block_values``
    is the maximum number of vector elements per block; doubling it halves the shuffle volume.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null id has
    no links and is kept. Vectors of different lengths are never linked. Identical vectors are
    compared once, and a duplicate row counts as another copy. Different vectors with the same id
    each get their own result. Other columns are ignored.
    """
    hashed = vectors.select(col("vec_id").cast("bigint"), _vector_digest(), "embedding")
    with ScratchDir(vectors.sparkSession, "similar-vectors") as scratch:
        by_digest = hashed.dropna(subset="digest").groupBy("digest")
        distinct = by_digest.agg(F.min("vec_id"), count("*"), first("embedding"))
        distinct = distinct.toDF("digest", "first_id", "copies", "vector")
        # Materialize the nondeterministic ids immediately so all later steps see the same values.
        distinct = distinct.withColumn("node", monotonically_increasing_id())
        distinct = scratch.store(distinct, "distinct")

        matches = distinct.select("node", col("copies") - 1, "node")
        for (length,) in distinct.select(size("vector")).distinct().collect():
            same_length = distinct.filter(size("vector") == length).select(
                "node", "copies", "vector"
            )
            block_rows = max(1, block_values // length)
            matches = matches.union(
                _self_join(same_length, length, threshold, block_rows, scratch)
            )
        matches = scratch.store(matches.toDF("node", "partners", "root"), "found")

        components = _resolve_components(distinct, matches, scratch)
        component_id = coalesce("least_id", "vec_id")
        result = skew_join(
            hashed.drop("embedding"), components, "digest", "left"
        ).select(
            "vec_id",
            coalesce("partners", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null for a null id or an invalid vector."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    digest = concat_ws(":", xxhash64(vector), xxhash64(size(vector), vector))
    return when(col("vec_id").isNotNull() & is_valid, digest).alias("digest")


def _resolve_components(
    distinct: DataFrame, matches: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each digest's neighbour count (``partners``) and component id (``least_id``)."""
    edges = matches.filter(col("node") != col("root")).select("node", "root")
    neighbour_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = distinct.select("digest", "node", "first_id").join(neighbour_counts, "node")
    nodes = nodes.join(connected_components(edges, scratch), "node", "left")
    nodes = scratch.store(nodes.withColumn("root", coalesce("root", "node")), "classes")
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("least_id"))
    return skew_join(nodes, component_ids, "root").select(
        "digest", "partners", "least_id"
    )


def _self_join(
    distinct: DataFrame,
    length: int,
    threshold: float,
    block_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return rows of ``node``, a partial neighbour count (``partners``) and a connected ``root``."""
    grid = Grid(_principal_axes(distinct, length), threshold)

    @arrow_udf("bigint")
    def compute_grid_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(grid.cells(to_unit_vectors(flatten(vectors)[0], length)))

    with_cells = scratch.store(
        distinct.withColumn("cell", compute_grid_cell("vector")), "cells"
    )
    numbered = number_rows(with_cells, col("cell"), spread_ties_by=col("node"))
    # Use smaller blocks for small inputs so that every task can get a block pair.
    num_tasks = get_parallelism(distinct.sparkSession)
    block_rows = min(block_rows, numbered.total // math.isqrt(2 * num_tasks) + 1)
    with_blocks = numbered.rows.withColumn("block", floor(col("position") / block_rows))
    schema = (
        "block bigint, first bigint, low array<double>, high array<double>, nodes array<bigint>,"
        f" copies array<bigint>, values {with_cells.schema['vector'].dataType.simpleString()}"
    )
    # Pack blocks within their sorted partitions, emitting one row for each batch a block spans.
    blocks = map_partition_groups(
        with_blocks,
        ["block"],
        partial(_pack_pieces, grid, length),
        schema,
        ["position"],
    )
    blocks = scratch.store(blocks, "blocks")

    pairs = find_candidate_block_pairs(blocks, (numbered.total - 1) // block_rows, grid)
    exploded_pairs = pairs.withColumn(
        "block", explode(array_distinct(F.array("left", "right")))
    )
    pair_blocks = exploded_pairs.join(blocks.drop("low", "high").hint("merge"), "block")
    pair_blocks = pair_blocks.repartition(num_tasks, "left", "right")
    join_pair = partial(_join_blocks, grid, length)
    schema = "node bigint, partners bigint, root bigint"
    return map_partition_groups(
        pair_blocks, ["left", "right"], join_pair, schema, ["block", "first"]
    )


def _principal_axes(distinct: DataFrame, length: int) -> np.ndarray:
    """Return the unit vectors' covariance eigenvectors as columns, by descending variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((length + 1, length + 1))
        for batch in batches:
            unit_vectors = to_unit_vectors(flatten(batch["vector"])[0], length)
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            sums += augmented.T @ augmented
        yield {"cell": np.flatnonzero(sums), "moment": sums[sums != 0]}

    partial_sums = map_partitions(
        distinct.select("vector"), compute_moments, "cell bigint, moment double"
    )
    cells, totals = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    sums = np.bincount(cells.to_numpy(), totals.to_numpy()).reshape(
        length + 1, length + 1
    )
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]
    return np.ascontiguousarray(np.linalg.eigh(scatter).eigenvectors[:, ::-1])


def find_candidate_block_pairs(
    blocks: DataFrame, last_block: int, grid: Grid
) -> DataFrame:
    """Return block pairs (``left <= right``) whose bounding boxes are within epsilon at each level.

    ``blocks`` has the ``low`` and ``high`` corners of one or more bounding boxes per ``block``.
    """
    axis_bounds = (
        struct(
            F.min(col("low")[axis]).alias("low"), F.max(col("high")[axis]).alias("high")
        )
        for axis in range(grid.axes.shape[1])
    )
    bounding_box = F.array(*axis_bounds)

    def explode_subranges(range_col: str) -> Column:
        start = shiftleft(range_col, _SPLIT_BITS)
        return explode(sequence(start, start + 2**_SPLIT_BITS - 1))

    def axis_distance(a: Column, b: Column) -> Column:
        return greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))

    distance = aggregate(
        zip_with("left_box", "right_box", axis_distance), lit(0.0), hypot
    )
    pairs = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    for shift in reversed(range(0, last_block.bit_length(), _SPLIT_BITS)):
        boxes = blocks.groupBy(shiftright("block", shift)).agg(bounding_box)
        expanded = pairs.withColumn("left", explode_subranges("left")).withColumn(
            "right", explode_subranges("right")
        )
        expanded = expanded.filter(col("left") <= col("right"))
        for side in ("left", "right"):
            # Spark estimates the pairs' size from the single seed row and would broadcast them.
            expanded = expanded.join(
                boxes.toDF(side, f"{side}_box").hint("shuffle_hash"), side
            )
        pairs = expanded.filter(distance <= grid.epsilon).select("left", "right")
    return pairs


def _pack_pieces(
    grid: Grid, length: int, block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        values = flatten(batch["vector"])[0]
        projected = to_unit_vectors(values, length) @ grid.axes
        arrays = {
            "low": projected.min(axis=0),
            "high": projected.max(axis=0),
            "nodes": batch["node"],
            "copies": batch["copies"],
            "values": values,
        }
        packed = {
            name: to_list_array(array, [0, len(array)])
            for name, array in arrays.items()
        }
        yield {"block": [block], "first": batch["position"][:1], **packed}


def _join_blocks(
    grid: Grid, length: int, left: int, right: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    batch = pa.concat_batches(list(batches))
    nodes, offsets = flatten(batch["nodes"])
    unit_vectors = to_unit_vectors(flatten(batch["values"])[0], length)
    copies = flatten(batch["copies"])[0]
    left_range = range(offsets[np.count_nonzero(batch["block"].to_numpy() == left)])
    right_range = left_range if left == right else range(len(left_range), len(nodes))
    neighbour_counts, roots = grid.join(unit_vectors, copies, left_range, right_range)
    is_linked = neighbour_counts > 0
    yield {
        "node": nodes[is_linked],
        "partners": neighbour_counts[is_linked],
        "root": nodes[roots[is_linked]],
    }
