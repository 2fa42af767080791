"""Compute the connected components of an edge list by star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tracklake.llm.frames import Columns, map_partitions
from tracklake.llm.kernels.arrays import component_roots
from tracklake.llm.scratch import ScratchDir

LINKS_AT_ONCE = 2**20

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has two integer columns. Each iteration redirects a node's incoming edges to its
    smallest neighbour, then contracts the edges within each partition. Path lengths at least halve
    per iteration. The edges of a high-degree node are only aggregated and joined, never collected
    in a single task.
    """
    # Sort so that a retried task splits its edges into the same chunks and emits the same output.
    edges = edges.toDF("node", "root").sortWithinPartitions("node", "root")
    edges = map_partitions(edges, _contract_partition, _EDGE_SCHEMA)
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node", "root")
        stars = scratch.store(
            map_partitions(by_node, _contract_partition, _EDGE_SCHEMA), "stars"
        )
        root_updates = scratch.store(_unsettled(stars), "moves")
        if not root_updates.count():
            return stars
        joined = stars.join(root_updates, "root", "left")
        edges = joined.select("node", coalesce("lowest", "root").alias("root"))


def _unsettled(edges: DataFrame) -> DataFrame:
    """Return nodes of degree above 1 that have a smaller neighbour, with their ``lowest`` one."""
    endpoints = edges.union(edges.select("root", lit(None)))
    degrees = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("links")
    )
    unconverged = degrees.filter(col("lowest").isNotNull() & (col("links") > 1))
    return unconverged.select(col("node").alias("root"), "lowest")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract edges in bounded chunks.

    The last node's edge is carried over, since the next chunk may have more edges for that node.
    """
    buffer = [np.zeros((2, 0), dtype=np.int64)]
    num_buffered = 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["root"]]))
        num_buffered += len(batch)
        if num_buffered >= LINKS_AT_ONCE:
            edges = _contract_edges(buffer)
            carry_mask = edges[0] == buffer[-1][0, -1]
            yield {"node": edges[0, ~carry_mask], "root": edges[1, ~carry_mask]}
            buffer, num_buffered = [edges[:, carry_mask]], 0
    yield dict(zip(("node", "root"), _contract_edges(buffer), strict=True))


def _contract_edges(edges: list[np.ndarray]) -> np.ndarray:
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[component_roots(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes[roots != nodes], roots[roots != nodes]])
