"""Approximate vector search using an inverted file (IVF) index.

Queries and items are DataFrames with a unique key and ``features``. For n items, about sqrt(n) are
sampled as centroids, and each item is assigned to the inverted list of its nearest centroid. A
query probes the lists with the highest estimated score, based on their mean and variance, so it
scores about ``probes`` * sqrt(n) items.

The all-items nearest-neighbour search uses spatial partitioning instead. The vector space is split
into cells of bounded size. Each cell also receives replicas of the items just outside its boundary
and builds its own inverted lists, so an item's neighbours are found in a single task and no
candidate pairs are shuffled.

Returned scores and distances are always exact; only candidate selection is approximate.
"""

import math
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    var_pop,
    xxhash64,
)

from tracklake.functions.arrays import constant_array
from tracklake.functions.cell_kernels import (
    find_cells_within_radius,
    build_partition_tree,
    find_nearest_in_cell,
)
from tracklake.functions.kernels import (
    top_k_columns,
    top_k_in_probed_lists,
    to_list_array,
    to_matrix,
)
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.top_k import RECOMMENDATION_COUNT, SHARD_ROWS
from tracklake.session import get_parallelism
from tracklake.sources.workspace import materialize

NUM_PROBES = 16

# List centroids and statistics are sent to every executor: about 20 MB at ten dimensions.
MAX_LISTS = 100_000

# A list's top score is estimated as this many standard deviations above its mean score.
_LIST_SCORE_STDDEVS = 2.5

_QUERIES_PER_TASK = 50_000

# An item is replicated to cells within this fraction of the distance to its k-th neighbour.
_BOUNDARY_FRACTION = 0.45

# Number of lists probed to estimate the distance to the k-th neighbour.
_COARSE_PROBES = 2

# Approximate rows per item, including boundary replicas, used to size the cells.
_ROWS_PER_ITEM = 3

# Items sampled per cell to choose the split points. All items are then assigned to cells.
_SAMPLES_PER_CELL = 128

# A broadcast hash table of this many hashes takes about 32 MB on each executor.
_MAX_BROADCAST_DUPLICATE_GROUPS = 1_000_000


def approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = RECOMMENDATION_COUNT,
    *,
    probes: int = NUM_PROBES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` by dot product: ``rank``, item key and ``score``.

    Args:
        probes: Number of lists probed per query. Higher values improve recall but cost more.
        shard_rows: Number of items a task holds at a time.
    """
    candidates = _search_shards(queries, items, k, probes, shard_rows)
    return _select_top_k(candidates, desc("figure"), k).withColumnRenamed(
        "figure", "score"
    )


def find_nearest_neighbours(
    items: DataFrame,
    neighbour_key: str,
    k: int = RECOMMENDATION_COUNT,
    *,
    probes: int = NUM_PROBES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each item, excluding itself.

    The result has the item key, ``rank``, a column named by ``neighbour_key`` and ``distance``.

    ``items`` is scanned several times, so it should be materialized. Best suited to low-dimensional
    vectors: with more dimensions, more items lie near a cell boundary.
    """
    key = items.columns[0]
    digest = xxhash64("features")
    hash_counts = items.groupBy(digest.alias("_crowd")).count()
    hot_keys = materialize(hash_counts.filter(col("count") > k + 1).select("_crowd"))
    num_hot = hot_keys.count()
    if not num_hot:
        return _search_cells(items, neighbour_key, k, probes, shard_rows)

    # Identical vectors cannot be split across cells. Search only the first k + 1 of each group,
    # and use the first k as the neighbours of the remaining duplicates.
    hot_keys = hot_keys.hint(
        "broadcast" if num_hot <= _MAX_BROADCAST_DUPLICATE_GROUPS else "merge"
    )
    hot, normal = (
        items.join(hot_keys, digest == col("_crowd"), how) for how in ("semi", "anti")
    )
    capped = _limit_duplicate_vectors(hot, k + 1)
    first_keys = capped.groupBy("features").agg(
        sort_array(collect_list(key)).alias("_firsts")
    )
    excess = hot.join(materialize(first_keys), "features")
    excess = excess.filter(~array_contains("_firsts", col(key)))
    excess = excess.select(
        key, posexplode(F.slice("_firsts", 1, k)).alias("_place", neighbour_key)
    )
    neighbours = _search_cells(
        normal.union(capped), neighbour_key, k, probes, shard_rows
    )
    return neighbours.union(
        excess.select(key, col("_place") + 1, neighbour_key, lit(0.0))
    )


def _search_cells(
    items: DataFrame, neighbour_key: str, k: int, probes: int, shard_rows: int
) -> DataFrame:
    """Search each item's primary cell. If all items fit in one cell, replicate it once per core."""
    spark, (key, key_type), num_items = (
        items.sparkSession,
        items.dtypes[0],
        items.count(),
    )
    if num_items > shard_rows:
        num_cells = math.ceil(_ROWS_PER_ITEM * num_items / shard_rows)
        assigned = _assign_cells(items, num_items, num_cells, k)
    else:
        num_cells = spark.sparkContext.defaultParallelism
        assigned = items.withColumn(
            "cell", explode(sequence(lit(0), lit(num_cells - 1)))
        )
        assigned = assigned.withColumn(
            "is_own", pmod(F.hash(key), num_cells) == col("cell")
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(key)
        vectors = to_matrix(cell["features"])
        hashes = cell["draw"].to_numpy()
        keys = cell[key]
        query_rows = np.flatnonzero(cell["is_own"].to_numpy())
        empty = query_rows[:0], np.zeros(0, np.int32), query_rows[:0], np.zeros(0)
        batches = [
            empty,
            *find_nearest_in_cell(vectors, hashes, query_rows, k, max(probes, k + 1)),
        ]
        column_names = [key, "rank", neighbour_key, "distance"]
        return pa.concat_tables(
            pa.table(
                [keys.take(query_idx), rank, keys.take(neighbour_idx), distance],
                column_names,
            )
            for query_idx, rank, neighbour_idx, distance in batches
        )

    schema = f"{key} {key_type}, rank int, {neighbour_key} {key_type}, distance double"
    return _group_by_cell(assigned, num_cells).applyInArrow(search_cell, schema)


def _assign_cells(
    items: DataFrame, num_items: int, num_cells: int, k: int
) -> DataFrame:
    """Assign each item to its primary ``cell`` (``is_own``) and replicate it to nearby cells."""
    key, key_type = items.dtypes[0]
    sample_size = num_cells * max(_SAMPLES_PER_CELL, 4 * k)
    sample = (
        items.filter(pmod(xxhash64(key), lit(num_items)) < sample_size)
        .toArrow()
        .sort_by(key)
    )
    tree = build_partition_tree(to_matrix(sample["features"]), num_cells, k + 1)

    @arrow_udf("int")
    def find_primary_cell(vectors: pa.Array) -> pa.Array:
        rows, cell_ids = find_cells_within_radius(
            tree, to_matrix(vectors), np.zeros(len(vectors))
        )
        return pa.array(cell_ids[np.argsort(rows)])

    def replicate_boundary_items(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(key)
        vectors = to_matrix(cell["features"])
        hashes = cell["draw"].to_numpy()
        all_rows = np.arange(len(cell))
        radii = np.zeros(len(cell))
        for idx, _, _, dist in find_nearest_in_cell(
            vectors, hashes, all_rows, k, _COARSE_PROBES
        ):
            np.maximum.at(radii, idx, _BOUNDARY_FRACTION * dist)
        rows, cell_ids = find_cells_within_radius(tree, vectors, radii)
        columns = {key: cell[key].take(rows), "features": to_list_array(vectors[rows])}
        return pa.table(
            columns | {"cell": cell_ids, "is_own": cell_ids == cell["cell"][0].as_py()}
        )

    by_cell = _group_by_cell(
        items.withColumn("cell", find_primary_cell("features")), num_cells
    )
    schema = f"{key} {key_type}, features array<double>, cell int, is_own boolean"
    return by_cell.applyInArrow(replicate_boundary_items, schema)


def _group_by_cell(items: DataFrame, num_cells: int) -> GroupedData:
    """Group items into one task per cell, adding a pseudorandom key hash as ``draw``."""
    partitioned = items.repartitionById(num_cells, "cell")
    return partitioned.withColumn("draw", xxhash64(items.columns[0])).groupBy("cell")


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` items per vector to limit list skew; the rest cannot be in a result."""
    row_num = row_number().over(
        Window.partitionBy("features").orderBy(items.columns[0])
    )
    return materialize(
        items.withColumn("place", row_num).filter(f"place <= {k}").drop("place")
    )


def _select_top_k(scored: DataFrame, order_by: Column, k: int) -> DataFrame:
    query_key, item_key, score = scored.columns
    rank = row_number().over(Window.partitionBy(query_key).orderBy(order_by, item_key))
    return scored.select(query_key, rank.alias("rank"), item_key, score).filter(
        col("rank") <= k
    )


def _search_shards(
    queries: DataFrame, items: DataFrame, k: int, probes: int, shard_rows: int
) -> DataFrame:
    """Return each query's top ``k`` per probed shard: query key, item key and score (``figure``).

    Lists are assigned to shards round-robin. Each shard is replicated in proportion to its query
    count, and ``lane`` identifies the replica.
    """
    spark = queries.sparkSession
    query_key = queries.columns[0]
    item_key = items.columns[0]
    schema = (
        f"{' '.join(queries.dtypes[0])}, {' '.join(items.dtypes[0])}, figure double"
    )
    candidates = _limit_duplicate_vectors(items, k)
    num_items = candidates.count()
    if not num_items:
        return create_small_dataframe(spark, [], schema)
    indexed = _assign_lists(candidates, num_items)
    num_shards = math.ceil(num_items / shard_rows)

    probe_ids = _build_probe_selector(indexed, max(probes, k))("features")
    with_probes = queries.repartition(get_parallelism(spark), query_key).withColumn(
        "lists", probe_ids
    )
    shard_ids = array_distinct(transform("lists", lambda list_id: list_id % num_shards))
    routed = materialize(with_probes.withColumn("shard", explode(shard_ids)))
    query_counts = dict(routed.groupBy("shard").count().collect())
    task_size = min(
        sum(query_counts.values()) // get_parallelism(spark) + 1, _QUERIES_PER_TASK
    )
    replica_counts = [
        math.ceil(query_counts.get(i, 0) / task_size) for i in range(num_shards)
    ]
    end_id = constant_array(list(accumulate(replica_counts)), "int")[col("shard")]
    num_replicas = constant_array(replica_counts, "int")[col("shard")]

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx = np.arange(0)
        item_idx = np.arange(0)
        scores = np.zeros(0)
        shard = shard.sort_by([("list", "ascending"), (item_key, "ascending")])
        if len(batch):
            query_vecs = to_matrix(batch["features"])
            item_vecs = to_matrix(shard["features"])
            lists = to_matrix(batch["lists"])
            bias = np.zeros(len(item_vecs))
            query_idx, item_idx = top_k_in_probed_lists(
                query_vecs, lists, item_vecs, bias, shard["list"].to_numpy(), k
            )
            scores = np.cumsum(query_vecs[query_idx] * item_vecs[item_idx], axis=1)[
                :, -1
            ]
        keys = {
            query_key: batch[query_key].take(query_idx),
            item_key: shard[item_key].take(item_idx),
        }
        return pa.table(keys | {"figure": scores})

    salted_queries = routed.withColumn(
        "lane", end_id - 1 - pmod(F.hash(query_key), num_replicas)
    )
    replicas = indexed.withColumn("shard", col("list") % num_shards).filter(
        num_replicas > 0
    )
    replicas = replicas.withColumn(
        "lane", explode(sequence(end_id - num_replicas, end_id - 1))
    )
    query_groups, replicas = (
        df.repartitionById(max(sum(replica_counts), 1), "lane").groupBy("lane")
        for df in (salted_queries, replicas)
    )
    return query_groups.cogroup(replicas).applyInArrow(search_shard, schema)


def _assign_lists(items: DataFrame, num_items: int) -> DataFrame:
    """Add ``list``, the ID of the inverted list with the nearest centroid."""
    num_lists = min(math.isqrt(num_items), MAX_LISTS)
    key = items.columns[0]
    hash_bucket = pmod(xxhash64(key), lit(num_items))
    sample = (
        items.filter(hash_bucket < 2 * num_lists + 50)
        .sort(hash_bucket, key)
        .limit(num_lists)
    )
    centroids = to_matrix(sample.toArrow()["features"])
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    find_nearest = _build_top_k_selector(
        lambda x: x @ centroids.T - half_sq_norms, np.arange(len(centroids)), 1
    )
    partitioned = items.repartition(get_parallelism(items.sparkSession), key)
    return materialize(partitioned.withColumn("list", find_nearest("features")[0]))


def _build_probe_selector(indexed: DataFrame, probes: int) -> Callable[..., Column]:
    """Build a UDF that maps a query vector to the IDs of the lists to probe."""
    values = indexed.select("list", posexplode("features").alias("axis", "value"))
    stats = values.groupBy("list", "axis").agg(avg("value"), var_pop("value")).toArrow()
    stats = stats.sort_by([("list", "ascending"), ("axis", "ascending")])
    list_ids = np.unique(stats["list"])
    means, variances = (
        stats[i].to_numpy().reshape(len(list_ids), -1).T for i in (2, 3)
    )

    def estimate_top_scores(queries: np.ndarray) -> np.ndarray:
        return queries @ means + _LIST_SCORE_STDDEVS * np.sqrt(queries**2 @ variances)

    return _build_top_k_selector(estimate_top_scores, list_ids, probes)


def _build_top_k_selector(
    score_fn: Callable[[np.ndarray], np.ndarray], list_ids: np.ndarray, k: int
) -> Callable[..., Column]:
    @arrow_udf("array<int>")
    def select_lists(vectors: pa.Array) -> pa.Array:
        indices, _ = top_k_columns(to_matrix(vectors), score_fn, len(list_ids), k)
        return to_list_array(np.sort(list_ids[indices]).astype(np.int32))

    return select_lists
