"""Exact top-k search by dot product, without a cross join of queries and items.

Queries and items are DataFrames with two columns: a unique key and ``features``. The result has the
query key, one-based ``rank``, the item key and ``score``. Ties are broken by ascending item key.

A score is bounded by the product of the two vector norms, so only a fixed-size head shard of the
highest-norm items is broadcast. A query's k-th score in that shard gives the minimum norm an item
needs to enter its top k. Remaining items that meet any query's threshold are split into tail shards
by descending norm, and each query is shuffled only to the shards that meet its own threshold. All
other items are pruned without being sorted or shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tracklake.functions.arrays import count_below, norm
from tracklake.functions.kernels import ROUNDING_TOLERANCE, top_k_items, to_matrix
from tracklake.operators.positions import number_rows
from tracklake.session import get_parallelism
from tracklake.sources.workspace import materialize

# Number of tracks recommended per service response.
RECOMMENDATION_COUNT = 10

# About 16 MB of ten-dimensional vectors and their keys.
SHARD_ROWS = 250_000

# The head shard's boundary is estimated from a sample, with headroom of seven standard errors.
_SAMPLES_PER_SHARD = 1_000
_FIRST_SHARD_FILL = 0.8


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = RECOMMENDATION_COUNT,
    *,
    excluded: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the exact top ``k`` items per query, or all eligible items if there are fewer.

    Args:
        excluded: Pairs of query key and item key to exclude from the ranking.
        shard_rows: Number of items, and approximate number of queries, a task holds at a time.
    """
    search = _TopKSearch(queries, items, excluded, k, max(shard_rows, k))
    if items.count() <= search.shard_rows:
        return search.within(items)
    return search.across_shards()


@dataclass(frozen=True)
class _TopKSearch:
    queries: DataFrame
    items: DataFrame
    excluded: DataFrame | None
    k: int
    shard_rows: int

    @property
    def query_key(self) -> str:
        return self.queries.columns[0]

    @property
    def item_key(self) -> str:
        return self.items.columns[0]

    @property
    def result_schema(self) -> str:
        query_field, item_field = (
            " ".join(df.dtypes[0]) for df in (self.queries, self.items)
        )
        return f"{query_field}, rank int, {item_field}, score double"

    def within(self, shard: DataFrame) -> DataFrame:
        """Broadcast and search a ``shard`` of at most ``shard_rows`` items."""
        spark = self.queries.sparkSession
        queries = self._with_bans(self.queries, shard.select(self.item_key))
        broadcast_shard = spark.sparkContext.broadcast(
            shard.toArrow().sort_by(self.item_key)
        )
        rank_shard = self._ranker()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from rank_shard(
                    pa.table(batch), broadcast_shard.value
                ).to_batches()

        # Queries are small but compute-heavy, so size-based partitioning would give too few tasks.
        # Unlike round-robin, hash partitioning is stable if a retry reorders the exclusion lists.
        partitioned = queries.repartition(
            get_parallelism(spark), xxhash64(self.query_key)
        )
        return partitioned.mapInArrow(search_batches, self.result_schema)

    def across_shards(self) -> DataFrame:
        """Search the head shard, then the tail shards that could improve each query's results."""
        item_key = col(self.item_key)
        item_norm = col("length")
        lowest_keys = [
            row[0] for row in self.items.select(item_key).sort(item_key).take(self.k)
        ]
        num_dims = self.items.select(size("features")).first()[0] or 0
        with_norms = self.items.withColumn("length", norm(col("features"), num_dims))

        # Sort the lowest keys first for zero-vector queries. The hash breaks ties on equal norms.
        priority = when(item_key.isin(lowest_keys), -math.inf).otherwise(-item_norm)
        sort_key = struct(priority.alias("order"), xxhash64(item_key).alias("hash"))
        bound = self._end_of_head(with_norms.select(sort_key.alias("place")))
        in_head = sort_key <= struct(*map(lit, bound)).cast(
            "struct<order: double, hash: bigint>"
        )
        head_hits = materialize(
            self.within(with_norms.filter(in_head).select(*self.items.columns))
        )

        pending = self._unsettled(head_hits, lowest_keys, -lit(bound.order))
        min_norm = pending.agg(F.min("needed")).first()[0]
        if min_norm is None:
            return head_hits
        tail = self._cut_shards(with_norms.filter((item_norm >= min_norm) & ~in_head))
        tail_hits = self._visit(self._with_reach(pending, tail), tail)
        window = Window.partitionBy(self.query_key).orderBy(desc("score"), item_key)
        merged = head_hits.unionByName(tail_hits).withColumn(
            "rank", row_number().over(window)
        )
        return merged.filter(col("rank") <= self.k)

    def _end_of_head(self, sort_keys: DataFrame) -> Row:
        """Estimate the head shard's last sort key. Sampling only affects load balancing."""
        step = max(1, self.shard_rows // _SAMPLES_PER_SHARD)
        sample = sort_keys.filter(col("place.hash") % step == 0)
        head_sample = sample.sort("place").take(
            int(_FIRST_SHARD_FILL * self.shard_rows / step)
        )
        bounds = [
            row.place for row in head_sample if row.place.order not in (None, -math.inf)
        ]
        return bounds[-1] if bounds else Row(order=-math.inf, hash=2**63 - 1)

    def _unsettled(
        self, first: DataFrame, lowest_keys: list, max_tail_norm: Column
    ) -> DataFrame:
        """Return queries that tail items could improve, with the norm threshold as ``needed``."""
        # Avoid a broadcast join: there is one row per query, regardless of Spark's size estimate.
        kth_hits = first.filter(col("rank") == self.k).hint("merge")
        query_norm = norm(col("features"))
        norm_to_tie = try_divide(col("score"), query_norm) * (1 - ROUNDING_TOLERANCE)
        is_final = (query_norm == 0) & col(self.item_key).isin(lowest_keys)
        min_norm = when(is_final, None).otherwise(coalesce(norm_to_tie, lit(-math.inf)))
        joined = self.queries.join(kth_hits, self.query_key, "left").withColumn(
            "needed", min_norm
        )
        pending = joined.filter(col("needed") <= max_tail_norm)
        return materialize(pending.select(*self.queries.columns, "needed"))

    def _cut_shards(self, items: DataFrame) -> DataFrame:
        """Add a one-based ``shard`` ID in order of descending norm (``length``)."""
        sort_key = -col("length")
        item_key = col(self.item_key)
        numbered = number_rows(
            materialize(items), sort_key, spread_ties_by=item_key
        ).rows
        shard = call_function("div", "position", lit(self.shard_rows)).cast("int") + 1
        return materialize(numbered.withColumn("shard", shard).drop("position"))

    def _with_reach(self, pending: DataFrame, tail: DataFrame) -> DataFrame:
        """Return queries that need tail shards, with the last shard ID to search as ``reach``."""
        max_norms = sorted(
            row[1] for row in tail.groupBy("shard").max("length").collect()
        )
        last_shard = len(max_norms) - count_below(max_norms, col("needed"))
        tail_queries = pending.withColumn("reach", last_shard).filter("reach > 0")
        return tail_queries.select(*self.queries.columns, "reach")

    def _visit(self, tail_queries: DataFrame, tail: DataFrame) -> DataFrame:
        """Return each query's top items from every tail shard up to its ``reach``.

        Each shard is replicated in proportion to its query count, and ``lane`` identifies the
        replica. Shards with no queries are skipped.
        """
        counts_by_last_shard = dict(tail_queries.groupBy("reach").count().collect())
        num_queries, replica_counts = 0, []
        for shard in range(max(counts_by_last_shard, default=0), -1, -1):
            num_queries += counts_by_last_shard.get(shard, 0)
            replica_counts.append(math.ceil(num_queries / self.shard_rows))
        num_replicas = get(lit(replica_counts[::-1]), col("shard"))

        routed = tail_queries.withColumn("shard", explode(sequence(lit(1), "reach")))
        routed = self._with_bans(routed, tail.select(self.item_key, "shard"))
        routed = routed.withColumn(
            "lane", pmod(xxhash64(self.query_key), num_replicas).cast("int")
        )
        replicas = tail.filter(num_replicas > 0).select(
            *self.items.columns,
            col("shard").alias("copy_of"),
            explode(sequence(lit(0), num_replicas - 1)).alias("lane"),
        )
        rank_shard = self._ranker()
        item_key = self.item_key

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            return rank_shard(queries, shard.sort_by(item_key))

        cogrouped = routed.groupBy("shard", "lane").cogroup(
            replicas.groupBy("copy_of", "lane")
        )
        return cogrouped.applyInArrow(search_shard, self.result_schema)

    def _with_bans(self, queries: DataFrame, shard_items: DataFrame) -> DataFrame:
        """Add ``banned``: each query's excluded items per shard, bounded by the shard size."""
        if self.excluded is None:
            return queries
        join_keys = [self.query_key, *shard_items.columns[1:]]
        exclusions = (
            self.excluded.select(self.query_key, self.item_key)
            .join(shard_items, self.item_key)
            .groupBy(*join_keys)
            .agg(collect_set(self.item_key).alias("banned"))
        )
        return queries.join(exclusions, join_keys, "left")

    def _ranker(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Build an executor-side function that ranks a key-sorted shard for a batch of queries."""
        query_key = self.query_key
        item_key = self.item_key
        k = self.k

        def rank_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            top_indices = np.empty((0, k), dtype=np.int64)
            scores = np.empty((0, k))
            if len(queries) and len(shard):
                excluded = np.empty(0, dtype=np.int64)
                if "banned" in queries.column_names:
                    lists = queries["banned"].combine_chunks()
                    item_idx = pc.index_in(
                        pc.list_flatten(lists), shard[item_key].combine_chunks()
                    )
                    excluded = (
                        pc.list_parent_indices(lists).to_numpy() * len(shard)
                        + item_idx.to_numpy()
                    )
                vectors = to_matrix(queries["features"]), to_matrix(shard["features"])
                top_indices, scores = top_k_items(*vectors, k, excluded)
            query_idx, rank_idx = np.nonzero(scores > -np.inf)
            return pa.table(
                {
                    query_key: queries[query_key].take(query_idx),
                    "rank": (rank_idx + 1).astype(np.int32),
                    item_key: shard[item_key].take(top_indices[query_idx, rank_idx]),
                    "score": scores[query_idx, rank_idx],
                }
            )

        return rank_shard
