import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.helpers import settings
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_corpus_df
from tracklake.llm.sharding import assign_shards, jump_hash, write_shards

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_vectorized_jump_hash_matches_scalar_reference():
    assert jump_hash(np.array([256]), 1024).tolist() == [520]
    for num_shards in (1, 24, 100_000):
        expected = [reference_jump_hash(key, num_shards) for key in KEYS[:500].tolist()]
        assert jump_hash(KEYS[:500], num_shards).tolist() == expected


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert set(after[before != after]) == {24}
    assert np.abs(np.bincount(after) * 25 / len(KEYS) - 1).max() < 0.1


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    texts = EDGE_CASE_TEXTS * 30
    assert collect_by_id(
        assign_shards(create_corpus_df(spark, texts, 1), 5)
    ) == collect_by_id(assign_shards(create_corpus_df(spark, texts, 7), 5))


def test_hot_key_maps_to_one_shard_and_duplicate_or_null_ids_get_slots(spark):
    docs_df = spark.range(3000).select(
        nullif(col("id") % 2900, lit(7)).alias("doc_id"),
        when(col("id") % 3 > 0, col("id")).alias("host"),
    )
    rows = assign_shards(docs_df, 4, key="host").collect()
    assert_contiguous_slots(rows)
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert len({row.shard for row in rows if row.host is None}) == 1


@pytest.mark.parametrize("key", ["doc_id", "host"])
def test_slot_assignment_is_parallel_and_deterministic_under_skew(spark, key):
    remainder = col("id") % 3
    docs_df = spark.range(30_000).select(
        when(remainder == 0, col("id")).when(remainder == 1, -1).alias("doc_id"),
        when(remainder == 0, col("id") % 2).alias("host"),
    )

    def collect_assignments(num_partitions):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, shuffle_conf):
            sharded_df = assign_shards(docs_df, 500, key)
            return sharded_df.withColumn("task", spark_partition_id()).collect()

    rows = collect_assignments(64)
    assert_contiguous_slots(rows)
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 12
    assert {row[:4] for row in rows} == {row[:4] for row in collect_assignments(2)}


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(create_corpus_df(spark, EDGE_CASE_TEXTS), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    loaded_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert collect_by_id(loaded_df) == collect_by_id(sharded_df)
