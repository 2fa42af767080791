"""Tests for computing all users' recommendations without sorting or shuffling the full catalogue."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows
from tests.test_top_k import brute_force_top_k, create_vector_dfs
from tracklake.functions.arrays import dot
from tracklake.operators import top_k as search
from tracklake.operators.frames import create_small_dataframe


@pytest.mark.parametrize(
    ("query", "most_sorted"), [([1.0, 0.0], 0), ([0.0, 1.0], 1500)]
)
def test_low_norm_items_are_pruned_before_sorting(
    spark, monkeypatch, query, most_sorted
):
    items = {f"long{i}": [100.0 + i, 0.0] for i in range(2500)}
    items |= {f"aside{i}": [0.0, 10.0 + i] for i in range(20)}
    items |= {f"short{i}": [1.0, i / 8192] for i in range(8000)}
    queries = {1: query, 2: [0.0, 0.0]}
    sort_sizes = []
    original_number_rows = search.number_rows

    def spy_number_rows(df, *args, **kwargs):
        sort_sizes.append(df.count())
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(search, "number_rows", spy_number_rows)
    results = search.top_k(
        *create_vector_dfs(spark, queries, items), shard_rows=2000
    ).collect()
    assert_same_rows(results, brute_force_top_k(queries, items, 10))
    assert sum(sort_sizes) <= most_sorted


def test_equal_norm_items_do_not_exceed_broadcast_shard_limit(spark, monkeypatch):
    items = {f"t{i}": [[3.0, 4.0], [4.0, 3.0], [0.0, 5.0]][i % 3] for i in range(6000)}
    queries = {1: [1.0, 0.0], 2: [1.0, 1.0]}
    shard_sizes = []
    original_within = search._TopKSearch.within

    def spy_within(self, shard_df):
        shard_sizes.append(shard_df.count())
        return original_within(self, shard_df)

    monkeypatch.setattr(search._TopKSearch, "within", spy_within)
    results = search.top_k(
        *create_vector_dfs(spark, queries, items), shard_rows=2000
    ).collect()
    assert_same_rows(results, brute_force_top_k(queries, items, 10))
    assert 1000 < shard_sizes[0] <= 2000


def test_unrolled_dot_product_matches_generic_for_any_vector_size(spark):
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=(2, size)).tolist() for size in (0, 2, 3, 3, 3, 4)]
    rows += [([1.0, 2.0, 3.0], other) for other in (None, [1.0], [1.0, None, 2.0])]
    pairs_df = create_small_dataframe(
        spark, rows, "one array<float>, other array<float>"
    )
    products_df = pairs_df.select(
        *(dot(col("one"), col("other"), size) for size in (0, 3))
    )
    assert all(generic == unrolled for generic, unrolled in products_df.collect())
