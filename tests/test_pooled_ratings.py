"""Tests comparing the recommender fitted on pooled items with ALS fitted on all items."""

import numpy as np
from pyspark.sql.functions import col, sqrt

from tracklake.models import recommender
from tracklake.operators.frames import create_small_dataframe


def test_two_pooled_items_per_user_reproduce_full_als_factors(spark, monkeypatch):
    rng = np.random.default_rng(7)
    counts = rng.integers(1, 9, (20, 30))
    ratings = rng.uniform(-1, 5, (20, 30))
    ratings[0], ratings[1], ratings[2], ratings[3, :5] = 0, -np.abs(ratings[1]), 2.5, 0
    weights = counts / counts.mean(axis=1, keepdims=True)
    rows = [
        (
            30 * idx[0] + idx[1],
            idx[0],
            counts[idx],
            ratings[idx],
            ratings[idx],
            0.0,
            weights[idx],
        )
        for idx in np.ndindex(counts.shape)
    ]
    items_df = create_small_dataframe(spark, rows, recommender.ITEM_RATINGS_SCHEMA)
    original_factorize = recommender._factorize
    input_sizes = []

    def spy_factorize(ratings_df, row_count):
        input_sizes.append(ratings_df.count())
        return original_factorize(ratings_df, row_count)

    def to_matrix(factors_df):
        return np.array([row.features for row in sorted(factors_df.collect())])

    monkeypatch.setattr(recommender, "_factorize", spy_factorize)
    pooled_model = recommender.fit_on_popularity(items_df)
    assert input_sizes[0] <= 2 * len(counts)
    scaled_df = items_df.select(
        "user_id", "item_id_int", col("rating") * sqrt("weight")
    )
    full_model = original_factorize(scaled_df, len(rows))
    assert np.allclose(
        to_matrix(pooled_model.users), to_matrix(full_model.userFactors), atol=1e-4
    )
    unscaled_factors = to_matrix(full_model.itemFactors) / np.sqrt(weights).reshape(
        -1, 1
    )
    assert np.allclose(to_matrix(pooled_model.items), unscaled_factors, atol=1e-4)
