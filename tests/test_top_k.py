"""Tests for top-k search and ALS fold-in against brute-force scoring and active-set enumeration."""

from itertools import product

import numpy as np
import pytest

from tests.helpers import assert_same_rows, connect_duckdb, settings
from tracklake.functions.kernels import top_k_items, solve_non_negative
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.neighbours import approximate_top_k, find_nearest_neighbours
from tracklake.operators.top_k import top_k
from tracklake.plans import recommendations
from tracklake.plans.inputs import load_stored_factors
from tracklake.plans.shared_sql import IMPUTED_TRACKS, LATEST_RATINGS
from tracklake.sources.tables import read_table


def random_vectors(rng, count, signed=False):
    """Generate random vectors with varying norms, including zero vectors and duplicates."""
    vectors = rng.normal(size=(count, 4)) * rng.lognormal(size=(count, 1))
    vectors[::11] = 0
    vectors[1::5] = vectors[1:2] * 3
    return (vectors if signed else np.abs(vectors)).astype(np.float32)


def create_vector_dfs(spark, queries, items):
    return (
        create_small_dataframe(
            spark, list(queries.items()), "user_id bigint, features array<float>"
        ),
        create_small_dataframe(
            spark, list(items.items()), "track_id string, features array<float>"
        ),
    )


def score(query, item):
    return float(np.cumsum(np.float64(query) * np.float64(item))[-1])


def brute_force_top_k(queries, items, k, excluded=frozenset()):
    for user_id, query in queries.items():
        candidates = [
            track_id for track_id in items if (user_id, track_id) not in excluded
        ]
        top_items = sorted(
            (-score(query, items[track_id]), track_id.encode())
            for track_id in candidates
        )[:k]
        yield from (
            (user_id, rank, id_bytes.decode(), -neg_score)
            for rank, (neg_score, id_bytes) in enumerate(top_items, start=1)
        )


@pytest.mark.parametrize("shard_rows", [16, 1000], ids=["sharded", "broadcast"])
@pytest.mark.parametrize("signed", [False, True], ids=["non_negative", "signed"])
def test_top_k_is_exact_with_ties_zeros_and_exclusions(spark, shard_rows, signed):
    rng = np.random.default_rng(6)
    queries = dict(enumerate(random_vectors(rng, 60, signed), start=2**40))
    track_ids = [f"{'aZé𝄞ￜ'[i % 5]}{i}" for i in range(150)]
    items = dict(zip(track_ids, random_vectors(rng, 150, signed), strict=True))
    exclusion_rates = dict(zip(queries, np.resize([0, 0.3, 0.98, 1], 60), strict=True))
    excluded_pairs = [
        pair
        for pair in product(queries, items)
        if rng.random() < exclusion_rates[pair[0]]
    ]
    excluded_df = create_small_dataframe(
        spark,
        [*excluded_pairs, *excluded_pairs, (2**40, "?")],
        "user_id bigint, track_id string",
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        unfiltered_rows = top_k(
            *create_vector_dfs(spark, queries, items), 5, shard_rows=shard_rows
        ).collect()
        filtered_df = top_k(
            *create_vector_dfs(spark, queries, items),
            5,
            excluded=excluded_df,
            shard_rows=shard_rows,
        )
        assert_same_rows(
            filtered_df.collect(),
            brute_force_top_k(queries, items, 5, set(excluded_pairs)),
        )
    assert_same_rows(unfiltered_rows, brute_force_top_k(queries, items, 5))


@pytest.mark.parametrize(
    ("query_count", "item_count"), [(3, 2), (3, 0), (0, 40), (3, 40)]
)
def test_top_k_handles_small_and_empty_inputs(spark, query_count, item_count):
    queries = {user_id: [1.0, 1.0] for user_id in range(query_count)}
    items = {f"t{i}": [2.0**i, 2.0**i] for i in range(item_count)}
    results = top_k(*create_vector_dfs(spark, queries, items), shard_rows=25).collect()
    assert_same_rows(results, brute_force_top_k(queries, items, 10))


def test_top_k_kernel_handles_inputs_larger_than_one_block():
    rng = np.random.default_rng(7)
    queries, items = (
        rng.integers(0, 9, (count, 3)).astype(float) for count in (2500, 7000)
    )
    top_indices, _ = top_k_items(queries, items, 10, np.empty(0, dtype=np.int64))
    assert (
        top_indices == np.argsort(-(queries @ items.T), axis=1, kind="stable")[:, :10]
    ).all()


def assert_approximate_top_k(results, queries, items):
    sorted_scores = np.sort(
        np.float64(list(queries.values())) @ np.float64(list(items.values())).T
    )
    score_thresholds = dict(zip(queries, sorted_scores[:, -10] - 1e-9, strict=True))
    assert sorted(row[:2] for row in results) == sorted(product(queries, range(1, 11)))
    assert all(
        row.score == score(queries[row.user_id], items[row.track_id]) for row in results
    )
    assert (
        np.mean([row.score >= score_thresholds[row.user_id] for row in results]) >= 0.9
    )


@pytest.mark.parametrize("same_length", [False, True])
def test_approximate_top_k_maintains_recall_regardless_of_vector_norms(
    spark, same_length
):
    rng = np.random.default_rng(8)
    vectors = rng.exponential(size=(20_000, 10))
    if same_length:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items = {f"t{i}": vector for i, vector in enumerate(np.float32(vectors))}
    queries = dict(enumerate(np.float32(rng.exponential(size=(1500, 10)))))
    queries[0] *= 0
    results = approximate_top_k(*create_vector_dfs(spark, queries, items)).collect()
    assert_approximate_top_k(results, queries, items)
    sharded_results = approximate_top_k(
        *create_vector_dfs(spark, queries, items), shard_rows=3000
    ).collect()
    assert_same_rows(
        (row[::3] for row in sharded_results), (row[::3] for row in results)
    )


@pytest.mark.parametrize("count", [0, 1, 4, 300])
def test_nearest_neighbours_include_duplicate_vectors_but_exclude_self(spark, count):
    _, items_df = create_vector_dfs(
        spark, {}, {f"t{i}": [float(i % 2), 0.0] for i in range(count)}
    )
    neighbours = find_nearest_neighbours(items_df, "other").collect()
    assert len({(row.track_id, row.other) for row in neighbours}) == count * min(
        count - 1, 10
    )
    assert all(
        row.track_id != row.other and row.distance <= (count < 30) for row in neighbours
    )
    assert len({row[:2] for row in neighbours if row.rank <= 10}) == len(neighbours)


def test_similar_sounding_tracks_meet_recall_threshold(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        tracks_pdf = conn.sql(
            f"WITH {IMPUTED_TRACKS} SELECT id, track_id, vector FROM filled"
        ).df()
    tracks_pdf["vector"] = list(
        np.stack(tracks_pdf.vector) / np.stack(tracks_pdf.vector).std(axis=0, ddof=1)
    )
    track_vectors = tracks_pdf.sort_values("id").groupby("track_id").vector.first()
    matrix = np.stack(track_vectors)
    result_df = recommendations.similar_sounding_tracks(spark, data_dir)
    hits = []
    for track_id, group in result_df.toPandas().sort_values("rank").groupby("track_id"):
        distances = np.linalg.norm(matrix - track_vectors[track_id], axis=1)
        neighbours = list(zip(group.distance, group.similar_track_id, strict=True))
        assert group["rank"].tolist() == list(range(1, 11)) and neighbours == sorted(
            set(neighbours)
        )
        assert np.allclose(
            group.distance,
            distances[track_vectors.index.get_indexer(group.similar_track_id)],
        )
        hits += list(group.distance <= np.sort(distances)[10] + 1e-9)
    assert len(hits) == 10 * len(track_vectors) and np.mean(hits) >= 0.95


def test_approximate_top_tracks_meet_recall_threshold_on_stored_factors(
    spark, data_dir
):
    queries, items = (dict(df.collect()) for df in load_stored_factors(spark, data_dir))
    assert_approximate_top_k(
        recommendations.approx_top_tracks(spark, data_dir).collect(), queries, items
    )


def test_non_negative_solver_finds_optimal_active_set():
    rng = np.random.default_rng(9)
    samples = rng.normal(size=(200, 3, 5))
    targets = rng.normal(size=(200, 5))
    matrices = samples.transpose(0, 2, 1) @ samples + 0.01 * np.eye(5)
    targets[0] = 0
    solutions = solve_non_negative(matrices, targets)
    for matrix, target, solution in zip(matrices, targets, solutions, strict=True):
        losses = []
        for free_indices in map(np.flatnonzero, product([0, 1], repeat=5)):
            values = np.linalg.solve(
                matrix[np.ix_(free_indices, free_indices)], target[free_indices]
            )
            if (values >= 0).all():
                losses.append(-values @ target[free_indices])
        assert (solution >= 0).all()
        assert solution @ matrix @ solution - 2 * target @ solution == pytest.approx(
            min(losses)
        )


def test_folded_in_factors_satisfy_kkt_conditions(spark, data_dir):
    statement = f"""
        WITH {LATEST_RATINGS}
        SELECT user_id, list(rating ORDER BY track_id), list(features ORDER BY track_id)
        FROM pairs JOIN item_factors USING (track_id) ANTI JOIN user_factors USING (user_id)
        GROUP BY user_id ORDER BY user_id
    """
    with connect_duckdb(data_dir) as conn:
        listeners = conn.sql(statement).fetchall()
    factor_rows = sorted(
        recommendations.fold_in_new_listeners(spark, data_dir).collect()
    )
    for row, (user_id, ratings, item_factors) in zip(
        factor_rows, listeners, strict=True
    ):
        x = np.array(row.features)
        penalty = 0.1 * len(ratings)
        residuals = np.array(item_factors) @ x - ratings
        gradient = residuals @ np.array(item_factors) + penalty * x
        assert (row.user_id, row.pair_count) == (user_id, len(ratings))
        assert row.loss == pytest.approx(residuals @ residuals + penalty * x @ x)
        assert np.minimum(x, gradient) == pytest.approx(np.zeros(10), abs=1e-6)


def test_recommends_top_unrated_tracks_to_new_listeners(spark, data_dir):
    user_factors_df = recommendations.fold_in_new_listeners(spark, data_dir).select(
        "user_id", "features"
    )
    items = dict(read_table(spark, data_dir, "item_factors").collect())
    rated_df = read_table(spark, data_dir, "listener_ratings").select(
        "user_id", "track_id"
    )
    expected = brute_force_top_k(
        dict(user_factors_df.collect()), items, 10, set(rated_df.collect())
    )
    result_df = recommendations.recommend_to_new_listeners(spark, data_dir)
    assert_same_rows(result_df.collect(), expected)
