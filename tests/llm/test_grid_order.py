import numpy as np
import pytest

from tests.llm.corpora import components
from tracklake.llm.kernels.grid_order import Grid, to_unit_vectors


@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.999])
@pytest.mark.parametrize(
    "left, right", [(range(900), range(900)), (range(400), range(400, 900))]
)
def test_grid_join_matches_brute_force_cosine(monkeypatch, threshold, left, right):
    monkeypatch.setattr("tracklake.llm.kernels.grid_order._LEAF_ROWS", 40)
    rng = np.random.default_rng(0)
    noise_scales = np.repeat([5, 0.2, 0.005, 0.2, 0.03, 5], 150)[:, None]
    unit_vectors = to_unit_vectors(1 + noise_scales * rng.normal(size=(900, 48)), 48)
    copy_counts = rng.integers(1, 5, 900)
    similar_pairs = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    ).tolist()
    edges = [(src, dst) for src, dst in similar_pairs if src in left and dst in right]
    endpoints = np.array(edges)
    roots = components(range(900), edges)

    result = Grid(np.eye(48), threshold).join(unit_vectors, copy_counts, left, right)
    assert (
        result[0]
        == np.bincount(endpoints.ravel(), copy_counts[endpoints[:, ::-1].ravel()], 900)
    ).all()
    assert result[1].tolist() == [roots[row] for row in range(900)]


@pytest.mark.parametrize("excess", [1e-12, -1e-12])
def test_pairs_near_threshold_are_unaffected_by_float32_rounding(excess):
    grid = Grid(np.eye(6), 0.95)
    for angle in np.linspace(0, 6, 200):
        angles = np.array([angle, angle + np.arccos(0.95 + excess)])
        unit_vectors = np.zeros((2, 6))
        unit_vectors[:, 0], unit_vectors[:, 1] = np.cos(angles), np.sin(angles)
        degrees, _ = grid.join(
            unit_vectors, np.ones(2, dtype=np.int64), range(1), range(1, 2)
        )
        assert degrees.tolist() == [excess > 0] * 2


def test_dense_cluster_is_counted_without_pairwise_comparison(monkeypatch):
    monkeypatch.delattr("tracklake.llm.kernels.grid_order._Links.add_similar")
    unit_vectors = to_unit_vectors(
        1 + np.random.default_rng(0).normal(size=(20_000, 64)) / 20, 64
    )
    rows = range(len(unit_vectors))
    degrees, roots = Grid(np.eye(64), 0.95).join(
        unit_vectors, np.ones(len(rows), np.int64), rows, rows
    )
    assert set(degrees) == {len(rows) - 1} and set(roots) == {0}
