"""Tests for nearest-neighbour search over vectors that span multiple partition tree cells."""

import numpy as np

from tracklake.functions.cell_kernels import (
    find_cells_within_radius,
    build_partition_tree,
)
from tracklake.operators.frames import create_small_dataframe
from tracklake.operators.neighbours import find_nearest_neighbours


def test_finds_neighbours_across_cells_without_shuffling_pairs(spark, capsys):
    vectors = np.random.default_rng(3).exponential(size=(6000, 9))
    vectors[:40], vectors[-1] = vectors[0], 1000
    items_df = create_small_dataframe(
        spark, list(enumerate(vectors)), "item bigint, features array<double>"
    )
    result_df = find_nearest_neighbours(items_df, "other", shard_rows=1500)
    result_df.explain()
    assert "Window" not in capsys.readouterr().out

    result_pdf = result_df.toPandas().sort_values(["item", "rank"])
    assert result_pdf["rank"].tolist() == list(range(1, 11)) * len(vectors)
    assert (
        not result_pdf.duplicated(["item", "other"]).any()
        and (result_pdf.item != result_pdf.other).all()
    )
    expected_distances = np.linalg.norm(
        vectors[result_pdf.item] - vectors[result_pdf.other], axis=1
    )
    assert np.allclose(result_pdf.distance, expected_distances)
    distances = result_pdf.distance.to_numpy().reshape(-1, 10)
    exact_kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[10] for vector in vectors
    ]
    assert (np.diff(distances) >= 0).all() and (
        distances.T <= np.add(exact_kth_distances, 1e-9)
    ).mean() >= 0.95
    assert result_pdf.other[result_pdf.item == 39].tolist() == list(range(10))


def test_each_vector_maps_to_one_cell_and_cells_meet_minimum_size():
    vectors = np.random.default_rng(4).integers(0, 3, (500, 4)).astype(float)
    rows, cells = find_cells_within_radius(
        build_partition_tree(vectors, 64, 11), vectors, np.zeros(len(vectors))
    )
    assert sorted(rows) == list(range(len(vectors)))
    cell_sizes = np.unique(cells, return_counts=True)[1]
    assert len(cell_sizes) > 8 and cell_sizes.min() >= 11
