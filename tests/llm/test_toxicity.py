"""Tests for toxicity scoring. Nonsense words are used in place of real toxic terms."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    random_words,
)
from tracklake.llm.kernels.arrays import lengths_to_offsets
from tracklake.llm.kernels.block_max import BlockMaxIndex, SparseRows
from tracklake.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tracklake.operators.frames import create_small_dataframe

TOXIC_WORDS = ["grumpf", "snarkle", "blorpish", "zungle"]


def to_sparse(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    )


def to_dense(vectors, num_features):
    return np.array(
        [np.bincount(*vectors[row], num_features) for row in range(len(vectors))]
    )


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def texts():
    """Return random texts, every fifth containing toxic words, followed by the edge cases."""
    rng = random.Random(0)
    words = (
        random_words(i, 60, 3000) + rng.sample(TOXIC_WORDS, 2 * (i % 5 == 0))
        for i in range(500)
    )
    return [*map(" ".join, words), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (5, 0), (301, None), (302, 7), (None, 1), (10**9, 1)]
    return fit_toxicity(
        create_corpus_df(spark, texts),
        create_labels_df(spark, labels),
        examples_per_label=100,
    )


def test_block_max_index_matches_brute_force_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (4000, 400)) * (rng.random((4000, 400)) < 0.004) / 4
    index = BlockMaxIndex(to_sparse(matrix), 400)
    scored_blocks = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[-1]) or original_score(*args),
    )
    for query in matrix[:200]:
        dot_products = matrix @ query
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:3]
            if dot_products[row]
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 3)
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )
    assert len(scored_blocks) < 200 * index.blocks / 4


def test_classifies_held_out_texts_with_nearest_neighbour_evidence(spark, texts, model):
    scores = collect_by_id(with_toxicity(create_corpus_df(spark, texts), model))
    assert model.examples.sum() <= 200
    vectors = to_dense(model.space.vectors(pa.array(texts)), len(model.space.idf))
    for doc_id in range(300, 500):
        row, is_toxic = scores[doc_id], doc_id % 5 == 0
        assert abs(row.toxicity - is_toxic) < 0.1
        assert row.evidence[0].toxic == is_toxic
        cosines = vectors @ vectors[doc_id]
        assert row.evidence[0].cosine == pytest.approx(cosines[model.doc_ids].max())
        assert row.evidence[0].cosine == pytest.approx(cosines[row.evidence[0].doc_id])

    assert [scores[doc_id][2:] for doc_id in (500, 501, 502)] == [(0.0, [])] * 3
    non_toxic_docs = collect_by_id(drop_toxic(create_corpus_df(spark, texts), model))
    assert non_toxic_docs.keys() == {
        key for key, row in scores.items() if row.toxicity < 0.3
    }


def test_idf_is_computed_over_full_corpus(texts, model):
    doc_freq = sum("zungle" in (text or "") for text in texts)
    assert np.isclose(
        model.space.idf, 1 + math.log((1 + len(texts)) / (1 + doc_freq))
    ).any()


@pytest.mark.parametrize("labels", [[(0, 1), (2, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_yield_zero_toxicity(spark, labels):
    docs_df = create_corpus_df(spark, ["grumpf", "kind words", None])
    model = fit_toxicity(docs_df, create_labels_df(spark, labels))
    assert {row.toxicity for row in with_toxicity(docs_df, model).collect()} == {0.0}
