import random
from collections import Counter
from itertools import chain, combinations, pairwise

import numpy as np
import pytest

from tests.helpers import INF, NAN, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_whitespace,
    collect_by_id,
    components,
    create_corpus_df,
    random_words,
)
from tracklake.llm.components import connected_components
from tracklake.llm.kernels.grid_order import Grid
from tracklake.llm.kernels.sketches import link_sets
from tracklake.llm.scratch import ScratchDir
from tracklake.llm.text_dedup import (
    DedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tracklake.llm.vector_dedup import find_candidate_block_pairs, find_similar_vectors
from tracklake.operators.frames import create_small_dataframe

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "15",
}


def shingles(text):
    words = tokenize_whitespace(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def make_near_duplicate_texts():
    """Build clusters spanning the similarity threshold, a transitive chain and shared boilerplate."""
    cluster = [
        apply_random_edits(random_words(1, 150), seed, seed % 8) for seed in range(150)
    ]
    overlapping_cluster = [
        apply_random_edits(random_words(1, 120) + random_words(2, 30), seed, seed % 3)
        for seed in range(40)
    ]
    long_docs = [
        apply_random_edits(random_words(3, 3000), seed, 20 * seed) for seed in range(8)
    ]
    chained_docs = [random_words(4, 900)[10 * i : 10 * i + 100] for i in range(60)]
    boilerplate = [
        random_words(5, 80) + random_words(100 + seed, seed) for seed in range(90)
    ]
    at_threshold = [
        random_words(6, 304),
        random_words(6, 404),
        random_words(7, 303),
        random_words(7, 404),
    ]
    short_docs = [random_words(8, count) for count in range(1, 10)]
    texts = [
        *cluster,
        *overlapping_cluster,
        *long_docs,
        *chained_docs,
        *boilerplate,
        *at_threshold,
        *short_docs,
    ]
    return random.Random(0).sample(
        [*map(" ".join, texts), *EDGE_CASE_TEXTS], len(texts) + len(EDGE_CASE_TEXTS)
    )


def expected_vector_groups(vectors):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= 0.95
    ]
    roots = components(vectors, edges)
    degrees = Counter(chain(*edges))
    return {
        vec_id: (vec_id, degrees[vec_id], roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in vectors
    }


def test_connected_components_handles_chains_hubs_and_duplicate_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("tracklake.llm.components.LINKS_AT_ONCE", 40)
    nodes = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(range(1000, 1200)),
        (2**62, 2**62),
        (5000, 5001),
    ] * 2
    edges += [(2**62, node) for node in nodes[300:]]
    expected = components({node for edge in edges for node in edge}, edges)
    edges_df = create_small_dataframe(
        spark, edges, "one bigint, other bigint"
    ).repartition(8)
    with settings(spark, MANY_TASKS_CONF), ScratchDir(spark, "test") as scratch:
        results = sorted(map(tuple, connected_components(edges_df, scratch).collect()))
    assert results == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "sizing", [DedupSettings(), DedupSettings(sketch_size=64, slice_shingles=6000)]
)
def test_text_clusters_match_brute_force_jaccard(spark, sizing):
    texts = make_near_duplicate_texts()
    shingle_sets = list(map(shingles, texts))
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = components(range(len(texts)), edges)
    expected = {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }
    assert (
        collect_by_id(find_near_duplicates(create_corpus_df(spark, texts), sizing))
        == expected
    )


def test_heavily_duplicated_row_appears_once_per_tile(spark, monkeypatch):
    def link_with_size_limit(shingle_sets, *args):
        if len(shingle_sets) > 2:
            raise MemoryError(f"A tile of {len(shingle_sets)} sets")
        return link_sets(shingle_sets, *args)

    monkeypatch.setattr("tracklake.llm.text_dedup.link_sets", link_with_size_limit)
    rows = [
        (1, " ".join(random_words(0, 50))),
        *[(2, " ".join(random_words(0, 52)))] * 2000,
    ]
    result_df = find_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert Counter(map(tuple, result_df.collect())) == {
        (1, 46, 1, True): 1,
        (2, 48, 1, False): 2000,
    }


def test_dissimilar_clusters_are_not_compared_across_slices(spark, monkeypatch):
    def link_within_slice(shingle_sets, clusters, num_probes, similarity):
        if num_probes < len(shingle_sets):
            raise RuntimeError("Members of different slices met")
        return link_sets(shingle_sets, clusters, num_probes, similarity)

    monkeypatch.setattr("tracklake.llm.text_dedup.link_sets", link_within_slice)
    # Two large clusters and many pairs, all sharing a passage that makes up 80% of each text.
    component_ids = [0] * 100 + [100] * 100 + [i - i % 2 for i in range(200, 260)]
    word_lists = (
        random_words(-1, 100) + random_words(root, 25) + [f"end{i}"]
        for i, root in enumerate(component_ids)
    )
    result_df = find_near_duplicates(
        create_corpus_df(spark, map(" ".join, word_lists)),
        DedupSettings(slice_shingles=9000),
    )
    assert [
        row.component_id for row in result_df.sort("doc_id").collect()
    ] == component_ids


def test_texts_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (4, "d"), (4, "d")]
    docs = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    results = find_near_duplicates(docs).sort("doc_id").collect()
    assert [row.component_id for row in results] == [1, 1, 1, 1, 4, 4, 4]
    assert sorted(drop_near_duplicates(docs).collect()) == [
        (1, "a"),
        (4, "c"),
        (4, "d"),
    ]


def test_keeps_one_row_per_duplicate_cluster(spark):
    rows = [
        (3, "A b"),
        (1, "a  B"),
        (1, "a  B"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    deduplicated = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert sorted(deduplicated, key=str) == sorted(
        rows[2:], key=lambda row: str(row[0])
    )


@pytest.mark.parametrize("block_values", [2**19, 200])
def test_vector_clusters_match_brute_force_cosine(spark, block_values):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(900, 6)) * [3, 2, 1, 1, 1, 1]
    dense_cluster = 1 + rng.normal(size=(250, 6)) / 8
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0] * 5 + [None],
        [1.0] * 5 + [NAN],
        [INF] * 6,
    ]
    edge_cases += [[1.0, 1.0], [2.0, 2.1], [1e-30] * 6]
    vectors = dict(
        enumerate(
            [
                *scattered.tolist(),
                *dense_cluster.tolist(),
                *[[-1.0] * 6] * 200,
                *edge_cases,
            ]
        )
    )
    vectors_df = create_small_dataframe(
        spark, list(vectors.items()), "vec_id bigint, embedding array<double>"
    )
    assert collect_by_id(
        find_similar_vectors(vectors_df, block_values=block_values)
    ) == expected_vector_groups(vectors)


def test_vectors_with_same_id_are_matched_independently(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (2, [0.0, 1.0]),
        (3, [0.1, 1.0]),
        (3, [0.1, 1.0]),
    ]
    result_df = find_similar_vectors(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 2, 2, True),
        *[(3, 2, 2, False)] * 2,
    ]
    assert sorted(result_df.collect()) == expected


def test_candidate_pairs_exclude_distant_blocks(spark):
    bounding_boxes = [(block, [block / 4], [block / 4 + 0.1]) for block in range(300)]
    blocks_df = create_small_dataframe(
        spark, bounding_boxes, "block bigint, low array<double>, high array<double>"
    )
    pairs = sorted(
        find_candidate_block_pairs(blocks_df, 299, Grid(np.eye(1), 0.95)).collect()
    )
    assert pairs == sorted(
        [*((block, block) for block in range(300)), *pairwise(range(300))]
    )
