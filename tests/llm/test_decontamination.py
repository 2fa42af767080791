import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    collect_by_id,
    create_corpus_df,
    get_physical_plan,
    random_words,
)
from tracklake.llm.decontamination import drop_contaminated, find_contamination
from tracklake.llm.kernels.words import ALPHANUMERIC, Words, split_words
from tracklake.llm.kernels.wu_manber import build_pattern_sets
from tracklake.operators.frames import create_small_dataframe

PASSAGE = random_words(-1, 30)
BENCHMARK_ITEMS = [
    *enumerate(
        " ".join(random_words(seed, length, 3))
        for seed, length in enumerate([5, 9, 10, 14, 40])
    ),
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, "-".join(PASSAGE[15:]).upper()),
    (11, "One!"),
    (12, "la " * 50),
    (None, "same words"),
    (13, None),
    (14, " ... "),
]
TEXTS = [
    *(
        " ".join(random_words(100 + seed, random.Random(seed).randrange(2000), 3))
        for seed in range(40)
    ),
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:18]),
    "before, " + "_".join(PASSAGE) + " and " + "\n".join(PASSAGE[:10]),
    *EDGE_CASE_TEXTS,
]


def expected_overlaps(text):
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_alphanumeric(item_text)
        length = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def tokenize(*texts):
    return split_words(pa.array(texts), ALPHANUMERIC)


@pytest.fixture(scope="module")
def items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("part_bytes", [2**20, 400])
def test_contamination_matches_brute_force_search(spark, items, part_bytes):
    docs = create_corpus_df(spark, TEXTS)
    results = collect_by_id(
        find_contamination(docs.union(docs), items, part_bytes=part_bytes)
    )
    for doc_id, text in enumerate(TEXTS):
        row = results[doc_id]
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == expected_overlaps(text)
        assert row.n_hit == len(hit_positions)
    clean_rows = collect_by_id(drop_contaminated(docs, items, part_bytes=part_bytes))
    assert clean_rows.keys() == {
        doc_id for doc_id, row in results.items() if not row.n_hit
    }


@pytest.mark.parametrize("part_bytes", [2**20, 400])
def test_rows_with_duplicate_or_null_ids_are_checked_independently(
    spark, items, part_bytes
):
    rows = [(doc_id, text) for doc_id in (None, 7, 7) for text in TEXTS[38:]]
    docs = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    results = find_contamination(docs, items, part_bytes=part_bytes).collect()
    expected = ((doc_id, *expected_overlaps(text)) for doc_id, text in rows)
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in results
    ) == Counter(
        (doc_id, num_words, len(hits), *item_ids)
        for doc_id, num_words, hits, item_ids in expected
    )


def test_empty_benchmark_keeps_all_rows_and_search_avoids_shuffle(spark, items):
    docs = create_small_dataframe(
        spark, list(enumerate(TEXTS)), "doc_id bigint, text string"
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs, items))
    assert "Exchange" not in get_physical_plan(find_contamination(docs, items))


def test_wu_manber_shifts_skip_most_words(monkeypatch):
    (patterns,), hashed_positions, original_hashes = (
        build_pattern_sets(tokenize(" ".join(PASSAGE)), 10),
        [],
        Words.hashes,
    )
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, indices: hashed_positions.extend(indices)
        or original_hashes(words, indices),
    )
    match_starts, _ = patterns.search(
        tokenize(" ".join(random_words(0, 9000) + PASSAGE[3:14]))
    )
    assert sorted(match_starts) == [9000, 9001] and len(hashed_positions) < 9000 / 3


def test_words_are_compared_when_all_hashes_collide(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words, "hashes", lambda words, indices: original_hashes(words, indices) * 0
    )
    (patterns,) = build_pattern_sets(tokenize("a b c d", "x y z"), 3)
    assert sorted(patterns.search(tokenize("a b x y z", "b c d a b"))[0]) == [2, 5]
