from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    tokenize_alphanumeric,
    tokenize_whitespace,
    read_table_rows,
)
from tests.llm.test_dedup import shingles
from tests.llm.test_sharding import assert_contiguous_slots
from tracklake.llm.scratch import ScratchDir
from tracklake.llm.tables import read_corpus_table


def word_ngrams(text):
    words = tokenize_alphanumeric(text)
    return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}


@pytest.fixture(scope="module")
def after(spark, data_dir):
    """Output rows of each pipeline stage, keyed by stage name."""
    docs = read_corpus_table(spark, data_dir, "documents")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    with ScratchDir(spark, "test") as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = scratch.store(stage(spark, docs, data_dir), name)
            rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_toxicity_stage_drops_most_toxic_documents_and_keeps_clean_ones(
    after, data_dir
):
    retained_ids = {row.doc_id for row in after["toxicity"]}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_table_rows(data_dir, "labels")
    )
    assert (
        outcomes[1, False] > 2 * outcomes[1, True]
        and outcomes[0, False] < 0.02 * outcomes[0, True]
    )


def test_deduplication_stage_drops_only_near_duplicates(after):
    shingle_sets = {row.doc_id: shingles(row.text) for row in after["toxicity"]}
    retained_ids = {row.doc_id for row in after["near_duplicates"]}
    assert (
        len(retained_ids) == len(after["near_duplicates"])
        and retained_ids < shingle_sets.keys()
    )
    for doc_id, doc_shingles in shingle_sets.items():
        candidates = (
            (other_id, s)
            for other_id, s in shingle_sets.items()
            if other_id != doc_id and not doc_shingles.isdisjoint(s)
        )
        duplicate_ids = {
            other_id
            for other_id, s in candidates
            if 4 * len(doc_shingles & s) >= 3 * len(doc_shingles | s)
        }
        assert (
            duplicate_ids.isdisjoint(retained_ids)
            if doc_id in retained_ids
            else duplicate_ids
        )


def test_decontamination_stage_drops_only_documents_with_benchmark_overlap(
    after, data_dir
):
    benchmark_ngrams = set().union(
        *(word_ngrams(item["text"]) for item in read_table_rows(data_dir, "benchmark"))
    )
    clean_rows = [
        row
        for row in after["near_duplicates"]
        if benchmark_ngrams.isdisjoint(word_ngrams(row.text))
    ]
    assert (
        sorted(after["decontamination"])
        == sorted(clean_rows)
        != sorted(after["near_duplicates"])
    )


def test_mixing_stage_upsamples_to_token_budget(after):
    input_tokens, mixed_tokens = (
        sum(len(tokenize_whitespace(row.text)) for row in after[name])
        for name in ("decontamination", "mixing")
    )
    assert mixed_tokens == pytest.approx(1.5 * input_tokens, rel=0.02)
    assert set(after["mixing"]) <= set(after["decontamination"])
    assert set(Counter(after["mixing"]).values()) == {1, 2}


def test_run_matches_stage_outputs_and_cleans_up_scratch_files(
    spark, after, data_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    sharded_rows = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "shards")
    ).collect()
    assert sorted(sharded_rows) == sorted(after["sharding"])
    assert sorted(row[:-2] for row in sharded_rows) == sorted(after["mixing"])
    assert_contiguous_slots(sharded_rows)
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
