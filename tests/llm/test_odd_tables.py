"""Test reports and pipeline stages with empty tables, nulls, duplicates and column name conflicts."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from tracklake.sources.tables import table_path

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "size count score label toxic toxicity evidence secrets licenses n_words n_tokens shard slot "
    "copies rate target row own kept digest sketch node block found family item_id a.b"
).split()

TEXTS = [*EDGE_CASE_TEXTS, " ".join(random_words(0, 300_000)), "no id", "the test set"]
IDS = [*range(-3, len(TEXTS) - 5), None, 2**63 - 1]


def write_tables(output_dir, row_indices):
    tables = {
        "documents": {
            "doc_id": IDS,
            "text": TEXTS,
            "lang": pa.nulls(len(IDS), pa.string()),
            "source": [["a", "b", None][i % 3] for i in range(len(IDS))],
        },
        "labels": {
            "doc_id": IDS,
            "toxic": [[0, 0, 0, None, 1][i % 5] for i in range(len(IDS))],
        },
        "benchmark": {
            "item_id": IDS,
            "text": [None] * (len(IDS) - 1) + ["The test set"],
        },
        "embeddings": {
            "vec_id": IDS,
            "embedding": [None] + [[1.0, 0.0]] * (len(IDS) - 1),
        },
    }
    for name, columns in tables.items():
        table = pa.table(
            {column: ["extra"] * len(IDS) for column in CONFLICTING_COLUMNS} | columns
        )
        pq.write_table(
            table.take(pa.array(row_indices, pa.int64())),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), [*range(len(IDS)), 0, 6, 6])


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [])


def test_pipeline_preserves_edge_case_rows_and_extra_columns(spark, odd_dir):
    docs = spark.read.parquet(table_path(odd_dir, "documents"))
    sharded_df = corpus_pipeline.run(spark, odd_dir)
    assert sharded_df.columns == docs.columns
    row_counts = Counter(map(tuple, sharded_df.drop("shard", "slot").collect()))
    assert row_counts.keys() <= set(map(tuple, docs.drop("shard", "slot").collect()))
    assert max(row_counts.values()) <= 2
    texts = {row.text for row in sharded_df.select("text").collect()}
    assert {None, ""} <= texts and "the test set" not in texts


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_dir):
    assert (
        corpus_pipeline.run(spark, empty_dir)
        .select("doc_id", "shard", "slot")
        .collect()
        == []
    )
