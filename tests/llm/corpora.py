"""Small test corpora and simple reference implementations. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows
from tracklake.operators.frames import create_small_dataframe
from tracklake.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éé İi K k no-break \x00 \x1c 😀",
    "same words again",
    "same words again",
    "x" * 5000,
    "la " * 3000,
]


def create_corpus_df(spark, texts, num_partitions=3):
    """Create a DataFrame of documents with consecutive ids."""
    df = create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
    return df.repartition(num_partitions, "doc_id")


def random_words(seed, num_words, vocab_size=10**6):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def read_table_rows(data_dir, name="documents"):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def tokenize_whitespace(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def tokenize_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            smaller, larger = sorted((groups[src], groups[dst]), key=len)
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}


def assert_columns_match_sql(result_df, query, data_dir):
    """Assert that the leading columns of ``result_df`` match the DuckDB result for ``query``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(query)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            result_df.select(expected.columns).collect(), expected.fetchall()
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
