"""Detect benchmark contamination in a corpus with Wu-Manber multi-pattern search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The
benchmark is a table of ``item_id`` and ``text``. Every n-gram of ``window`` words in an item is a
pattern. A shorter item forms a single pattern, and an item that is null or has no words has none.

Patterns are shipped to the tasks, so document text is never shuffled. A benchmark too large for
that is split into parts of about ``part_bytes``, with one pass over the corpus per part.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tracklake.llm.frames import Columns, bind_once, make_text_udf, with_struct_fields
from tracklake.llm.kernels.arrays import distinct_rows, to_list_array, find_true_runs
from tracklake.llm.kernels.words import ALPHANUMERIC, Words, split_words
from tracklake.llm.kernels.wu_manber import PatternSet, build_pattern_sets
from tracklake.operators.frames import skew_join, union_by_name
from tracklake.sources.workspace import materialize

WINDOW_WORDS = 10

# The search tables take about 15 times as much memory as the benchmark text.
PART_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the overlap between its text and the benchmark.

    The other columns are ``n_words``; ``spans``, the word ranges covered by any match, zero-based
    with exclusive ends; ``n_hit``, the number of words in those spans; and ``item_ids``, the
    distinct ids of the matching items, as sorted strings.

    Null or empty text has no words. Every input row produces an output row, even with a null or
    duplicate id. An item with a null id contributes to the spans but is not listed. Other input
    columns are ignored. No shuffle is needed unless the benchmark has multiple parts.
    """
    texts = docs.select("doc_id", "text", unhex(sha2("text", 256)).alias("digest"))
    search_cols = _build_search_columns(benchmark, window, part_bytes)
    findings, *other_findings = (
        with_struct_fields(texts, search_col).drop("text") for search_col in search_cols
    )
    if other_findings:
        findings = _merge_findings(findings, union_by_name(other_findings))
    zero = lit(0).cast("bigint")
    hit_count = aggregate(
        "spans", zero, lambda total, span: total + span["end"] - span["start"]
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return findings.select(
        "doc_id",
        "n_words",
        "spans",
        item_ids.alias("item_ids"),
        hit_count.alias("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that match no pattern, unchanged. Rows with null text are kept."""
    for part, search_col in enumerate(
        _build_search_columns(benchmark, window, part_bytes)
    ):
        docs = (materialize(docs) if part else docs).filter(
            size(search_col["spans"]) == 0
        )
    return docs


def _build_search_columns(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Iterator[Column]:
    """Yield one expression per benchmark part, which searches ``text`` for that part's patterns."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    num_parts = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // part_bytes + 1
    for part in range(num_parts):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_parts) == part
        ).distinct()
        table = part_items.toArrow()
        pattern_sets = build_pattern_sets(
            split_words(table["text"], ALPHANUMERIC), window
        )
        search = partial(_search_texts, pattern_sets, table["item_id"].combine_chunks())
        yield make_text_udf(search, _FINDINGS_SCHEMA)("text")


def _search_texts(
    pattern_sets: list[PatternSet], item_ids: pa.Array, texts: pa.Array
) -> Columns:
    words = split_words(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), dtype=bool)
    text_item_pairs = [np.zeros((2, 0), dtype=np.int64)]
    for pattern_set in pattern_sets:
        match_starts, pattern_ids = pattern_set.search(words)
        for offset in range(pattern_set.length):
            is_hit[match_starts + offset] = True
        text_indices = words.text_of(match_starts)
        unique_indices = distinct_rows([text_indices, pattern_ids])[0]
        counts, item_indices = pattern_set.users_of(pattern_ids[unique_indices])
        text_item_pairs.append(
            np.stack([np.repeat(text_indices[unique_indices], counts), item_indices])
        )
    text_indices, item_indices = np.hstack(text_item_pairs)
    unique_indices = distinct_rows([text_indices, item_indices])[0]
    offsets = np.searchsorted(text_indices[unique_indices], np.arange(len(texts) + 1))
    matched_ids = to_list_array(item_ids.take(item_indices[unique_indices]), offsets)
    return {
        "n_words": words.counts,
        "spans": _hits_to_spans(words, is_hit),
        "item_ids": matched_ids,
    }


def _hits_to_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    starts, ends = find_true_runs(is_hit, words.offsets)
    text_offsets = words.offsets[words.text_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, words.offsets))


def _merge_findings(findings: DataFrame, other_findings: DataFrame) -> DataFrame:
    """Merge the findings from the other benchmark parts into each row, joining on text digest.

    Duplicate texts contribute only one finding per part.
    """
    array_cols = ("spans", "item_ids")
    hits = (
        other_findings.filter(size("spans") > 0)
        .select("digest", *array_cols)
        .distinct()
    )
    hits_by_digest = hits.groupBy("digest").agg(
        collect_list(struct(*array_cols)).alias("parts")
    )
    parts = array_append(coalesce("parts", array()), struct(*array_cols))
    merged = {
        "spans": _merge_spans(parts["spans"]),
        "item_ids": flatten(parts["item_ids"]),
    }
    return skew_join(findings, hits_by_digest, "digest", "left").withColumns(merged)


def _merge_spans(span_lists: Column) -> Column:
    """Combine lists of spans into one sorted list, merging overlapping and adjacent spans.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    spans = flatten(span_lists)
    bounds = struct(
        sort_array(spans["start"]).alias("s"), sort_array(spans["end"]).alias("e")
    )

    def merge_intervals(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["s"]
        ends = sorted_bounds["e"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        last_index = size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end < get(starts, i + 1))
        )
        return arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    return bind_once(bounds, merge_intervals)
