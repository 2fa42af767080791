"""Build TF-IDF vectors from terms that discriminate between two document classes.

Terms are a text's lowercased words and their stems (the first four bytes), so a word also matches
its unseen inflections. Non-discriminative terms are pooled into term 0. Otherwise, nearest
neighbours would be determined by language or topic rather than class.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    when,
)

from tracklake.llm.frames import Columns, map_chunks
from tracklake.llm.kernels.arrays import find_hashes, parent_indices, run_start_mask
from tracklake.llm.kernels.block_max import SparseRows
from tracklake.llm.kernels.words import ALPHANUMERIC, split_words

_STEM_BYTES = 4

# Minimums for a discriminative term: the frequency ratio between classes, the fraction of the
# dominant class's examples that contain it, and the G-test statistic (0.1% significance level).
_LEAST_RATIO = 8
_LEAST_SHARE = 0.002
_LEAST_G = 10.83


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary: the sorted ``hashes`` of terms 1 onwards, and the ``idf`` of every term."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return unit vectors of ``(1 + ln tf) * idf``. Texts without words get an empty vector."""
        rows, terms, counts = _count_terms(self.hashes, texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return SparseRows(
            terms, (1 + np.log(counts)) * self.idf[terms], offsets
        ).normalized()


def fit_term_space(docs: DataFrame, examples: DataFrame, max_terms: int) -> TermSpace:
    """Select terms from ``examples`` (``text``, 0/1 ``label``) and compute IDF over ``docs``."""
    hashes = _select_discriminative_terms(examples, max_terms)
    partial_counts = map_chunks(
        docs.select("text"),
        partial(_count_document_frequencies, hashes),
        "term int, holders bigint",
    )
    doc_freqs = np.zeros(len(hashes) + 2)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return TermSpace(hashes, 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])))


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    neg_total, pos_total = examples.agg(
        *(count_if(col("label") == y) for y in (0, 1))
    ).first()
    if not neg_total or not pos_total:
        return np.arange(0)
    schema = "hash bigint, negative bigint, positive bigint"
    partial_counts = map_chunks(
        examples.select("text", "label"), _count_by_label, schema
    )
    neg_count = F.sum("negative")
    pos_count = F.sum("positive")
    rates = neg_count / neg_total, pos_count / pos_total
    gain = _log_likelihood(neg_count, neg_total) + _log_likelihood(pos_count, pos_total)
    gain -= _log_likelihood(neg_count + pos_count, neg_total + pos_total)
    max_rate = greatest(*rates)
    is_candidate = (max_rate >= _LEAST_RATIO * least(*rates)) & (
        max_rate >= _LEAST_SHARE
    )
    scored = partial_counts.groupBy("hash").agg(when(is_candidate, 2 * gain).alias("g"))
    top_terms = (
        scored.filter(col("g") >= _LEAST_G).orderBy(desc("g"), "hash").limit(max_terms)
    )
    return np.array(sorted(row.hash for row in top_terms.collect()), dtype=np.int64)


def _log_likelihood(successes: Column, trials: int) -> Column:
    parts = (
        coalesce(n * log(n / trials), lit(0.0)) for n in (successes, trials - successes)
    )
    return sum(parts, lit(0.0))


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each term occurrence."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = np.concatenate([words.hashes(), ~words.hashes(most_bytes=_STEM_BYTES)])
    return np.tile(parent_indices(words.counts), 2), hashes.view(np.int64)


def _count_terms(
    chosen: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term IDs and term frequencies, sorted by row and then term ID."""
    rows, hashes = _extract_term_hashes(texts)
    found, vocab_indices = find_hashes(chosen, hashes)
    flat_indices = rows * (len(chosen) + 1)
    flat_indices[found] += vocab_indices + 1
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, len(chosen) + 1), counts


def _count_document_frequencies(chosen: np.ndarray, batch: pa.RecordBatch) -> Columns:
    """Count the documents containing each term. An extra term ID holds the total document count."""
    _, terms, _ = _count_terms(chosen, batch["text"])
    doc_freqs = np.append(np.bincount(terms, minlength=len(chosen) + 1), len(batch))
    return {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}


def _count_by_label(batch: pa.RecordBatch) -> Columns:
    rows, hashes = _extract_term_hashes(batch["text"])
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(hash_indices * len(batch) + rows)
    hash_indices, rows = np.divmod(pairs[run_start_mask(pairs)], len(batch))
    flat_indices = 2 * hash_indices + batch["label"].to_numpy()[rows]
    counts = np.bincount(flat_indices, minlength=2 * len(unique_hashes))
    return {"hash": unique_hashes, "negative": counts[::2], "positive": counts[1::2]}
