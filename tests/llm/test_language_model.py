import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_whitespace,
    collect_by_id,
    create_corpus_df,
    random_words,
)
from tracklake.errors import MissingInputError, UnusableInputError
from tracklake.llm.kernels.arrays import distinct_rows
from tracklake.llm.kernels.elias_fano import EliasFano, encode
from tracklake.llm.kernels.ngram_trie import PROBABILITIES, quantize
from tracklake.llm.kernels.varints import pack, unpack
from tracklake.llm.language_model import (
    load_language_model,
    score_documents,
    train_and_score,
    train_language_model,
)

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**60), max_size=80
)


class ReferenceLanguageModel:
    """Dictionary-based reference n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order, discount=0.9):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        self.totals, self.kinds = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (" begin", *tokenize_whitespace(text), " end")
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - length : end]
                for length in range(1, min(self.order, end) + 1)
            ]

    def chance(self, ngrams, quantizer=float):
        probability = (self.counts[ngrams[0]] + 1) / (
            self.totals[()] + self.kinds[()] + 1
        )
        for ngram in ngrams[1:]:
            if context_count := self.totals[ngram[:-1]]:
                probability *= quantizer(
                    self.discount * self.kinds[ngram[:-1]] / context_count
                )
                if self.counts[ngram]:
                    probability += quantizer(
                        (self.counts[ngram] - self.discount) / context_count
                    )
        return min(probability, 1)

    def figures(self, text):
        token_ngrams = list(self.grams(text))
        num_in_vocab = sum(self.counts[ngrams[0]] > 0 for ngrams in token_ngrams)
        return (
            len(token_ngrams),
            num_in_vocab,
            sum(math.log10(self.chance(ngrams[:1])) for ngrams in token_ngrams),
        )

    def score(self, text, quantizer=float):
        return sum(
            math.log10(self.chance(ngrams, quantizer)) for ngrams in self.grams(text)
        )


def in_one_byte(chance):
    return PROBABILITIES[quantize(np.array(chance))]


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        values + extra_queries, np.int64
    )
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    positions, is_exact_match = sequence.successor(queries)
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_exact_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14))
    assert len(encode(values)) * 8 / len(values) < 16 + 2.1


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_varint_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**56)] * 3), max_size=60)
)
def test_distinct_rows_are_sorted_regardless_of_bit_width(rows):
    unique_indices, ranks = distinct_rows(np.array(rows, np.int64).reshape(-1, 3).T)
    assert [rows[i] for i in unique_indices] == sorted(set(rows))
    assert [rows[i] for i in unique_indices[ranks]] == rows


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [" ".join(random_words(seed, 30, 6)) for seed in range(9)], 3
    )
    words = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unseen"]
    token_ngrams = [[(word,), ("w2", word), ("w1", "w2", word)] for word in words]
    assert sum(map(model.chance, token_ngrams)) == pytest.approx(1)
    assert sum(
        model.chance(ngrams, in_one_byte) for ngrams in token_ngrams
    ) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    "order, shard_tokens, block_bytes", [(2, 2**20, 2**20), (4, 700, 3000)]
)
def test_scores_match_reference_model(
    spark, tmp_path, order, shard_tokens, block_bytes
):
    rng = random.Random(1)
    texts = [
        " of the ".join(random_words(seed, rng.randrange(40), 60))
        for seed in range(150)
    ]
    train_texts = [*texts[:100], *EDGE_CASE_TEXTS]
    eval_texts = [*texts, *EDGE_CASE_TEXTS, "never seen of the words"]
    model_dir = str(tmp_path / "a model")
    train_language_model(
        create_corpus_df(spark, train_texts),
        model_dir,
        order,
        0.9,
        shard_tokens,
        block_bytes,
    )
    model = load_language_model(spark, model_dir)
    reference = ReferenceLanguageModel(train_texts, order)
    assert len(model.open_shard(0).crown.hashes) >= order

    scores = collect_by_id(
        score_documents(create_corpus_df(spark, eval_texts), model, block_bytes)
    )
    for doc_id, text in enumerate(eval_texts):
        assert scores[doc_id][1:4] == pytest.approx(reference.figures(text))
        assert scores[doc_id].score == pytest.approx(reference.score(text, in_one_byte))
        assert (
            abs(scores[doc_id].score - reference.score(text))
            < 0.04 * scores[doc_id].n_tokens
        )


def test_train_and_score_matches_separate_scoring(spark, tmp_path):
    docs = create_corpus_df(
        spark,
        [
            *(" ".join(random_words(seed, 40, 30)) for seed in range(60)),
            *EDGE_CASE_TEXTS,
        ],
    )
    splits = docs.filter("doc_id % 3 > 0"), docs.filter("doc_id % 3 = 0")
    model, scores_df = train_and_score(*splits, str(tmp_path), block_bytes=1000)
    assert sorted(scores_df.collect()) == sorted(score_documents(docs, model).collect())


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, tmp_path):
    model = train_language_model(create_corpus_df(spark, []), str(tmp_path))
    assert tuple(score_documents(create_corpus_df(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_incomplete_model_cannot_be_overwritten_or_loaded(spark, tmp_path):
    (tmp_path / "words-0.arrow").touch()
    with pytest.raises(UnusableInputError, match="not empty"):
        train_language_model(create_corpus_df(spark, ["a"]), str(tmp_path))
    with pytest.raises(MissingInputError):
        load_language_model(spark, str(tmp_path))
