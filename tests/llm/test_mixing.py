import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_whitespace
from tracklake.errors import UnusableInputError
from tracklake.llm.mixing import capped_targets, fit_mixture, apply_mixture, with_copies
from tracklake.operators.frames import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"


def expected_capped_targets(sizes, weights):
    """Allocate 1.5x the total size by weight, iteratively redistributing any excess over a 2x cap."""
    capped = set()
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        shares = {
            i: remaining_budget * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (over_cap := {i for i in uncapped if shares[i] > 2 * sizes[i]}):
            return [shares.get(i, 2 * size) for i, size in enumerate(sizes)]
        capped |= over_cap


def group_by_source(rows, get_source):
    groups = defaultdict(list)
    for row in rows:
        groups[get_source(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        "word " * int(rng.lognormvariate(3, 1)) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    sources = rng.choices(["web", "é", "Z", "", None], [12, 2, 1, 4, 3], k=len(texts))
    rows = list(zip(range(len(texts)), texts, sources, strict=True))
    return create_small_dataframe(
        spark, [*rows, rows[0], (None, "no id", "Z"), (-1, " ", "blank")], SCHEMA
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**12), st.integers(1, 3)), min_size=1, max_size=12
    )
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources, strict=True)
    targets = capped_targets(np.array(sizes), weights, 1.5, 2)
    assert targets == pytest.approx(expected_capped_targets(sizes, weights))


def test_sampling_rates_use_exponential_tilting_and_copies_meet_targets(docs):
    mixture = fit_mixture(docs, (3, 1, 2), 1.2, 2)
    assert mixture.sources == ["", "Z", "blank", "web", "é", None]
    assert (mixture.tilts < 0).any() and (mixture.targets == 2 * mixture.sizes).any()
    rows = with_copies(docs, mixture).collect()
    for source, source_rows in group_by_source(rows, lambda row: row.source).items():
        source_index = mixture.sources.index(source)
        sizes, rates, copies = np.array(
            [(row.size, row.rate, row.copies) for row in source_rows]
        ).T
        assert sizes.tolist() == [
            len(tokenize_whitespace(row.text)) for row in source_rows
        ]
        assert rates == pytest.approx(
            np.exp(np.minimum(mixture.tilts[source_index] * sizes, np.log(2)))
        )
        assert sizes @ rates == pytest.approx(mixture.targets[source_index], rel=2e-6)
        assert np.abs(copies - rates).max() <= 1 and copies.max() <= 2
        assert abs(sizes @ copies - mixture.targets[source_index]) <= min(
            sizes.max() / 2, 200
        )

    copies = Counter()
    for row in rows:
        copies[row[:3]] += row.copies
    mixed_df = apply_mixture(docs, fit_mixture(docs.repartition(5), (3, 1, 2), 1.2, 2))
    assert mixed_df.columns == docs.columns
    assert Counter(map(tuple, mixed_df.collect())) == +copies


def test_unweighted_sources_are_excluded_and_negative_weights_rejected(spark, docs):
    mixture = fit_mixture(docs, {"web": 1, None: 1}, budget=0.2, most_copies=1)
    unseen_source_df = create_small_dataframe(spark, [(9, "some words", "new")], SCHEMA)
    sampled_rows = apply_mixture(docs.union(unseen_source_df), mixture).collect()
    assert {row.source for row in sampled_rows if tokenize_whitespace(row.text)} == {
        "web",
        None,
    }
    with pytest.raises(UnusableInputError, match="weight"):
        fit_mixture(docs, {"web": -1})
