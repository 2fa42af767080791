"""Tests for secret scanning. All credentials are synthetic, randomly generated strings."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_corpus_df
from tracklake.llm.kernels.automata import infer_automaton
from tracklake.llm.secret_scan import (
    infer_grammars,
    label_credentials,
    redact_secrets,
    with_secrets,
)
from tracklake.operators.frames import create_small_dataframe

HEX = "0123456789abcdef"
FORMATS = {
    "service": ("svc_", ascii_letters + digits, 30),
    "cloud": ("ZKEY", ascii_uppercase + digits, 16),
    None: ("", ascii_lowercase, 18),
}
ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def make_fake_secret(seed, prefix, alphabet, length):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def find_rule_spans(text, full_match=False):
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def grammars(spark):
    rows = [
        (name, make_fake_secret(seed, *spec))
        for name, spec in FORMATS.items()
        for seed in range(300)
    ]
    rows += [("cloud", None), ("cloud", "x" * 9999), rows[0]]
    return infer_grammars(
        create_small_dataframe(spark, rows, "format string, value string"),
        per_format=200,
    )


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = infer_automaton(
        make_fake_secret(seed, *FORMATS["service"]).encode() for seed in range(300)
    )
    assert 5 <= automaton.learned_states <= 8
    assert np.exp2(-np.array(automaton.costs)).sum(axis=1) == pytest.approx(1)
    suffix = make_fake_secret(999, "", ascii_letters + digits, 30).encode()
    assert automaton.bits(b"svc_" + suffix) + 20 < automaton.bits(b"abd_" + suffix)


def test_detects_unseen_credentials_without_false_positives(spark, grammars):
    format_names = [name for name in FORMATS for _ in range(60)]
    values = [
        make_fake_secret(1000 + seed, *FORMATS[name])
        for seed, name in enumerate(format_names)
    ]
    non_secrets = [
        "4000123412341234",
        "INTERNATIONALIZATION",
        "docs.example.org/guide/index.html",
    ]
    texts = [f"é😀 see {value}. Then" for value in values + non_secrets]
    rows_by_id = collect_by_id(with_secrets(create_corpus_df(spark, texts), grammars))
    for doc_id, name in enumerate(format_names + [None] * len(non_secrets)):
        expected = [("grammar", 7, 7 + len(values[doc_id]), name)] if name else []
        assert [tuple(secret)[:4] for secret in rows_by_id[doc_id].secrets] == expected


def test_grammar_inferred_from_rule_matches_detects_bare_credentials(spark):
    assignment_texts = [
        f"password={make_fake_secret(seed, '', HEX, 18)}" for seed in range(50)
    ]
    bare_texts = [
        f"try {make_fake_secret(seed, '', HEX, 18)} now" for seed in range(50, 250)
    ]
    docs_df = create_corpus_df(spark, bare_texts + assignment_texts)
    rows_by_id = collect_by_id(
        with_secrets(docs_df, infer_grammars(label_credentials(docs_df)))
    )
    spans = [
        tuple(secret)[:4]
        for doc_id in range(200)
        for secret in rows_by_id[doc_id].secrets
    ]
    assert set(spans) == {("grammar", 4, 22, "assign")} and len(spans) >= 190


def test_rule_spans_match_reference_regexes(spark, grammars):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        " ",
        "é😀",
        "\n",
        "AKIA",
    ]
    fragments += ["ABCDEFGH", "0123456789ab", "abc", "token=", "passwd:'"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    rows_by_id = collect_by_id(with_secrets(create_corpus_df(spark, texts), grammars))
    assert {span[0] for text in texts for span in find_rule_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    for doc_id, text in enumerate(texts):
        rule_spans = [
            tuple(secret)[:3]
            for secret in rows_by_id[doc_id].secrets
            if secret.kind != "grammar"
        ]
        assert rule_spans == find_rule_spans(text)


def test_redaction_replaces_overlapping_spans_once(spark, grammars):
    texts = [f'é token = "{HEX * 2}" and passwd=abcdef', "clean", "", None]
    scanned_df = with_secrets(create_corpus_df(spark, texts), grammars).sort("doc_id")
    redacted = [
        row[0]
        for row in scanned_df.select(
            redact_secrets(col("text"), col("secrets"))
        ).collect()
    ]
    assert redacted == ['é token = "[SECRET]" and passwd=[SECRET]', "clean", "", None]
