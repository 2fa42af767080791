import random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    collect_by_id,
    create_corpus_df,
)
from tracklake.llm.license_templates import NAMES, NOTICES, Template
from tracklake.llm.licenses import with_licenses

EXPECTED_LABELS = {
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
    "under the GNU General Public License, version 2": {"gpl", "gpl-2.0"},
    "under the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "Permission is hereby kindly granted, free of charge, to any person or firm obtaining a copy "
    "of this software and associated documentation files": {"mit"},
    "Permission is hereby granted, for a charge, to any person obtaining a copy of this software "
    "and associated documentation files": set(),
    "reserved rights all, license Apache": set(),
}


def test_finds_all_occurrences_of_license_names(spark):
    words = [
        "GNU",
        "general",
        "public",
        "LICENSE",
        "apache",
        "cc",
        "by",
        "mit",
        "MİT",
        "licensé",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(words) + rng.choice(" -_\n ") for _ in range(200))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "gnu gnu general public license",
        "general public license",
    ]
    texts += ["cc by " * 9000]
    results = collect_by_id(with_licenses(create_corpus_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        tokens, phrases = tokenize_alphanumeric(text), {
            name.label: tokenize_alphanumeric(name.text) for name in NAMES
        }
        expected_matches = [
            (label, True, start, 1.0)
            for start in range(len(tokens))
            for label, phrase in phrases.items()
            if tokens[start : start + len(phrase)] == phrase
        ]
        assert results[doc_id].n_words == len(tokens)
        assert [
            match for match in results[doc_id].licenses if match.is_name
        ] == expected_matches


def test_notice_matching_allows_variations_but_requires_key_phrases(spark):
    results = with_licenses(create_corpus_df(spark, list(EXPECTED_LABELS))).collect()
    assert {
        row.text: {match.label for match in row.licenses} for row in results
    } == EXPECTED_LABELS


def test_each_notice_template_matches_its_own_text(spark):
    texts = [f"Some words first. {notice.text}. More." for notice in NOTICES]
    results = collect_by_id(with_licenses(create_corpus_df(spark, texts)))
    for doc_id, notice in enumerate(NOTICES):
        assert (notice.label, False, 3, 1.0) in results[doc_id].licenses
        assert {
            match.label for match in results[doc_id].licenses if not match.is_name
        } == {notice.label}


def test_custom_templates_replace_defaults(spark):
    custom_templates = [Template("beer", "beerware")]
    result_df = with_licenses(
        create_corpus_df(spark, ["MIT License, Beerware"]), custom_templates
    )
    assert result_df.first().licenses == [("beer", True, 2, 1.0)]
