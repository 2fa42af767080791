"""Detect license names and notices using a positional index of their rarest words.

The index stores the offsets of each template's words with the highest inverse document frequency
(IDF) across templates. Each indexed word in a document votes for the position where the template
would start. Candidates with enough votes are verified by checking the surrounding words for key
phrases and template coverage.

The index is a literal in the query plan, and the scan is a single column expression of built-in
functions. It needs no shuffle and also works on streaming DataFrames.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tracklake.errors import UnusableInputError
from tracklake.llm.frames import bind_once, with_struct_fields
from tracklake.llm.license_templates import NAMES, NOTICES, Template

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEXED_WORDS = 6
_MIN_VOTES = 2

# A notice may extend past either end of its template by this fraction of its words, rounded up.
_SLACK_RATIO = 0.2

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, is_name: boolean, length: int, slack: int, votes: int,"
    " phrases: array<string>, shares: array<struct<word: string, share: double>>>>"
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of template matches ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has ``label``, ``is_name``, ``start`` (zero-based word index) and ``coverage`` (the
    IDF-weighted fraction of the template's words found). A name matches once per occurrence. A
    notice with inserted or deleted words may match at several nearby positions.

    Null and empty texts have no words and no matches. Each row is scanned independently.
    """
    postings, entries = _build_index(templates)
    lowercase_text = translate(
        coalesce("text", lit("")), ascii_uppercase, ascii_lowercase
    )

    def scan(words: Column) -> Column:
        candidates = _find_candidates(words, postings, entries)
        verified = transform(
            candidates, lambda candidate: _verify_candidate(words, candidate, entries)
        )
        matches = F.filter(verified, lambda match: match["coverage"] >= min_coverage)
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("licenses")
        )

    return with_struct_fields(
        docs, bind_once(regexp_extract_all(lowercase_text, lit(_WORD), 0), scan)
    )


def _build_index(templates: Sequence[Template]) -> tuple[Column, Column]:
    """Build the posting lists of the indexed words and each template's verification metadata."""
    tokenized = [_tokenize(template.text) for template in templates]
    if not tokenized or not all(tokenized):
        raise UnusableInputError(
            "A licence scan needs templates, and each must have words"
        )
    doc_freqs = Counter(word for words in tokenized for word in set(words))
    idf = {
        word: math.log(1 + len(templates) / count) for word, count in doc_freqs.items()
    }

    postings, entries = defaultdict(list), []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        words_by_idf = sorted(
            set(words), key=lambda word: (-idf[word], -len(word), word)
        )
        for word in words_by_idf[:_INDEXED_WORDS]:
            postings[word].append(
                {"template": template_id, "offset": words.index(word)}
            )
        total_idf = sum(map(idf.get, words_by_idf))
        phrases = template.key_phrases or [template.text]
        entries.append(
            {
                "label": template.label,
                "is_name": not template.key_phrases,
                "length": len(words),
                "slack": (
                    math.ceil(_SLACK_RATIO * len(words)) if template.key_phrases else 0
                ),
                "votes": min(_MIN_VOTES, len(words_by_idf)),
                "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
                "shares": [
                    {"word": word, "share": idf[word] / total_idf}
                    for word in words_by_idf
                ],
            }
        )
    return _typed_literal(postings, _POSTINGS_TYPE), _typed_literal(
        entries, _TEMPLATES_TYPE
    )


def _find_candidates(words: Column, postings: Column, entries: Column) -> Column:
    """Return candidates with enough votes, encoded as ``start * num_templates + template_id``."""
    num_templates = size(entries)

    def get_word_votes(word: Column, position: Column) -> Column:
        return transform(
            postings[word],
            lambda posting: (position - posting["offset"]).cast("bigint")
            * num_templates
            + posting["template"],
        )

    def get_sorted_votes(indexed_words: Column) -> Column:
        votes_per_word = transform(
            words,
            lambda word, i: when(
                array_contains(indexed_words, word), get_word_votes(word, i)
            ),
        )
        return sort_array(flatten(array_compact(votes_per_word)))

    def filter_by_vote_count(votes: Column) -> Column:
        def has_min_votes(vote: Column, i: Column) -> Column:
            return (
                get(votes, i + _get_template_entry(entries, vote)["votes"] - 1) == vote
            )

        return array_distinct(F.filter(votes, has_min_votes))

    def get_candidates(indexed_words: Column) -> Column:
        return when(
            size(indexed_words) > 0,
            bind_once(get_sorted_votes(indexed_words), filter_by_vote_count),
        ).otherwise(array())

    return bind_once(array_intersect(words, map_keys(postings)), get_candidates)


def _verify_candidate(words: Column, candidate: Column, entries: Column) -> Column:
    """Return the match struct for ``candidate``, or null if a key phrase is missing."""
    entry = _get_template_entry(entries, candidate)
    start = floor(candidate / size(entries))
    window_positions = sequence(
        start - entry["slack"], start + entry["length"] + entry["slack"] - 1
    )

    def build_match(window_words: Column) -> Column:
        passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
        missing = F.filter(
            entry["shares"], lambda term: ~array_contains(window_words, term["word"])
        )
        coverage = aggregate(missing, lit(1.0), lambda acc, term: acc - term["share"])
        match = struct(
            entry["label"].alias("label"),
            entry["is_name"].alias("is_name"),
            greatest(start, lit(0)).alias("start"),
            coverage.alias("coverage"),
        )
        return when(
            forall(entry["phrases"], lambda phrase: passage.contains(phrase)), match
        )

    return bind_once(
        array_compact(transform(window_positions, lambda i: get(words, i.cast("int")))),
        build_match,
    )


def _get_template_entry(entries: Column, candidate: Column) -> Column:
    return get(entries, pmod(candidate, size(entries)).cast("int"))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _typed_literal(value: Any, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
