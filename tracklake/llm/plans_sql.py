"""DuckDB reference queries for the model-independent columns of the corpus reports."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERED = f"translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1 : i + n], ' '))) AS passage
    FROM items WHERE n > 0
),
doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1 : i + n], ' '))) AS passage
    FROM docs, (SELECT DISTINCT n FROM item_windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM doc_windows JOIN item_windows USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))),
        lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingles
    FROM docs
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(target) AS component_id,
    doc_id = min(target) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

LICENSE_NAMES = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
names(label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS start
    FROM docs, names WHERE list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
