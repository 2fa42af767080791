"""Tests for request body validation. The malformed bodies are synthetic."""

import json
import math
import random

from tests.helpers import create_requests_df, make_track, create_tracks_df
from tracklake.operators import requests as api
from tracklake.operators.request_reports import rank_liked_tracks
from tracklake.schema import FEATURES

NON_OBJECT_BODIES = [
    None,
    "",
    "null",
    "17",
    '"{}"',
    "[{}]",
    "{",
    "a=1",
    "{'a': 1}",
    '{"a": 01}',
]
NON_OBJECT_BODIES += ["{} x", "{}}", "{}]", "{},0", "{},0]", "{} {}"]
JSON_SYNTAX_CHARS = "{}[]\"',:\\/ \t-+.0e"

ENERGIES = {
    "0.7": 0.7,
    '"0.7"': 0.7,
    '" -7e-1 "': -0.7,
    '"\\u0031"': 1.0,
    "true": 1.0,
    "false": 0.0,
    "1E2": 100.0,
    "0.30000000000000004": 0.30000000000000004,
    "1" + "0" * 40: 1e40,
}
BAD_ENERGIES = [
    "null",
    '""',
    '"high"',
    '"true"',
    '"NaN"',
    '"Infinity"',
    '"1d"',
    "1e999",
]
BAD_ENERGIES += ["[0.5]", "{}"]

LIKED_STATUSES = {
    **dict.fromkeys(["null", "false", "0", "0.0", "-0", "0e3", "[ ]", '""', "{}"], 400),
    **dict.fromkeys(
        ["true", "7", '"a"', '"0"', '"[]"', '{"0": "a"}', "[1]", "[null]"], 500
    ),
    **dict.fromkeys(['[["a"]]', '"[\\"a\\"]"'], 500),
    **dict.fromkeys(['["a"]', '[""]', '["a", null, 1]'], 200),
}


def parse(spark, parser, endpoint, bodies):
    requests_df = create_requests_df(spark, [(endpoint, body) for body in bodies])
    parsed_rows = parser(requests_df).sort("request_id").collect()
    status_rows = api.with_status(requests_df).sort("request_id").collect()
    assert [row.status for row in status_rows] == [row.status for row in parsed_rows]
    return parsed_rows


def parse_features(spark, bodies):
    def parse_and_fill(requests_df):
        return api.fill_missing_features(api.parse_features(requests_df))

    return parse(spark, parse_and_fill, api.PREDICT_GENRE, bodies)


def test_casts_numbers_numeric_strings_and_booleans(spark):
    rows = parse_features(spark, [f'{{"energy": {value}}}' for value in ENERGIES])
    assert [row.energy for row in rows] == list(ENERGIES.values())
    assert {(row.status, row.tempo, row.absent_count) for row in rows} == {
        (200, 0.0, 8)
    }


def test_rejects_java_numeric_literals_only_in_features_even_when_escaped(spark):
    bodies = [
        '{"energy": "1\\u0064"}',
        '{"energy": "\\u0031f"}',
        '{"energy": 1, "note": "1d"}',
    ]
    assert [row.status for row in parse_features(spark, bodies)] == [500, 500, 200]


def test_invalid_value_or_body_fails_entire_request(spark):
    bodies = [
        f'{{"tempo": 1, "energy": {value}}}' for value in BAD_ENERGIES
    ] + NON_OBJECT_BODIES
    for row in parse_features(spark, bodies):
        assert (row.status, row.absent_count) == (500, None), row.body
        assert all(row[name] is None for name in FEATURES)


def test_parses_only_exact_top_level_keys(spark):
    bodies = ["{}", ' \n{"Energy": "x", "more": {"energy": null}}\n ']
    assert [
        (row.status, row.absent_count) for row in parse_features(spark, bodies)
    ] == [
        (200, 9),
        (200, 9),
    ]


def test_liked_songs_status_codes(spark):
    expected = {
        f'{{"liked_songs": {value}}}': status
        for value, status in LIKED_STATUSES.items()
    }
    expected |= {
        "{}": 400,
        '{"Liked_Songs": ["a"]}': 400,
        **dict.fromkeys(NON_OBJECT_BODIES, 500),
    }
    rows = parse(spark, api.parse_liked, api.RECOMMEND, expected)
    assert {row.body: row.status for row in rows} == expected
    failed_fields = {
        (row.liked_count, row.first_liked, row.user_id)
        for row in rows
        if row.status > 200
    }
    assert failed_fields == {(None, None, None)}


def test_first_liked_track_hashes_to_training_user_bucket(spark):
    body = '{"liked_songs": ["a\\u0062c", 1, "abc"]}'
    (row,) = parse(spark, api.parse_liked, api.RECOMMEND, [body])
    assert (row.liked_count, row.first_liked, row.user_id) == (
        3,
        "abc",
        1322437556 % 100_000,
    )


def corrupt_body(rng, body):
    """Return ``body`` with up to two random character deletions, replacements or insertions."""
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(body))
        body = (
            body[:pos]
            + rng.choice(["", *JSON_SYNTAX_CHARS])
            + body[pos + rng.randint(0, 1) :]
        )
    return body


def expected_status(endpoint, body):
    try:
        document = json.loads(body)
        if endpoint == api.RECOMMEND:
            liked_songs = document.get("liked_songs")
            if not liked_songs:
                return 400
            return (
                200
                if isinstance(liked_songs, list) and isinstance(liked_songs[0], str)
                else 500
            )
        values = [float(document.get(name, 0)) for name in FEATURES]
        return 200 if all(map(math.isfinite, values)) else 500
    except (ValueError, TypeError, AttributeError):
        return 500


def test_fuzzed_body_statuses_match_stdlib_json_reference(spark):
    rng = random.Random(10)
    valid_bodies = {
        api.RECOMMEND: '{"liked_songs": ["a", 1], "x": {}}',
        api.CLUSTER_SONG: '{"energy": 0.25, "tempo": "120", "valence": true, "x": [10]}',
    }
    fuzzed_requests = [
        (endpoint, corrupt_body(rng, body))
        for endpoint, body in list(valid_bodies.items()) * 4000
    ]
    for row in api.with_status(create_requests_df(spark, fuzzed_requests)).collect():
        assert row.status == expected_status(row.endpoint, row.body), row.body


def test_unknown_endpoints_return_404(spark):
    requests_df = create_requests_df(
        spark, [("/Recommend", "{}"), ("/cluster-song/", None)]
    )
    assert [row.status for row in api.with_status(requests_df).collect()] == [404, 404]


def test_failure_reason_reports_first_failed_check(spark):
    expected_reasons = {
        ("/Recommend", "{"): "unknown_endpoint",
        (api.RECOMMEND, "[]"): "no_json_object",
        (api.RECOMMEND, '{"liked_songs": []}'): "no_liked_songs",
        (api.RECOMMEND, '{"liked_songs": [1], "energy": null}'): "bad_liked_songs",
        (api.CLUSTER_SONG, '{"tempo": null, "energy": "0x1p3"}'): "bad_energy",
        (api.PREDICT_GENRE, '{"tempo": "-Infinity", "energy": false}'): "bad_tempo",
    }
    failed_df = api.explain_failures(
        create_requests_df(spark, [*expected_reasons, (api.CLUSTER_SONG, "{}")])
    )
    assert {
        (row.endpoint, row.body): row.reason for row in failed_df.collect()
    } == expected_reasons


def test_liked_tracks_are_counted_once_per_request(spark):
    liked_values = ['["b", "a", "b"]', '[7, "a", null]', '["c", "7"]', '"a"']
    requests_df = create_requests_df(
        spark, [(api.RECOMMEND, f'{{"liked_songs": {v}}}') for v in liked_values]
    )
    tracks = [
        make_track(9, track_id="a"),
        make_track(2, track_id="a", track_name=None, genre="first"),
    ]
    ranked_df = rank_liked_tracks(
        api.parse_liked(requests_df), create_tracks_df(spark, tracks), limit=3
    )
    assert sorted(ranked_df.collect()) == [
        (1, "a", 2, 0, True, None, "Artist", "first"),
        (2, "7", 1, 0, False, None, None, None),
        (3, "b", 1, 1, False, None, None, None),
    ]
