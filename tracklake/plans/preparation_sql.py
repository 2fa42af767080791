"""DuckDB reference queries for the preparation plans with exact results."""

from tracklake.plans.shared_sql import (
    IMPUTED_TRACKS,
    VALID_TRACKS,
    RATED_TRACKS,
    format_each,
    item_key,
    murmur3,
    try_cast_double,
)

POPULARITY_VERDICTS = f"""
SELECT *, CASE WHEN popularity_numeric IS NULL THEN 'dropped'
    WHEN isfinite(popularity_numeric) THEN 'usable' ELSE 'non_finite' END AS verdict
FROM (SELECT id, popularity, {try_cast_double("popularity")} AS popularity_numeric FROM tracks)
"""

_FEATURE_PROFILE_TEMPLATE = """
SELECT '{f}' AS feature, (SELECT count(*) FROM kept WHERE {f} IS NULL) AS null_count,
    (SELECT count(*) FROM kept WHERE isnan({f})) AS nan_count, count({f}) AS valid_count,
    avg({f}) AS mean, min({f}) AS min_value, max({f}) AS max_value, stddev_samp({f}) AS stddev,
    stddev_samp({f}_imputed) AS filled_stddev
FROM filled
"""
FEATURE_PROFILE = (
    f"WITH {IMPUTED_TRACKS} {format_each(_FEATURE_PROFILE_TEMPLATE, 'UNION ALL')}"
)

MEAN_FILLED_FEATURES = f"WITH {IMPUTED_TRACKS} SELECT id, {format_each('{f}_imputed')}, filled_count FROM filled"

SCALED_FEATURES = f"""
WITH {IMPUTED_TRACKS}
SELECT id, vector AS features,
    [{format_each("coalesce({f}_imputed / nullif(stddev_samp({f}_imputed) OVER (), 0), 0)")}]
        AS scaled_features
FROM filled
"""

CATALOGUE = f"""
WITH {IMPUTED_TRACKS}
SELECT artist_name, track_name, track_id, {item_key("track_id")} AS item_id_int, genre,
    popularity_numeric, {format_each("{f}_imputed")}
FROM filled
"""

GENRE_DICTIONARY = f"""
WITH {VALID_TRACKS}
SELECT (row_number() OVER (ORDER BY genre IS NULL, count(*) DESC, genre) - 1)::INT AS label_index,
    genre, count(*) AS track_count
FROM kept GROUP BY genre
"""

ENCODED_GENRES = """
SELECT id, t.genre, coalesce(label_index, (SELECT count(*) FROM genre_labels)) AS label_index,
    coalesce(l.genre, 'unknown_genre_label') AS decoded_genre
FROM tracks t LEFT JOIN genre_labels l ON t.genre = l.genre
"""

ITEM_KEYS = f"""
SELECT *, item_id_int % 100000 AS user_id
FROM (
    SELECT track_id, {murmur3("track_id")} AS hash_value, {item_key("track_id")} AS item_id_int
    FROM (SELECT DISTINCT track_id FROM tracks)
)
"""

KEY_COLLISIONS = f"""
WITH {VALID_TRACKS}
SELECT item_id_int, count(DISTINCT track_id) AS track_count,
    list_sort(list(DISTINCT track_id)) AS track_ids, count(*) AS row_count
FROM (SELECT track_id, {item_key("track_id")} AS item_id_int FROM kept WHERE track_id IS NOT NULL)
GROUP BY ALL HAVING track_count > 1
"""

BUCKET_LOAD = f"""
WITH {RATED_TRACKS}
SELECT item_count, count(*) AS user_count, sum(ratings)::BIGINT AS rating_count
FROM (
    SELECT count(DISTINCT item_id_int) AS item_count, count(item_id_int) AS ratings
    FROM range(100000) AS buckets(user_id) LEFT JOIN rated USING (user_id)
    GROUP BY user_id
)
GROUP BY ALL
"""
