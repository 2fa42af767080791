"""DuckDB reference queries for the exact recommendation plans, using brute-force scoring."""

from tracklake.plans.shared_sql import (
    VALID_TRACKS,
    LATEST_RATINGS,
    REQUESTS,
    build_top_tracks_cte,
)

_RANKED_TRACKS = build_top_tracks_cte("user_factors", "user_id")

LATEST_RATING_PER_PAIR = f"WITH {LATEST_RATINGS} SELECT * FROM pairs"

TOP_TRACKS = f"""
WITH {_RANKED_TRACKS} SELECT * FROM top WHERE user_id IN (SELECT user_id FROM listener_ratings)
"""

_IS_LISTED_AND_UNRATED = """i.track_id IN (SELECT track_id FROM kept) AND NOT EXISTS (
    FROM listener_ratings r WHERE r.user_id = q.user_id AND r.track_id = i.track_id
)"""
TOP_UNRATED_TRACKS = f"""
WITH {VALID_TRACKS}, {build_top_tracks_cte("user_factors", "user_id", _IS_LISTED_AND_UNRATED)} SELECT * FROM top
"""

SIMILAR_TRACKS = f"""
WITH {REQUESTS}, asked AS (
    SELECT request_id, track_id, features
    FROM liked_requests JOIN item_factors ON first_liked = track_id
), {build_top_tracks_cte("asked", "request_id", "i.track_id <> q.track_id")}
SELECT * FROM top
"""

TRACKS_FOR_LIKED_LISTS = f"""
WITH {REQUESTS}, named AS (
    SELECT DISTINCT request_id, element ->> '$' AS track_id
    FROM (SELECT *, unnest(liked::JSON[]) AS element FROM liked_requests WHERE status = 200)
    WHERE json_type(element) = 'VARCHAR'
), tastes AS (
    SELECT request_id, list(track_id) AS liked,
        [{", ".join(f"avg(features[{i}]::DOUBLE)" for i in range(1, 11))}] AS features
    FROM named JOIN item_factors USING (track_id) GROUP BY request_id
), {build_top_tracks_cte("tastes", "request_id", "NOT list_contains(q.liked, i.track_id)")}
FROM top
"""

TOP_TRACK_DETAILS = f"""
WITH {VALID_TRACKS}, {_RANKED_TRACKS}
SELECT DISTINCT user_id, rank, score, track_id, track_name, artist_name, genre
FROM top JOIN kept USING (track_id)
"""

COLD_START_LISTENERS = """
SELECT user_id, count(DISTINCT rating_id) AS rating_count, max(rated_at) AS last_rated_at,
    count(DISTINCT track_id) FILTER (isfinite(rating) AND features IS NOT NULL) AS usable_tracks
FROM listener_ratings LEFT JOIN item_factors USING (track_id)
WHERE user_id NOT IN (SELECT user_id FROM user_factors)
GROUP BY ALL
"""

LISTENER_EVALUATION = f"""
WITH {LATEST_RATINGS}, {_RANKED_TRACKS}
SELECT user_id, count(i.features) AS scored_count, count(*) - count(i.features) AS cold_count,
    sqrt(avg(pow(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) - rating, 2)))
        AS rmse,
    count(*) FILTER (rating >= 4) AS liked_count, count(rank) FILTER (rating >= 4) AS hit_count
FROM pairs JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (track_id)
    LEFT JOIN top USING (user_id, track_id)
GROUP BY ALL
"""

TRACK_EXPOSURE = f"""
WITH {_RANKED_TRACKS}
SELECT track_id, count(rank) AS listener_count, count(*) FILTER (rank = 1) AS first_count,
    avg(rank) AS mean_rank, count(rank) / (SELECT count(*) FROM user_factors) AS listener_share
FROM item_factors LEFT JOIN top USING (track_id)
GROUP BY track_id
"""
