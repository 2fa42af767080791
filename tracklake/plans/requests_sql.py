"""DuckDB reference queries for the request plans."""

from tracklake.plans.shared_sql import (
    IMPUTED_TRACKS,
    VALID_TRACKS,
    RATED_TRACKS,
    REQUESTS,
    format_each,
    nearest_centre,
)

_VALID_CLUSTER_REQUESTS = f"""good AS (
    SELECT *, [{format_each("coalesce({f}, 0)")}] AS zeros
    FROM feature_requests WHERE endpoint = '/cluster-song' AND status = 200
)"""

FEATURE_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, endpoint, status,
    {format_each("CASE WHEN status = 200 THEN coalesce({f}, 0) END AS {f}")},
    CASE WHEN status = 200 THEN absent_count END AS absent_count
FROM feature_requests
"""

LIKED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, status, CASE WHEN status = 200 THEN json_array_length(liked)::INT END
    AS liked_count, first_liked, user_id
FROM liked_requests
"""

FAILURE_REASONS = f"""
WITH {REQUESTS}, failed AS (
    SELECT request_id, endpoint, 404 AS status, 'unknown_endpoint' AS reason
    FROM requests WHERE endpoint NOT IN ('/recommend', '/predict-genre', '/cluster-song')
    UNION ALL
    SELECT request_id, endpoint, status, CASE WHEN document IS NULL THEN 'no_json_object'
        WHEN status = 400 THEN 'no_liked_songs' ELSE 'bad_liked_songs' END
    FROM liked_requests WHERE status <> 200
    UNION ALL
    SELECT request_id, endpoint, status, CASE WHEN document IS NULL THEN 'no_json_object'
        {format_each("WHEN NOT isfinite({f}) THEN 'bad_{f}'", " ")} END
    FROM feature_requests WHERE status <> 200
)
SELECT endpoint, status, reason, count(*) AS request_count, min(request_id) AS first_request_id
FROM failed GROUP BY ALL
"""

COLD_START_REQUESTS = f"""
WITH {REQUESTS}, {RATED_TRACKS}
SELECT request_id, first_liked, user_id,
    CASE WHEN user_id IN (SELECT user_id FROM rated) THEN 'borrowed_user' ELSE 'no_user' END
        AS reason
FROM liked_requests ANTI JOIN rated ON first_liked = track_id
WHERE status = 200
"""

MOST_LIKED_TRACKS = f"""
WITH {REQUESTS}, {VALID_TRACKS}, mentions AS (
    SELECT DISTINCT request_id, first_liked, element ->> '$' AS track_id
    FROM (
        SELECT *, unnest(json_extract(liked, '$[*]')) AS element
        FROM liked_requests WHERE json_type(liked) = 'ARRAY'
    )
    WHERE json_type(element) = 'VARCHAR'
), top AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, track_id)::INT AS rank, track_id,
        count(*) AS request_count, count(*) FILTER (track_id = first_liked) AS first_count
    FROM mentions GROUP BY track_id QUALIFY rank <= 100
)
SELECT top.*, id IS NOT NULL AS in_catalogue, track_name, artist_name, genre
FROM top LEFT JOIN (SELECT DISTINCT ON (track_id) * FROM kept ORDER BY id) USING (track_id)
"""

_FEATURE_SKEW_TEMPLATE = """
SELECT endpoint, '{f}' AS feature, count(*) AS request_count, count(*) - count({f}) AS absent_count,
    avg(coalesce({f}, 0)) AS request_mean, (SELECT avg({f}_imputed) FROM filled) AS training_mean,
    (SELECT stddev_samp({f}_imputed) FROM filled) AS training_stddev
FROM feature_requests WHERE status = 200 GROUP BY endpoint
"""
FEATURE_SKEW = f"""
WITH {REQUESTS}, {IMPUTED_TRACKS}
SELECT *, (request_mean - training_mean) / nullif(training_stddev, 0) AS shift
FROM ({format_each(_FEATURE_SKEW_TEMPLATE, "UNION ALL")})
"""

STORED_CLUSTER_ASSIGNMENTS = f"""
WITH {REQUESTS}, {_VALID_CLUSTER_REQUESTS}
SELECT request_id, nearest.cluster_id, nearest.distance AS squared_distance,
    CASE nearest.cluster_id WHEN 0 THEN 'Cluster 0: Potentially high energy, danceable'
        WHEN 1 THEN 'Cluster 1: Potentially calmer, acoustic or instrumental'
        ELSE 'Unknown_Cluster_ID' END AS description
FROM (SELECT request_id, {nearest_centre("zeros")} AS nearest FROM good)
"""

MEAN_FILLED_REQUESTS = f"""
WITH {REQUESTS}, {IMPUTED_TRACKS}, {_VALID_CLUSTER_REQUESTS}
SELECT request_id, absent_count, filled_features,
    {nearest_centre("zeros")}.cluster_id AS cluster_with_zeros,
    {nearest_centre("filled_features")}.cluster_id AS cluster_with_means
FROM (
    SELECT *, [{format_each("coalesce({f}, (SELECT avg({f}) FROM filled))")}] AS filled_features FROM good
)
"""
