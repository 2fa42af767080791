"""DuckDB reference queries for the final results of the streaming plans over the full input."""

from tracklake.plans.shared_sql import (
    MESSAGES,
    REQUESTS,
    format_each,
    try_cast_double,
    cast_track_fields,
)

OUTCOME_COUNTS = f"""
WITH {MESSAGES}
SELECT topic_partition, outcome, count(*) AS message_count, sum(byte_count)::BIGINT AS byte_count,
    max(topic_offset) AS last_offset
FROM messages GROUP BY ALL
"""

FEATURE_STATISTICS = f"""
WITH {MESSAGES}, cells AS (
    SELECT unnest([{format_each("'{f}'")}]) AS feature,
        unnest([{format_each("if(isnan({f}), NULL, {f})")}]) AS value
    FROM (SELECT {cast_track_fields()} FROM accepted) WHERE {try_cast_double("popularity")} IS NOT NULL
)
SELECT feature, count(value) AS valid_count, count(cells.feature) - count(value) AS missing_count,
    avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT unnest([{format_each("'{f}'")}]) AS feature) LEFT JOIN cells USING (feature) GROUP BY ALL
"""

REQUEST_OUTCOMES = f"""
WITH {REQUESTS}, judged AS (
    SELECT request_id, status FROM feature_requests
    UNION ALL SELECT request_id, status FROM liked_requests
)
SELECT date_trunc('hour', received_at) AS hour_start, endpoint, coalesce(status, 404) AS status,
    count(*) AS request_count
FROM requests LEFT JOIN judged USING (request_id) GROUP BY ALL
"""

DEDUPLICATED_MESSAGES = f"""
WITH {MESSAGES}
SELECT DISTINCT ON (payload, sent_at) sent_at, nullif(fields[1], '') AS id,
    nullif(fields[4], '') AS track_id, nullif(fields[5], '') AS popularity
FROM accepted
"""

CURRENT_TRACKS = f"""
WITH {MESSAGES}, versions AS (
    SELECT {cast_track_fields()}, sent_at, message_id FROM accepted
    UNION ALL SELECT *, NULL, NULL FROM tracks
)
SELECT * EXCLUDE (sent_at, message_id),
    CASE WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER track THEN 'updated' ELSE 'inserted' END AS origin,
    message_id
FROM versions WHERE track_id IS NOT NULL AND {try_cast_double("popularity")} IS NOT NULL
WINDOW track AS (PARTITION BY track_id)
QUALIFY row_number() OVER (track ORDER BY sent_at DESC NULLS LAST, message_id DESC, id DESC) = 1
"""
