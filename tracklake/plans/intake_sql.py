"""DuckDB reference queries for the intake plans."""

from tracklake.plans.shared_sql import (
    BATCH_TRACKS,
    MESSAGES,
    format_each,
    build_records_cte,
    try_cast_double,
    cast_track_fields,
)
from tracklake.schema import TRACK_COLUMNS, TRACK_TYPES

_TEXT_COLUMNS = [name for name, dtype in TRACK_TYPES.items() if dtype == "string"]

PUBLISHED_MESSAGES = rf"""
WITH {build_records_cte("export_files")}, joined AS (
    SELECT array_to_string(list_transform(fields, lambda field:
        CASE WHEN regexp_matches(field, '[",\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE field END), ',') AS line
    FROM records WHERE record_no > 1
)
SELECT message, strlen(message)::INT AS byte_count
FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS message FROM joined)
WHERE message <> ''
"""

BATCHED_RECORDS = f"""
WITH {MESSAGES}
SELECT message_id, place // 386588 + 1 AS batch_no, place % 386588 + 1 AS row_no,
    {format_each("nullif(fields[{i}], '') AS {f}", names=TRACK_COLUMNS)}
FROM accepted
"""

CAPPED_BATCHES = f"""
WITH {MESSAGES}, batches AS (
    SELECT place // 1000 + 1 AS batch_no, count(*) AS row_count,
        min(message_id) AS first_message_id, max(message_id) AS last_message_id
    FROM accepted WHERE place < 3000 GROUP BY ALL
), running AS (
    SELECT *, (SELECT count(*) FROM messages
        WHERE outcome <> 'accepted' AND message_id < last_message_id) AS skipped
    FROM batches
)
SELECT * EXCLUDE (skipped), skipped - lag(skipped, 1, 0) OVER (ORDER BY batch_no) AS skipped_count
FROM running
"""

DECODED_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, topic_partition, topic_offset, {cast_track_fields()} FROM accepted
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, topic_partition, topic_offset, outcome AS reason,
    CASE WHEN outcome = 'width' THEN len(fields)::INT END AS field_count, byte_count
FROM messages WHERE outcome <> 'accepted'
"""

TRACKS_WITHOUT_EMPTY_TEXT = f"""
SELECT * REPLACE ({format_each("nullif({f}, '') AS {f}", names=_TEXT_COLUMNS)}) FROM tracks
"""

THREE_BATCH_POSITIONS = """
SELECT place // size + 1 AS batch_no, place % size + 1 AS row_no, id, track_id
FROM (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS place, (count(*) OVER () + 2) // 3 AS size
    FROM tracks
)
"""

BATCH_FILE_TRACKS = f"WITH {BATCH_TRACKS} SELECT * FROM batch_tracks"

BATCH_FILE_AUDIT = f"""
WITH {build_records_cte("batch_files")}
SELECT file_name, file_name GLOB 'batch_*.csv' AS is_batch,
    count(*) FILTER (record_no = 1 AND fields = {list(TRACK_COLUMNS)}) > 0 AS header_ok,
    count(*) FILTER (record_no > 1) AS record_count,
    count(*) FILTER (record_no > 1 AND len(fields) < 20) AS short_count,
    count(*) FILTER (record_no > 1 AND len(fields) > 20) AS long_count
FROM batch_files LEFT JOIN records USING (file_name)
GROUP BY ALL
"""

BATCH_FEATURE_DRIFT = f"""
WITH {BATCH_TRACKS}, cells AS (
    SELECT file_name, unnest([{format_each("'{f}'")}]) AS feature,
        unnest([{format_each("if(isnan({f}), NULL, {f})")}]) AS value
    FROM batch_tracks WHERE {try_cast_double("popularity")} IS NOT NULL
), overall AS (
    SELECT feature, avg(value) AS overall_mean, stddev_samp(value) AS spread FROM cells GROUP BY ALL
)
SELECT file_name, feature, count(value) AS valid_count, avg(value) AS batch_mean, overall_mean,
    (avg(value) - overall_mean) / nullif(spread, 0) AS shift
FROM cells JOIN overall USING (feature)
GROUP BY file_name, feature, overall_mean, spread
"""

THROUGHPUT = """
SELECT *, total_sent / nullif(elapsed_seconds, 0) AS records_per_second
FROM (
    SELECT row_number() OVER (ORDER BY sent_at) AS total_sent, sent_at,
        (epoch_us(sent_at) - min(epoch_us(sent_at)) OVER ()) / 1e6 AS elapsed_seconds
    FROM track_messages
    QUALIFY total_sent % 10000 = 0 OR total_sent = count(*) OVER ()
)
"""

OFFSET_AUDIT = """
SELECT topic_partition, count(*) AS message_count, min(topic_offset) AS first_offset,
    max(topic_offset) + 1 AS resume_offset, count(*) FILTER (step = 0) AS redelivered,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count
FROM (
    SELECT *, topic_offset - lag(topic_offset)
        OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step
    FROM track_messages
)
GROUP BY ALL
"""

STAGE_COUNTS = f"""
WITH {MESSAGES}, totals AS (
    SELECT [count(*), count(*) FILTER (outcome <> 'empty'),
        count(*) FILTER (outcome IN ('width', 'accepted')), count(*) FILTER (outcome = 'accepted'),
        count(popularity) FILTER (outcome = 'accepted'),
        count(*) FILTER (outcome = 'accepted' AND isfinite(popularity))] AS counts
    FROM (SELECT outcome, {try_cast_double("fields[5]")} AS popularity FROM messages)
)
SELECT *, lag(row_count, 1, row_count) OVER (ORDER BY stage_no) - row_count AS dropped
FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
        unnest(['received', 'non_empty', 'decoded', 'well_formed', 'numeric_popularity',
            'finite_rating']) AS stage,
        unnest(counts) AS row_count
    FROM totals
)
"""
