"""DuckDB reference queries for the deterministic training plans."""

from tracklake.plans.shared_sql import IMPUTED_TRACKS, format_each, nearest_centre

_ITERATIONS = 20
_SOUND_FEATURES = ("energy", "danceability", "acousticness", "instrumentalness")


def _build_centre_update_cte(iteration: int) -> str:
    previous_cte = f"centres_{iteration - 1}"
    return f"""centres_{iteration} AS MATERIALIZED (
        SELECT cluster_id, divisor,
            [{format_each("coalesce(avg(vector[{i}] / divisor[{i}]), c.centre[{i}])")}] AS centre
        FROM {previous_cte} c LEFT JOIN (
            SELECT vector, {nearest_centre("vector", previous_cte)}.cluster_id AS cluster_id FROM filled
        ) USING (cluster_id)
        GROUP BY cluster_id, divisor, c.centre
    )"""


REFINED_CENTRES = f"""
WITH {IMPUTED_TRACKS}, centres_0 AS (FROM cluster_centres),
    {", ".join(map(_build_centre_update_cte, range(1, _ITERATIONS + 1)))}
SELECT c.cluster_id, centre, count(nearest) AS track_count,
    coalesce(sum(nearest.distance), 0) AS cost
FROM centres_{_ITERATIONS} c LEFT JOIN (
    SELECT {nearest_centre("vector", f"centres_{_ITERATIONS}")} AS nearest FROM filled
) ON c.cluster_id = nearest.cluster_id
GROUP BY ALL
"""

CLUSTER_GENRE_MIX = f"""
WITH {IMPUTED_TRACKS}
SELECT cluster_id, genre, count(*) AS track_count,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS cluster_share,
    count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share,
    {format_each("avg({f}_imputed) AS mean_{f}", names=_SOUND_FEATURES)}
FROM (SELECT *, {nearest_centre("vector")}.cluster_id AS cluster_id FROM filled)
GROUP BY cluster_id, genre
"""
