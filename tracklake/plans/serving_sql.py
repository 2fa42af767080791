"""DuckDB reference query comparing the predictions of the serving and next releases."""

from tracklake.plans.shared_sql import REQUESTS, format_each, nearest_centre

_TREE_DEPTH = 5

_LEAF = f"""list_reduce(range({_TREE_DEPTH + 1}), lambda node, level:
    2 * node + 1 + (vector[split_feature[node + 1] + 1] > threshold[node + 1])::INT
) - len(threshold)"""

_RELEASE_CENTRES = "release_centres c WHERE c.release_name = r.release_name"

RELEASE_CHANGES = f"""
WITH {REQUESTS}, good AS (
    SELECT request_id, endpoint, [{format_each("coalesce({f}, 0)")}] AS vector
    FROM feature_requests WHERE status = 200
), scores AS (
    SELECT release_name, user_id, track_id,
        list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
    FROM release_user_factors u JOIN release_item_factors i USING (release_name)
), leaves AS (
    SELECT release_name, request_id, leaf_shares, {_LEAF} AS leaf,
        len(leaf_shares) // (len(threshold) + 1) AS classes
    FROM good, release_genre_trees WHERE endpoint = '/predict-genre'
), winners AS (
    SELECT release_name, request_id, label_index FROM (
        SELECT release_name, request_id, unnest(range(classes)) AS label_index,
            unnest(leaf_shares[leaf * classes + 1 : (leaf + 1) * classes]) AS part
        FROM leaves
    )
    GROUP BY release_name, request_id, label_index
    QUALIFY row_number() OVER (
        PARTITION BY release_name, request_id ORDER BY sum(part) DESC, label_index
    ) = 1
), answers AS MATERIALIZED (
    SELECT 'recommender' AS model, release_name, user_id AS question,
        list(track_id ORDER BY score DESC, track_id)[:10] AS answer
    FROM scores GROUP BY release_name, user_id
    UNION ALL
    SELECT 'classifier', release_name, request_id, [coalesce(genre, 'unknown_genre_label')]
    FROM winners LEFT JOIN release_genre_labels USING (release_name, label_index)
    UNION ALL
    SELECT 'clusterer', release_name, request_id,
        [{nearest_centre("vector", _RELEASE_CENTRES)}.cluster_id::VARCHAR]
    FROM good, (SELECT DISTINCT release_name FROM release_centres) r
    WHERE endpoint = '/cluster-song'
)
SELECT model, count(*) AS question_count, count(*) FILTER (a.answer = b.answer) AS same_count,
    count(*) FILTER (a.answer <> b.answer AND list_sort(a.answer) = list_sort(b.answer))
        AS reordered_count,
    count(*) FILTER (list_sort(a.answer) <> list_sort(b.answer)) AS changed_count,
    count(*) FILTER (a.answer IS NULL) AS gained_count,
    count(*) FILTER (b.answer IS NULL) AS lost_count
FROM (FROM answers WHERE release_name = 'serving') a
    FULL JOIN (FROM answers WHERE release_name = 'next') b USING (model, question)
GROUP BY model
"""
