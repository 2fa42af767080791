"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The public constants are common table expressions (CTEs) over the tables of a data folder.
"""

from collections.abc import Iterable

from tracklake.schema import FEATURES, TRACK_TYPES

_FIELD = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_NUMBER = r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*"
_UINT32_MODULUS = 2**32


def format_each(
    template: str, separator: str = ", ", names: Iterable[str] = FEATURES
) -> str:
    """Format ``template`` for each name ``{f}`` and 1-based index ``{i}``, and join the results."""
    return separator.join(
        template.format(f=name, i=index) for index, name in enumerate(names, start=1)
    )


def try_cast_double(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double, or to null if it is not numeric."""
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_csv_fields(expr: str) -> str:
    """Build SQL that parses the first CSV record in ``expr`` into a list of unquoted fields."""
    record = f"regexp_extract({expr}, '^{_FIELD}(?:,{_FIELD})*')"
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',({_FIELD})', 1),
        lambda raw: CASE WHEN raw LIKE '"%'
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw END)"""


def build_records_cte(table: str) -> str:
    """Build the ``records`` CTE with the ``fields`` of each CSV record. The header is record 1."""
    matches = f"regexp_extract_all(content, '{_FIELD}(?:,{_FIELD})*')"
    return f"""records AS (
        SELECT file_name, record_no, {parse_csv_fields("record")} AS fields
        FROM (
            SELECT file_name, unnest(found) AS record, generate_subscripts(found, 1) AS record_no
            FROM (SELECT file_name, list_filter({matches}, lambda r: r <> '') AS found FROM {table})
        )
    )"""


def cast_track_fields() -> str:
    """Build SQL that casts the elements of the ``fields`` list to typed track columns."""

    def cast_field(field: str, data_type: str) -> str:
        if data_type == "string":
            return f"nullif({field}, '')"
        if data_type == "double":
            return try_cast_double(field)
        is_integer = rf"regexp_full_match({field}, '\s*[+-]?\d+\s*')"
        return f"CASE WHEN {is_integer} THEN TRY_CAST({field} AS {data_type}) END"

    columns = enumerate(TRACK_TYPES.items(), start=1)
    return ", ".join(
        f'{cast_field(f"fields[{index}]", data_type)} AS "{name}"'
        for index, (name, data_type) in columns
    )


def murmur3(expr: str) -> str:
    """Build SQL that reproduces Spark's signed 32-bit Murmur3 hash of ``expr``.

    As in Spark, 4-byte words are mixed first, then each trailing byte individually.
    """

    def let(name: str, value: str, body: str) -> str:
        return f"list_transform([{value}], lambda {name}: {body})[1]"

    def rotate_left(value: str, bits: int) -> str:
        return let(
            f"r{bits}",
            f"({value}) * {2**bits}",
            f"r{bits} % {_UINT32_MODULUS} + r{bits} // {_UINT32_MODULUS}",
        )

    def xor_shift(value: str, bits: int) -> str:
        return let("v", value, f"xor(v, v >> {bits})")

    byte_values = f"[('0x' || pair)::BIGINT::HUGEINT FOR pair IN regexp_extract_all(hex({expr}), '..')]"
    word = "b[4 * w + 1] + b[4 * w + 2] * 256 + b[4 * w + 3] * 65536 + b[4 * w + 4] * 16777216"
    tail_bytes = (
        f"[o + (o // 128) * {_UINT32_MODULUS - 256} FOR o IN b[len(b) // 4 * 4 + 1:]]"
    )
    blocks = let(
        "b",
        byte_values,
        f"[42::HUGEINT] || [{word} FOR w IN range(len(b) // 4)] || {tail_bytes}",
    )
    mixed_block = f"{rotate_left(f'block * {0xCC9E2D51} % {_UINT32_MODULUS}', 15)} * {0x1B873593} % {_UINT32_MODULUS}"
    next_state = f"({rotate_left(f'xor(state, {mixed_block})', 13)} * 5 + {0xE6546B64}) % {_UINT32_MODULUS}"
    state = (
        f"xor(list_reduce({blocks}, lambda state, block: {next_state}), strlen({expr}))"
    )
    for bits, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state = f"{xor_shift(state, bits)} * {multiplier} % {_UINT32_MODULUS}"
    return f"coalesce(({xor_shift(state, 16)} + {_UINT32_MODULUS // 2}) % {_UINT32_MODULUS} - {_UINT32_MODULUS // 2}, 42)::INT"


def item_key(expr: str) -> str:
    """Build SQL that hashes ``expr`` to a non-negative integer item key."""
    return f"least(abs({murmur3(expr)}::BIGINT), 2147483647)::INT"


def nearest_centre(vector: str, centres: str = "cluster_centres") -> str:
    """Build SQL for a struct of the nearest centre's squared ``distance`` and ``cluster_id``."""
    squared_distance = format_each(
        f"pow({vector}[{{i}}] / divisor[{{i}}] - centre[{{i}}], 2)", " + "
    )
    return f"(SELECT min(struct_pack(distance := {squared_distance}, cluster_id)) FROM {centres})"


def build_top_tracks_cte(
    query_table: str, key: str, join_condition: str = "true"
) -> str:
    """Build the ``top`` CTE: the top ten tracks by score per ``key`` under ``join_condition``."""
    return f"""top AS (
        SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, track_id)::INT
            AS rank, track_id, score
        FROM (
            SELECT q.{key}, i.track_id,
                list_dot_product(q.features::DOUBLE[], i.features::DOUBLE[]) AS score
            FROM {query_table} q JOIN item_factors i ON {join_condition}
        )
        QUALIFY rank <= 10
    )"""


VALID_TRACKS = f"""kept AS (
    SELECT * FROM (SELECT *, {try_cast_double("popularity")} AS popularity_numeric FROM tracks)
    WHERE popularity_numeric IS NOT NULL
)"""

IMPUTED_TRACKS = f"""{VALID_TRACKS}, filled AS (
    SELECT *, [{format_each("{f}_imputed")}] AS vector
    FROM (
        SELECT *, ({format_each("({f} IS NULL)::INT", " + ")}) AS filled_count,
            {format_each("coalesce({f}, avg({f}) OVER ()) AS {f}_imputed")}
        FROM (SELECT * REPLACE ({format_each("if(isnan({f}), NULL, {f}) AS {f}")}) FROM kept)
    )
)"""

RATED_TRACKS = f"""{VALID_TRACKS}, rated AS (
    SELECT *, item_id_int % 100000 AS user_id
    FROM (SELECT *, {item_key("track_id")} AS item_id_int FROM kept)
    WHERE isfinite(popularity_numeric)
)"""

MESSAGES = rf"""messages AS (
    SELECT *, CASE WHEN byte_count = 0 THEN 'empty' WHEN text IS NULL THEN 'encoding'
        WHEN len(fields) <> 20 THEN 'width' ELSE 'accepted' END AS outcome
    FROM (
        SELECT *, coalesce(octet_length(payload), 0)::INT AS byte_count,
            CASE WHEN regexp_matches(text, '^\r?\n') THEN [] ELSE {parse_csv_fields("text")} END AS fields
        FROM (SELECT *, try(decode(payload)) AS text FROM track_messages)
    )
), accepted AS (
    SELECT *, row_number() OVER (ORDER BY message_id) - 1 AS place
    FROM messages WHERE outcome = 'accepted'
)"""

BATCH_TRACKS = f"""{build_records_cte("batch_files")}, batch_tracks AS (
    SELECT file_name, {cast_track_fields()} FROM records
    WHERE record_no > 1 AND file_name GLOB 'batch_*.csv'
)"""

_REQUEST_VALUE = f"""CASE WHEN json_type(document, '$.{{f}}') IS NULL THEN NULL
    WHEN json_type(document, '$.{{f}}') = 'BOOLEAN' THEN ((document ->> '$.{{f}}') = 'true')::DOUBLE
    ELSE coalesce({try_cast_double("(document ->> '$.{f}')")}, 'NaN') END AS {{f}}"""

REQUESTS = f"""requests AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document
    FROM (SELECT DISTINCT * FROM api_requests)
), feature_requests AS (
    SELECT *, ({format_each("({f} IS NULL)::INT", " + ")}) AS absent_count,
        CASE WHEN document IS NOT NULL AND {format_each("isfinite(coalesce({f}, 0))", " AND ")}
            THEN 200 ELSE 500 END AS status
    FROM (SELECT *, {format_each(_REQUEST_VALUE)} FROM requests)
    WHERE endpoint IN ('/predict-genre', '/cluster-song')
), liked_requests AS (
    SELECT *, CASE WHEN first_liked IS NOT NULL THEN {item_key("first_liked")} % 100000 END
            AS user_id,
        CASE WHEN document IS NULL THEN 500 WHEN first_liked IS NOT NULL THEN 200
            WHEN liked::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                OR liked IS NULL THEN 400 ELSE 500 END AS status
    FROM (
        SELECT *, document -> '$.liked_songs' AS liked,
            CASE WHEN json_type(document, '$.liked_songs[0]') = 'VARCHAR'
                THEN document ->> '$.liked_songs[0]' END AS first_liked
        FROM requests WHERE endpoint = '/recommend'
    )
)"""

LATEST_RATINGS = """pairs AS (
    SELECT user_id, track_id, rating, rated_at, count(*) OVER pair AS rating_count
    FROM (SELECT DISTINCT * FROM listener_ratings WHERE isfinite(rating))
    WINDOW pair AS (PARTITION BY user_id, track_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating_id DESC) = 1
)"""
