"""Request validation for batch or streaming DataFrames with ``endpoint`` and JSON ``body``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tracklake.functions import json_values
from tracklake.functions.keys import item_key, user_bucket
from tracklake.functions.numbers import has_java_notation, is_finite
from tracklake.operators.frames import with_column_no_pushdown
from tracklake.schema import FEATURES

# The service's endpoints and HTTP status codes.
RECOMMEND, PREDICT_GENRE, CLUSTER_SONG = ENDPOINTS = (
    "/recommend",
    "/predict-genre",
    "/cluster-song",
)
OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
FAILED = 500

# The service's default fill values for features missing from a request.
ZERO_FILLS = dict.fromkeys(FEATURES, 0.0)


def deduplicate_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return distinct logged requests, optionally filtered to ``endpoints``."""
    filtered = (
        requests.filter(col("endpoint").isin(*endpoints)) if endpoints else requests
    )
    return filtered.select("request_id", "endpoint", "body").distinct()


def parse_features(requests: DataFrame) -> DataFrame:
    """Add ``status`` and one column per audio feature, null where the feature is missing.

    A request fails if its body is not a JSON object, or if a supplied feature is not a finite
    number, a string representing one, or a boolean. All features of a failed request are null.
    """
    parsed = _with_feature_values(_with_parsed_body(requests))
    validated = with_column_no_pushdown(parsed, "status", _feature_status())
    values = [when(is_ok(), col(name)).alias(name) for name in FEATURES]
    return validated.select(*requests.columns, "status", *values)


def fill_missing_features(
    df: DataFrame, defaults: Mapping[str, float] = ZERO_FILLS
) -> DataFrame:
    """Fill missing features in valid requests and count them in ``absent_count``."""
    null_flags = [col(name).isNull().cast("int") for name in FEATURES]
    filled = {name: coalesce(name, lit(defaults[name])) for name in FEATURES}
    columns = {**filled, "absent_count": sum(null_flags[1:], null_flags[0])}
    return df.withColumns(
        {name: when(is_ok(), value) for name, value in columns.items()}
    )


def parse_liked(requests: DataFrame) -> DataFrame:
    """Add ``status`` and, for valid requests, ``liked_count``, ``first_liked`` and its ``user_id``.

    ``liked`` holds the full array whenever one is present, with null for non-string elements.
    """
    validated = with_column_no_pushdown(
        _with_parsed_body(requests), "status", _liked_status()
    )
    first_liked = _first_liked()
    return validated.select(
        *requests.columns,
        "status",
        when(is_ok(), size(_liked_list())).alias("liked_count"),
        first_liked.alias("first_liked"),
        when(is_ok(), user_bucket(item_key(first_liked))).alias("user_id"),
        transform(_liked_list(), json_values.as_string).alias("liked"),
    )


def with_status(requests: DataFrame) -> DataFrame:
    """Add the service's HTTP ``status`` for requests to any endpoint. No model is required."""
    parsed = _with_feature_values(_with_parsed_body(requests))
    return parsed.select(*requests.columns, _request_status().alias("status"))


def explain_failures(requests: DataFrame) -> DataFrame:
    """Return failed requests with their ``status`` and first failure ``reason``."""
    parsed = _with_feature_values(_with_parsed_body(requests))
    reason = (
        when(col("status") == NOT_FOUND, "unknown_endpoint")
        .when(col("_document").isNull(), "no_json_object")
        .when(col("status") == BAD_REQUEST, "no_liked_songs")
        .when(col("endpoint") == RECOMMEND, "bad_liked_songs")
    )
    for name in FEATURES:
        is_invalid = ~is_finite(col(name)) | has_java_notation(col("_texts")[name])
        reason = reason.when(is_invalid, f"bad_{name}")
    failed = with_column_no_pushdown(parsed, "status", _request_status()).filter(
        ~is_ok()
    )
    return failed.select(*requests.columns, "status", reason.alias("reason"))


def is_ok() -> Column:
    """Return a predicate for parsed requests with status 200."""
    return col("status") == OK


def _with_parsed_body(requests: DataFrame) -> DataFrame:
    """Add ``_document``: the body as a variant if it is exactly one JSON object, else null.

    The parser stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in an array with its hash appended as a sentinel, which must be the second element.
    """
    body, wrapped = col("body"), col("_wrapped")
    sentinel = xxhash64(body)
    wrapped_json = concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    parsed = when(body.rlike(r"\A\s*\{"), try_parse_json(wrapped_json))
    sentinel_matches = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    document = when(sentinel_matches, try_variant_get(wrapped, "$[0]", "variant"))
    return with_column_no_pushdown(
        requests.withColumn("_wrapped", parsed), "_document", document
    )


def _with_feature_values(documents: DataFrame) -> DataFrame:
    """Add the feature columns: null if missing, NaN if present but not numeric.

    ``_texts`` is only used to detect Java numeric notation and is expensive to compute, so it is
    null unless the body contains that notation or an escape sequence that could hide it.
    """
    body = col("body")
    extract = partial(json_values.members, col("_document"), FEATURES)
    strings = when(has_java_notation(body) | body.contains("\\"), extract("string"))
    extracted = {
        "_given": extract("variant"),
        "_numbers": extract("double"),
        "_texts": strings,
    }
    template = "CASE WHEN _given.{0} IS NOT NULL THEN coalesce(_numbers.{0}, double('NaN')) END"
    values = {name: expr(template.format(name)) for name in FEATURES}
    return documents.withColumns(extracted).withColumns(values)


def _request_status() -> Column:
    endpoint = col("endpoint")
    return (
        when(endpoint == RECOMMEND, _liked_status())
        .when(endpoint.isin(PREDICT_GENRE, CLUSTER_SONG), _feature_status())
        .otherwise(NOT_FOUND)
    )


def _feature_status() -> Column:
    values = [lit(0.0), *map(col, FEATURES)]
    all_finite = is_finite(least(*values)) & is_finite(greatest(*values))
    all_decimal = ~has_java_notation(concat_ws(" ", "_texts.*"))
    return when(col("_document").isNotNull() & all_finite & all_decimal, OK).otherwise(
        FAILED
    )


def _liked_songs() -> Column:
    return json_values.get_member(col("_document"), "liked_songs")


def _liked_list() -> Column:
    return _liked_songs().try_cast("array<variant>")


def _first_liked() -> Column:
    return json_values.as_string(try_variant_get(_liked_songs(), "$[0]", "variant"))


def _liked_status() -> Column:
    return (
        when(col("_document").isNull(), FAILED)
        .when(_first_liked().isNotNull(), OK)
        .when(json_values.is_empty(_liked_songs()), BAD_REQUEST)
        .otherwise(FAILED)
    )
