"""Profiling, imputation and scaling of audio features. Null and NaN are treated as missing."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from tracklake.errors import UnusableInputError
from tracklake.functions.numbers import nan_to_null
from tracklake.schema import FEATURES, imputed_name

_MEDIAN_ACCURACY = 2_000

# Summary statistics for one feature. All are mergeable across partitions and micro-batches.
_SUMMARY_SQL_TEMPLATE = """named_struct(
    'feature', '{name}',
    'null_count', count(*) - count(`{name}`),
    'nan_count', count(`{name}`) - count({valid}),
    'valid_count', count({valid}),
    'mean', avg({valid}),
    'min_value', min({valid}),
    'max_value', max({valid}),
    'stddev', stddev_samp({valid})
)"""


@dataclass(frozen=True)
class FeatureScale:
    """Means and post-imputation standard deviations (0 if undefined), in feature order."""

    means: dict[str, float]
    deviations: list[float]
    row_count: int


def profile_features(
    rows: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute missing counts, mean, range and standard deviation per feature and group.

    Runs in a single pass over batch or streaming input. ``filled_stddev`` is the standard
    deviation after mean imputation.
    """
    summary_exprs = [
        expr(_SUMMARY_SQL_TEMPLATE.format(name=name, valid=f"nanvl(`{name}`, NULL)"))
        for name in features
    ]
    summary_df = rows.groupBy(*by).agg(array(*summary_exprs).alias("features"))

    # Rounding error must not give a constant feature a non-zero stddev; scaling would amplify it.
    valid_count = col("valid_count")
    stddev = col("stddev")
    is_constant = col("min_value") == col("max_value")
    total_count = valid_count + col("null_count") + col("nan_count")
    imputed_stddev = when(is_constant, 0.0).otherwise(
        stddev * sqrt((valid_count - 1) / (total_count - 1))
    )
    return summary_df.select(*by, inline("features")).withColumns(
        {
            "mean": when(is_constant, col("min_value")).otherwise(col("mean")),
            "stddev": when(is_constant & (valid_count > 1), 0.0).otherwise(stddev),
            "filled_stddev": when(total_count > 1, imputed_stddev),
        }
    )


def fit_scale(rows: DataFrame, features: Sequence[str] = FEATURES) -> FeatureScale:
    """Compute the imputation and scaling statistics of ``rows`` in a single pass."""
    profile = profile_features(rows, features).collect()
    means = _validate_fill_values({row.feature: row.mean for row in profile})
    stddevs = [row.filled_stddev or 0.0 for row in profile]
    first = profile[0]
    return FeatureScale(
        means, stddevs, first.valid_count + first.null_count + first.nan_count
    )


def fit_medians(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Return each feature's approximate median: an observed value within 0.05% rank error."""
    medians = [
        percentile_approx(nan_to_null(col(name)), 0.5, _MEDIAN_ACCURACY).alias(name)
        for name in features
    ]
    return _validate_fill_values(rows.agg(*medians).first().asDict())


def impute_features(rows: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Add ``<feature>_imputed`` for each feature in ``fill_values``.

    Also adds ``filled_count``, the number of values imputed in each row.
    """
    values = {name: nan_to_null(col(name)) for name in fill_values}
    imputed_cols = {
        imputed_name(name): coalesce(values[name], lit(fill_values[name]))
        for name in fill_values
    }
    missing_flags = [value.isNull().cast("int") for value in values.values()]
    return rows.withColumns(
        {**imputed_cols, "filled_count": sum(missing_flags[1:], missing_flags[0])}
    )


def scale_columns(columns: Sequence[str], divisors: Sequence[float]) -> list[Column]:
    """Divide each imputed column by its divisor, without centring. A zero divisor yields 0."""
    pairs = zip(columns, divisors, strict=True)
    return [
        expr(f"coalesce(try_divide(`{name}`, {divisor!r}D), 0D)")
        for name, divisor in pairs
    ]


def _validate_fill_values(fill_values: dict[str, float | None]) -> dict[str, float]:
    invalid_features = [
        name
        for name, value in fill_values.items()
        if value is None or not math.isfinite(value)
    ]
    if invalid_features:
        raise UnusableInputError(
            f"No usable value to fill from in: {', '.join(invalid_features)}"
        )
    return fill_values
