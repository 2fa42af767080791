"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Sampling rates minimize the relative entropy to sampling every document once, subject to each
source reaching its target word count. They have the form ``exp(tilt * size)``, capped at the
maximum number of copies, with one tilt per source. An upsampled source therefore repeats its long
documents first, and a downsampled source retains its short ones.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    inline,
    least,
    lit,
    nullif,
    regexp_count,
    signum,
    struct,
    when,
)

from tracklake.errors import UnusableInputError
from tracklake.llm.frames import uniform, temp_column_name
from tracklake.llm.scratch import ScratchDir
from tracklake.operators.frames import create_small_dataframe, with_column_no_pushdown

Weights = Mapping[str | None, float] | Sequence[float]

# Each source adds one constraint, and its few parameters are broadcast to every executor.
MAX_SOURCES = 1_000_000

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6
_ZERO_RATE_TILT = -1000.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling parameters. All arrays have one value per source.

    Attributes:
        sizes, targets: the input and target word counts.
        tilts: the solution of the dual problem.
        cuts: rounding thresholds. A document's sampling rate is rounded up if its rounding
            priority is at most the threshold, and down otherwise.
    """

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    tilts: np.ndarray
    cuts: np.ndarray
    most_copies: int
    seed: int


def fit_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
) -> Mixture:
    """Fit a mixture that allocates ``budget`` times the word count of ``docs`` by ``source``.

    Args:
        weights: a mapping by source, where missing sources get weight 0, or a sequence that is
            cycled over the sources in code point order. Null counts as a source and sorts last.
        most_copies: the maximum number of copies per document. Any shortfall caused by this cap
            is redistributed to the other sources by weight.
        seed: determines which documents have their sampling rate rounded up.

    Each source's word count ends up within half a document (including duplicates) of its target.
    """
    with ScratchDir(docs.sparkSession, "mixture") as scratch:
        doc_sizes = docs.select(
            _source_column(),
            _word_count().alias("size"),
            _sampling_uniform(seed).alias("draw"),
        )
        doc_sizes = scratch.store(doc_sizes, "sizes")
        histogram = scratch.store(
            doc_sizes.groupBy("source", "size").count(), "histogram"
        )
        sources, sizes, max_doc_count = _summarize_sources(histogram)
        targets = capped_targets(
            sizes, _resolve_weights(sources, weights), budget, most_copies
        )
        tilts = _solve_dual(histogram, sources, sizes, targets, most_copies)
        thresholds = _find_rounding_thresholds(
            doc_sizes, max_doc_count, sources, tilts, targets, most_copies
        )
    return Mixture(sources, sizes, targets, tilts, thresholds, most_copies, seed)


def with_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``; no shuffle.

    A text that is null or has no words has size 0 and is kept once. Duplicate rows are all counted
    and get the same number of copies. Rows whose source is not in the mixture get zero copies.
    """
    params_col = temp_column_name()
    size_col = temp_column_name()
    params = {
        "size": mixture.sizes,
        "target": mixture.targets,
        "tilt": mixture.tilts,
        "cut": mixture.cuts,
    }
    df = _with_source_params(
        with_column_no_pushdown(docs, size_col, _word_count()),
        mixture.sources,
        params_col,
        params,
    )
    source_params = col(params_col)
    rate = _sampling_rate(source_params["tilt"], col(size_col), mixture.most_copies)
    rate = when(source_params.isNotNull(), rate).otherwise(0.0)
    rounds_up = coalesce(
        _rounding_priority(rate, _sampling_uniform(mixture.seed))
        <= source_params["cut"],
        lit(False),
    )
    new_columns = {
        "size": col(size_col),
        "source_size": source_params["size"].cast("bigint"),
        "target": source_params["target"],
        "rate": rate,
        "copies": (floor(rate) + rounds_up.cast("int")).cast("int"),
    }
    return df.withColumns(new_columns).drop(params_col, size_col)


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times computed by ``with_copies``."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return with_copies(wrapped, mixture).select(
        inline(array_repeat("row", col("copies")))
    )


def capped_targets(
    sizes: np.ndarray, weights: Sequence[float], budget: float, most_copies: int
) -> np.ndarray:
    """Allocate ``budget * sum(sizes)`` by weight, capped at ``most_copies`` times each size."""
    targets = np.zeros(len(sizes))
    remaining_budget = Fraction(budget) * int(sizes.sum())
    remaining_weight = sum(map(Fraction, weights))
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(
        nonzero_indices, key=lambda i: int(sizes[i]) / Fraction(weights[i])
    ):
        target = min(
            remaining_budget * Fraction(weights[i]) / remaining_weight,
            most_copies * int(sizes[i]),
        )
        targets[i] = target
        remaining_budget -= target
        remaining_weight -= Fraction(weights[i])
    return targets


def _summarize_sources(
    histogram: DataFrame,
) -> tuple[list[str | None], np.ndarray, int]:
    """Return the sorted sources, their word counts and the maximum document count per source."""
    totals = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("words"),
        F.sum("count").alias("documents"),
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise UnusableInputError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    rows.sort(key=lambda row: (row.source is None, row.source))
    sizes = np.array([row.words for row in rows], dtype=np.int64)
    return (
        [row.source for row in rows],
        sizes,
        max((row.documents for row in rows), default=0),
    )


def _resolve_weights(sources: list[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        resolved = [weights.get(source, 0) for source in sources]
    else:
        resolved = list(islice(cycle(weights), len(sources)))
    if len(resolved) < len(sources) or not all(
        0 <= weight < math.inf for weight in resolved
    ):
        raise UnusableInputError(
            "Every source needs a finite weight that is not negative"
        )
    return resolved


def _solve_dual(
    histogram: DataFrame,
    sources: list[str | None],
    sizes: np.ndarray,
    targets: np.ndarray,
    most_copies: int,
) -> np.ndarray:
    """Solve for the tilts using Newton's method.

    Each step computes the gradient and diagonal Hessian in one aggregation. A step that would
    leave the bracketing interval falls back to bisection.
    """
    low = np.full(len(sources), _ZERO_RATE_TILT)
    high = np.full(len(sources), math.log(most_copies) + 1)
    tilts = np.select([targets >= most_copies * sizes, targets == 0], [high, low], 0.0)
    rate = _sampling_rate(col("own.tilt"), col("size"), most_copies)
    expected_words = rate * col("size") * col("count")
    slope = when(rate < most_copies, expected_words * col("size"))
    for _ in range(_MAX_NEWTON_STEPS):
        df = _with_source_params(histogram, sources, "own", {"tilt": tilts})
        expected_sizes, curvature = _aggregate_by_source(
            df, sources, 0.0, F.sum(expected_words), F.sum(slope)
        )
        gradient = expected_sizes - targets
        unconverged = np.abs(gradient) > _RELATIVE_TOLERANCE * targets
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        next_tilts = tilts - gradient / np.maximum(curvature, 1e-100)
        next_tilts = np.where(
            (low < next_tilts) & (next_tilts < high), next_tilts, (low + high) / 2
        )
        tilts = np.where(unconverged, next_tilts, tilts)
    raise UnusableInputError(f"The rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _find_rounding_thresholds(
    doc_sizes: DataFrame,
    max_doc_count: int,
    sources: list[str | None],
    tilts: np.ndarray,
    targets: np.ndarray,
    most_copies: int,
) -> np.ndarray:
    """Find the rounding priority threshold that brings each source closest to its target.

    The first pass finds the priority bucket where the target is crossed, and the second scans the
    individual priorities in that bucket. Each sorts about sqrt(n) rows for a source of n documents.
    """
    rate = _sampling_rate(col("own.tilt"), col("size"), most_copies)
    priority = _rounding_priority(rate, col("draw"))
    priority_bucket = floor(priority * (math.isqrt(max_doc_count) + 1))
    source_window = Window.partitionBy("source")

    def compute_excess(bins: Column, **extra_params: np.ndarray) -> DataFrame:
        df = _with_source_params(
            doc_sizes,
            sources,
            "own",
            {"tilt": tilts, "target": targets, **extra_params},
        )
        binned = df.groupBy(
            "source", col("own.target").alias("target"), bins.alias("bin")
        ).agg(
            F.sum(floor(rate) * col("size")).alias("certain"),
            F.sum(when(priority.isNotNull(), col("size"))).alias("extra"),
            F.max(priority).alias("last"),
        )
        cumulative_words = F.sum("certain").over(source_window) + F.sum("extra").over(
            source_window.orderBy("last")
        )
        return binned.withColumn("excess", cumulative_words - col("target"))

    buckets_reaching_target = compute_excess(priority_bucket).filter(col("excess") >= 0)
    (boundary_buckets,) = _aggregate_by_source(
        buckets_reaching_target, sources, math.inf, F.min("bin")
    )
    boundary_side = signum(priority_bucket - col("own.edge"))
    refined_bins = compute_excess(
        when(boundary_side == 0, priority).otherwise(boundary_side),
        edge=boundary_buckets,
    )
    reduces_error = (col("bin") < 1) & (col("excess") <= col("extra") / 2)
    return _aggregate_by_source(
        refined_bins.filter(reduces_error), sources, -math.inf, F.max("last")
    )[0]


def _with_source_params(
    df: DataFrame,
    sources: list[str | None],
    output_col: str,
    params: Mapping[str, np.ndarray],
) -> DataFrame:
    """Broadcast-join the per-source ``params`` onto ``df`` as the struct column ``output_col``."""
    join_key = temp_column_name()
    values = zip(
        sources, *(column.astype(float) for column in params.values()), strict=True
    )
    schema = ", ".join([f"{join_key} string", *(f"{name} double" for name in params)])
    lookup_df = create_small_dataframe(df.sparkSession, list(values), schema)
    lookup_df = broadcast(lookup_df.select(join_key, struct(*params).alias(output_col)))
    return df.join(lookup_df, _source_column().eqNullSafe(col(join_key)), "left").drop(
        join_key
    )


def _aggregate_by_source(
    df: DataFrame, sources: list[str | None], default: float, *aggregates: Column
) -> np.ndarray:
    """Return one array per aggregate in ``sources`` order, with ``default`` for missing values."""
    by_source = {
        row[0]: row[1:] for row in df.groupBy("source").agg(*aggregates).collect()
    }
    null_row = [None] * len(aggregates)
    values = np.array(
        [by_source.get(source, null_row) for source in sources], dtype=float
    )
    return np.where(np.isnan(values), default, values).reshape(-1, len(aggregates)).T


def _source_column() -> Column:
    return col("source").cast("string")


def _word_count() -> Column:
    num_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def _sampling_uniform(seed: int) -> Column:
    return uniform(lit(seed), "doc_id", "text")


def _sampling_rate(tilt: Column, size: Column, most_copies: int) -> Column:
    return least(exp(tilt * size), lit(float(most_copies)))


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return a priority between -1 and 1, or null if ``rate`` is an integer.

    The priority is negative with probability equal to the fractional part of ``rate``.
    """
    return draw - nullif(rate - floor(rate), lit(0.0))
