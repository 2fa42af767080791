"""Song clusterer: k-means on audio features scaled to unit standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    count,
    element_at,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    xxhash64,
)

from tracklake.errors import UnusableInputError
from tracklake.functions.arrays import number_array
from tracklake.models.centres import fit_centres
from tracklake.models.training import SEED, is_large, repartition_for_training
from tracklake.operators.features import FeatureScale, scale_columns
from tracklake.operators.frames import create_small_dataframe, with_column_no_pushdown
from tracklake.schema import FEATURES, IMPUTED_FEATURES
from tracklake.session import run_concurrently
from tracklake.sources import storage
from tracklake.sources.workspace import materialize

# Number of clusters used by the service, and the k-means stopping criteria.
NUM_CLUSTERS = 2
ITERATIONS = 20
TOLERANCE = 1e-3

# A single initialization can reach a poor local optimum, especially with many duplicate rows.
NUM_STARTS = 4

# Centres are inlined in query plans, so stored tables with more centres than this are rejected.
MAX_CENTRES = 1_000

# Cluster descriptions returned by the service, and the fallback for unknown ids.
DESCRIPTIONS = {
    0: "Cluster 0: Potentially high energy, danceable",
    1: "Cluster 1: Potentially calmer, acoustic or instrumental",
}
UNKNOWN_CLUSTER = "Unknown_Cluster_ID"

_ENERGY_INDEX = FEATURES.index("energy")
_SCALED_COLUMNS = tuple(f"_scaled_{name}" for name in FEATURES)
_SUMMARY_SCHEMA = (
    "cluster_id bigint, centre array<double>, track_count bigint, cost double"
)


@dataclass(frozen=True)
class Clusterer:
    """K-means ``centres`` keyed by cluster id, in scaled units (features divided by ``divisors``)."""

    centres: dict[int, list[float]]
    divisors: list[float]

    def assign(
        self, df: DataFrame, columns: Sequence[str] = IMPUTED_FEATURES
    ) -> DataFrame:
        """Add ``cluster_id`` and ``squared_distance`` to a table or stream with no missing features.

        Ties go to the smaller id. Distances are explicit sums over non-nullable columns,
        which keeps the generated code short enough for the JVM to compile it.
        """
        scaled = dict(
            zip(_SCALED_COLUMNS, scale_columns(columns, self.divisors), strict=True)
        )
        ids = sorted(self.centres)
        distances = array(
            *(_squared_distance(self.centres[cluster_id]) for cluster_id in ids)
        )
        min_distance = array_min("_distances")
        nearest_position = array_position("_distances", min_distance).cast("int")
        return with_column_no_pushdown(
            df.withColumns(scaled), "_distances", distances
        ).select(
            *df.columns,
            element_at(number_array(ids), nearest_position).alias("cluster_id"),
            min_distance.alias("squared_distance"),
        )

    def by_falling_energy(self) -> "Clusterer":
        """Return a copy with clusters renumbered by descending energy to match ``DESCRIPTIONS``."""
        centres = sorted(
            self.centres.values(), key=lambda centre: -centre[_ENERGY_INDEX]
        )
        return Clusterer(dict(enumerate(centres)), self.divisors)

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the centres and scaling divisors to the new directory ``path``."""
        model = {"centres": list(self.centres.items()), "divisors": self.divisors}
        storage.write_json(spark, f"{path}/centres.json", model)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Clusterer":
        """Load the clusterer saved at ``path``."""
        model = storage.read_json(spark, f"{path}/centres.json")
        return cls(dict(model["centres"]), model["divisors"])

    @classmethod
    def from_table(cls, centres: DataFrame) -> "Clusterer":
        """Build a clusterer from a table of ``cluster_id``, ``centre`` and a shared ``divisor``."""
        rows = centres.take(MAX_CENTRES + 1)
        if not 0 < len(rows) <= MAX_CENTRES:
            raise UnusableInputError(f"A clusterer needs 1 to {MAX_CENTRES} centres")
        return cls(
            dict(sorted((row.cluster_id, row.centre) for row in rows)), rows[0].divisor
        )


def describe_cluster(cluster_id: Column) -> Column:
    """Return the service's description of a cluster."""
    descriptions = map_from_arrays(
        lit(list(DESCRIPTIONS)), lit(list(DESCRIPTIONS.values()))
    )
    return coalesce(try_element_at(descriptions, cluster_id), lit(UNKNOWN_CLUSTER))


def fit_clusterer(
    imputed_df: DataFrame, scale: FeatureScale, k: int = NUM_CLUSTERS
) -> Clusterer:
    """Fit k-means on all rows, keeping the lowest-cost restart. Ids follow descending energy."""
    return _fit_for_each_k(imputed_df, scale, [k])[0]


def sweep_cluster_counts(
    imputed_df: DataFrame, scale: FeatureScale, k_values: Sequence[int]
) -> DataFrame:
    """Fit a model for each ``k`` and return every cluster's ``centre``, size and ``cost``."""
    models = dict(
        zip(k_values, _fit_for_each_k(imputed_df, scale, k_values), strict=True)
    )

    def summarize(k: int) -> list[tuple]:
        return [(k, *cluster) for cluster in _summarize_clusters(imputed_df, models[k])]

    summaries = run_concurrently(
        imputed_df.sparkSession, (partial(summarize, k) for k in k_values)
    )
    return create_small_dataframe(
        imputed_df.sparkSession, list(chain(*summaries)), f"k int, {_SUMMARY_SCHEMA}"
    )


def refine_centres(
    imputed_df: DataFrame, scale: FeatureScale, initial_model: Clusterer
) -> tuple[Clusterer, DataFrame]:
    """Warm-start from ``initial_model``; return the refitted model and its cluster sizes and costs.

    Cluster ids, scaling and the centres of empty clusters are preserved.
    """
    features = _materialize_features(imputed_df, scale)
    model = _run_lloyd_iterations(features, initial_model)
    return model, create_small_dataframe(
        imputed_df.sparkSession, _summarize_clusters(features, model), _SUMMARY_SCHEMA
    )


def _squared_distance(centre: list[float]) -> Column:
    diffs = (
        f"({name} - {value!r}D)"
        for name, value in zip(_SCALED_COLUMNS, centre, strict=True)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _materialize_features(imputed_df: DataFrame, scale: FeatureScale) -> DataFrame:
    return materialize(
        repartition_for_training(imputed_df.select(*IMPUTED_FEATURES), scale.row_count)
    )


def _fit_for_each_k(
    imputed_df: DataFrame, scale: FeatureScale, k_values: Sequence[int]
) -> list[Clusterer]:
    if not is_large(scale.row_count):
        features = _materialize_features(imputed_df, scale)
        fit_jobs = (partial(_fit_kmeans, features, scale, k) for k in k_values)
        return run_concurrently(imputed_df.sparkSession, fit_jobs)
    features = repartition_for_training(
        imputed_df.select(*IMPUTED_FEATURES), scale.row_count
    )
    points = features.select(scale_columns(IMPUTED_FEATURES, scale.deviations)).toDF(
        *_SCALED_COLUMNS
    )
    return [
        Clusterer(dict(enumerate(centres)), scale.deviations).by_falling_energy()
        for centres in fit_centres(points, k_values, NUM_STARTS, ITERATIONS, TOLERANCE)
    ]


def _fit_kmeans(features: DataFrame, scale: FeatureScale, k: int) -> Clusterer:
    scaled = array(*scale_columns(IMPUTED_FEATURES, scale.deviations))
    points = features.select(array_to_vector(scaled).alias("features"))
    # MLlib fails on fewer than k distinct points. In that case, use each point as its own centre.
    if features.agg(approx_count_distinct(xxhash64(scaled))).first()[0] <= 2 * k:
        distinct = sorted(row[0] for row in features.select(scaled).distinct().take(k))
        if len(distinct) < k:
            return Clusterer(
                dict(enumerate(distinct)), scale.deviations
            ).by_falling_energy()

    def fit_once(seed_offset: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=k, maxIter=ITERATIONS, tol=TOLERANCE, seed=SEED + seed_offset
        ).fit(points)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    results = run_concurrently(
        features.sparkSession, (partial(fit_once, i) for i in range(NUM_STARTS))
    )
    return Clusterer(
        dict(enumerate(min(results)[1])), scale.deviations
    ).by_falling_energy()


def _run_lloyd_iterations(imputed_df: DataFrame, model: Clusterer) -> Clusterer:
    """Update each centre to its cluster mean until convergence or the iteration limit.

    Spark's DataFrame k-means does not accept initial centres, so each iteration is a plain
    aggregation over all rows that returns one row per cluster.
    """
    for _ in range(ITERATIONS):
        new_centres = model.centres | {
            row.cluster_id: row.mean
            for row in _compute_cluster_stats(imputed_df, model)
        }
        if new_centres == model.centres:
            break
        model = Clusterer(new_centres, model.divisors)
    return model


def _compute_cluster_stats(imputed_df: DataFrame, model: Clusterer) -> list[Row]:
    """Return the size (``tracks``), ``cost`` and scaled ``mean`` of each non-empty cluster."""
    mean = array(*map(avg, scale_columns(IMPUTED_FEATURES, model.divisors))).alias(
        "mean"
    )
    aggregates = count("*").alias("tracks"), F.sum("squared_distance").alias("cost")
    assigned = model.assign(imputed_df.select(*IMPUTED_FEATURES))
    return assigned.groupBy("cluster_id").agg(*aggregates, mean).collect()


def _summarize_clusters(imputed_df: DataFrame, model: Clusterer) -> list[tuple]:
    """Return a summary row for every cluster, including empty ones."""
    stats = {
        row.cluster_id: (row.tracks, row.cost)
        for row in _compute_cluster_stats(imputed_df, model)
    }
    return [
        (cluster_id, centre, *stats.get(cluster_id, (0, 0.0)))
        for cluster_id, centre in model.centres.items()
    ]
