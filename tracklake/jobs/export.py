"""Export a release in native MLlib formats, for Spark applications that do not use this library.

An export is a folder with four artifacts:

- ``recommender``: an ``ALSModel`` over ``user_id`` and ``item_id_int``.
- ``classifier``: a ``PipelineModel`` from the nine ``_imputed`` columns to ``predicted_genre``.
- ``clusterer``: a ``PipelineModel`` from the same columns to ``cluster_id``.
- ``catalogue``: a Parquet table.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IndexToString,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, zip_with

from tracklake.functions.arrays import constant_array, dot
from tracklake.functions.keys import user_bucket
from tracklake.functions.numbers import is_finite
from tracklake.models.classifier import GenreClassifier
from tracklake.models.clusterer import Clusterer
from tracklake.models.recommender import Recommender
from tracklake.models.release import (
    CATALOGUE,
    CLASSIFIER,
    CLUSTERER,
    MODELS,
    RECOMMENDER,
    Release,
    load_release,
)
from tracklake.operators.frames import repartition_small_scan, union_by_name
from tracklake.operators.interactions import expected_rating
from tracklake.operators.labels import UNKNOWN_GENRE
from tracklake.schema import IMPUTED_FEATURES
from tracklake.session import run_concurrently
from tracklake.sources.commits import get_current_version, create_version

# MLlib scores in single precision.
_SCORE_TOLERANCE = 1e-4


def export_release(spark: SparkSession, model_folder: str, export_folder: str) -> str:
    """Export the current release as a new version in ``export_folder`` and return its path.

    The models are not refitted.
    """
    release = load_release(spark, model_folder, (*MODELS, CATALOGUE))
    writers = {
        RECOMMENDER: _build_als_model(spark, release.recommender)
        .write()
        .session(spark),
        CLASSIFIER: _build_forest_pipeline(release.classifier).write().session(spark),
        CLUSTERER: _build_kmeans_pipeline(spark, release.clusterer)
        .write()
        .session(spark),
        CATALOGUE: release.catalogue.write.format("parquet"),
    }
    with create_version(spark, export_folder) as path:
        run_concurrently(
            spark, (partial(writers[name].save, f"{path}/{name}") for name in writers)
        )
    return get_current_version(spark, export_folder, "the export")[1]


def verify_export(release: Release, path: str) -> DataFrame:
    """Load the export at ``path`` with plain MLlib and compare its predictions with ``release``.

    Both score the exported catalogue. The result has one row per ``model`` with ``scored_rows``,
    ``differing_rows``, and the export's ``entries`` and ``quality``: item count and RMSE for the
    recommender, genre count and accuracy for the classifier, and centre count and mean squared
    distance for the clusterer.
    """
    catalogue = repartition_small_scan(
        release.catalogue.sparkSession.read.parquet(f"{path}/{CATALOGUE}")
    )
    checks = {
        RECOMMENDER: _verify_als,
        CLASSIFIER: _verify_forest,
        CLUSTERER: _verify_kmeans,
    }
    jobs = (
        partial(checks[name], release, catalogue, f"{path}/{name}") for name in checks
    )
    return union_by_name(run_concurrently(catalogue.sparkSession, jobs))


def _build_als_model(spark: SparkSession, recommender: Recommender) -> ALSModel:
    """Build the model through the JVM, as PySpark creates ALS and k-means models only by fitting."""
    factor_jdfs = [
        factors.toDF("id", "features")._jdf
        for factors in (recommender.users, recommender.items)
    ]
    rank = len(recommender.items.first().features)
    java_model = spark._jvm.org.apache.spark.ml.recommendation.ALSModel(
        RECOMMENDER, rank, *factor_jdfs
    )
    model = ALSModel(java_model).setUserCol("user_id").setItemCol("item_id_int")
    return model.setColdStartStrategy("drop")


def _build_forest_pipeline(classifier: GenreClassifier) -> PipelineModel:
    genres = classifier.genres
    forest = classifier.forest.copy()
    indexer = StringIndexerModel.from_labels(
        genres, "genre", "label", handleInvalid="keep"
    )
    forest.setFeaturesCol("features").setRawPredictionCol("votes")
    forest.setProbabilityCol("probability").setPredictionCol("prediction")
    label_converter = IndexToString(inputCol="prediction", outputCol="predicted_genre")
    return PipelineModel(
        [
            indexer,
            _build_assembler(),
            forest,
            label_converter.setLabels([*genres, UNKNOWN_GENRE]),
        ]
    )


def _build_kmeans_pipeline(spark: SparkSession, clusterer: Clusterer) -> PipelineModel:
    jvm_spark = spark._jvm.org.apache.spark
    parse_vector = jvm_spark.mllib.linalg.Vectors.parse
    divisors = parse_vector(str(clusterer.divisors)).asML()
    means = jvm_spark.ml.linalg.Vectors.zeros(len(clusterer.divisors))
    scaler = StandardScalerModel(
        jvm_spark.ml.feature.StandardScalerModel("scaler", divisors, means)
    )
    centres = [
        parse_vector(str(centre)) for _, centre in sorted(clusterer.centres.items())
    ]
    mllib_model = jvm_spark.mllib.clustering.KMeansModel(centres)
    kmeans = KMeansModel(jvm_spark.ml.clustering.KMeansModel(CLUSTERER, mllib_model))
    kmeans.set(kmeans.k, max(len(centres), 2))
    scaler.setInputCol("features").setOutputCol("scaled_features")
    kmeans.setFeaturesCol("scaled_features").setPredictionCol("cluster_id")
    return PipelineModel([_build_assembler(), scaler, kmeans])


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(IMPUTED_FEATURES), outputCol="features")


def _verify_als(release: Release, catalogue: DataFrame, path: str) -> DataFrame:
    model = ALSModel.load(path)
    rated = catalogue.filter(is_finite(col("popularity_numeric")))
    user_id = user_bucket(col("item_id_int")).alias("user_id")
    baseline = release.recommender.predict(
        rated.select("item_id_int", user_id, expected_rating())
    )
    scored = model.transform(baseline.withColumnRenamed("prediction", "original"))
    is_mismatch = F.abs(col("prediction") - col("original")) > _SCORE_TOLERANCE
    rmse = sqrt(avg((col("prediction") - col("rating")) ** 2))
    return _build_report(
        RECOMMENDER, scored, is_mismatch, model.itemFactors.count(), rmse
    )


def _verify_forest(release: Release, catalogue: DataFrame, path: str) -> DataFrame:
    model = PipelineModel.load(path)
    baseline = release.classifier.predict(catalogue).drop("probability")
    scored = model.transform(baseline.withColumnRenamed("predicted_genre", "original"))
    prediction = col("predicted_genre")
    num_genres = len(model.stages[0].labelsArray[0])
    accuracy = avg((prediction == col("genre")).cast("int"))
    return _build_report(
        CLASSIFIER, scored, prediction != col("original"), num_genres, accuracy
    )


def _verify_kmeans(release: Release, catalogue: DataFrame, path: str) -> DataFrame:
    model = PipelineModel.load(path)
    baseline = release.clusterer.assign(catalogue)
    scored = model.transform(baseline.withColumnRenamed("cluster_id", "original"))
    centres = [centre.tolist() for centre in model.stages[-1].clusterCenters()]
    cluster_id = col("cluster_id")
    scaled = vector_to_array(col("scaled_features"))
    residuals = zip_with(
        scaled, constant_array(centres, "array<double>")[cluster_id], lambda a, b: a - b
    )
    cost = avg(dot(residuals, residuals))
    return _build_report(
        CLUSTERER, scored, cluster_id != col("original"), len(centres), cost
    )


def _build_report(
    model_name: str,
    scored: DataFrame,
    is_mismatch: Column,
    num_entries: int,
    quality: Column,
) -> DataFrame:
    return scored.agg(
        lit(model_name).alias("model"),
        count("*").alias("scored_rows"),
        count_if(is_mismatch).alias("differing_rows"),
        lit(num_entries).cast("bigint").alias("entries"),
        quality.alias("quality"),
    )
