"""Import saved MLlib models and publish them as a release without refitting."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IndexToString,
    StandardScalerModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import SparkSession

from tracklake.errors import UnusableInputError
from tracklake.jobs.answers import all_track_lists
from tracklake.models import release
from tracklake.models.classifier import GenreClassifier
from tracklake.models.clusterer import Clusterer
from tracklake.models.recommender import Recommender
from tracklake.operators.catalogue import CATALOGUE_SCHEMA
from tracklake.operators.features import fit_scale
from tracklake.schema import FEATURES, IMPUTED_FEATURES
from tracklake.sources import storage
from tracklake.sources.commits import create_version


def import_models(
    spark: SparkSession,
    als_path: str,
    forest_path: str,
    kmeans_path: str,
    catalogue_path: str,
    model_folder: str,
) -> None:
    """Import saved models and their catalogue into ``model_folder`` as a new release.

    Args:
        als_path: path to an ``ALSModel`` trained on user buckets and item keys.
        forest_path: path to a pipeline of string indexer, vector assembler and random forest.
        kmeans_path: path to a pipeline of vector assembler, standard scaler and k-means. Its
            clusters are renumbered by descending energy to match the cluster descriptions.
        catalogue_path: path to a Parquet table with the catalogue schema.
    """
    als_model = ALSModel.load(storage.require_path(spark, als_path, "the ALS model"))
    models = {
        release.RECOMMENDER: Recommender(
            users=als_model.userFactors.withColumnRenamed("id", "user_id"),
            items=als_model.itemFactors.withColumnRenamed("id", "item_id_int"),
        ),
        release.CLASSIFIER: _load_classifier(
            storage.require_path(spark, forest_path, "the forest pipeline")
        ),
        release.CLUSTERER: _load_clusterer(
            storage.require_path(spark, kmeans_path, "the k-means pipeline")
        ),
    }
    storage.require_path(spark, catalogue_path, "the catalogue")
    catalogue_df = spark.read.schema(CATALOGUE_SCHEMA).parquet(catalogue_path)
    # Mean imputation preserves the mean, so the original means can be recovered from the catalogue.
    means = fit_scale(catalogue_df.select(*IMPUTED_FEATURES).toDF(*FEATURES)).means

    with create_version(spark, model_folder) as path:
        for model_name, model in models.items():
            model.write(spark, f"{path}/{model_name}")
        catalogue_df.write.parquet(f"{path}/{release.CATALOGUE}")
        track_lists_df = all_track_lists(models[release.RECOMMENDER], catalogue_df)
        track_lists_df.write.parquet(f"{path}/{release.TRACK_LISTS}")
        release.write_means(spark, f"{path}/{release.MEANS}", means)


def _load_classifier(path: str) -> GenreClassifier:
    stage_types = (StringIndexerModel, VectorAssembler, RandomForestClassificationModel)
    indexer, _, forest = _load_pipeline_stages(path, *stage_types)
    return GenreClassifier(forest, list(indexer.labelsArray[0]))


def _load_clusterer(path: str) -> Clusterer:
    _, scaler, kmeans = _load_pipeline_stages(
        path, VectorAssembler, StandardScalerModel, KMeansModel
    )
    if scaler.getWithMean() or not scaler.getWithStd():
        raise UnusableInputError(f"The scaler at {path} must scale without centring")
    centres = dict(enumerate(centre.tolist() for centre in kmeans.clusterCenters()))
    return Clusterer(centres, scaler.std.toArray().tolist()).by_falling_energy()


def _load_pipeline_stages(path: str, *stage_types: type) -> list:
    """Load pipeline stages and check they match ``stage_types`` and use the imputed features."""
    all_stages = PipelineModel.load(path).stages
    stages = [stage for stage in all_stages if not isinstance(stage, IndexToString)]
    if tuple(map(type, stages)) != stage_types:
        expected = ", ".join(stage_type.__name__ for stage_type in stage_types)
        raise UnusableInputError(f"The pipeline at {path} must consist of {expected}")
    if (
        tuple(stages[stage_types.index(VectorAssembler)].getInputCols())
        != IMPUTED_FEATURES
    ):
        raise UnusableInputError(
            f"The pipeline at {path} must read {', '.join(IMPUTED_FEATURES)}"
        )
    return stages
