"""Tests that importing saved MLlib models into a release preserves their predictions."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS

from tracklake.errors import UnusableInputError
from tracklake.jobs.adopt import import_models
from tracklake.jobs.score import label_tracks
from tracklake.models.clusterer import fit_clusterer
from tracklake.models.release import load_release
from tracklake.operators.catalogue import build_catalogue
from tracklake.operators.features import fit_scale
from tracklake.operators.interactions import derive_ratings
from tracklake.operators.labels import UNKNOWN_GENRE
from tracklake.plans.inputs import read_training_tracks
from tracklake.schema import IMPUTED_FEATURES


def test_imported_models_match_original_predictions(spark, tiny_dir, tmp_path):
    training_df = read_training_tracks(spark, tiny_dir)
    scale = fit_scale(training_df)
    tracks_df = build_catalogue(training_df, scale.means)
    assembler = VectorAssembler(inputCols=list(IMPUTED_FEATURES), outputCol="raw")
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="raw", numTrees=5, seed=1)
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    als = ALS(maxIter=2, userCol="user_id", itemCol="item_id_int", seed=1).setNumBlocks(
        1
    )
    als_model = als.fit(derive_ratings(tracks_df))
    forest_model = Pipeline(stages=[indexer, assembler, forest]).fit(tracks_df)
    kmeans_model = Pipeline(stages=[assembler, scaler, KMeans(seed=1)]).fit(tracks_df)
    paths = [
        str(tmp_path / name)
        for name in ("als", "forest", "kmeans", "catalogue", "models")
    ]
    for writer, path in zip(
        (als_model, forest_model, kmeans_model, tracks_df.write), paths[:4], strict=True
    ):
        writer.save(path)

    with pytest.raises(UnusableInputError, match="must consist of StringIndexerModel"):
        import_models(spark, paths[0], paths[2], *paths[2:])
    import_models(spark, *paths)
    release = load_release(spark, paths[-1])
    assert release.means == pytest.approx(scale.means)

    genres = [*forest_model.stages[0].labels, UNKNOWN_GENRE]
    for row in label_tracks(
        forest_model.transform(tracks_df).drop("probability"), release
    ).collect():
        assert row.predicted_genre == genres[int(row.prediction)]
    clustered_df = label_tracks(kmeans_model.transform(tracks_df), release)
    assert clustered_df.select("prediction", "cluster_id").distinct().count() == 2
    for cluster_id, centre in fit_clusterer(tracks_df, scale).centres.items():
        assert centre == pytest.approx(release.clusterer.centres[cluster_id], abs=0.02)

    expected_by_user = dict(als_model.recommendForAllUsers(10).collect())
    for row in release.recommender.recommend(release.recommender.users).collect():
        assert row.score == pytest.approx(
            expected_by_user[row.user_id][row.rank - 1].rating, abs=1e-4
        )
