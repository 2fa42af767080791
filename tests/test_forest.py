"""Tests comparing random forests trained from aggregated counts with MLlib on the same data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tracklake.models import classifier, forest
from tracklake.models.classifier import GenreClassifier, fit_classifier, fit_classifiers
from tracklake.models.training import MAX_CACHED_ROWS
from tracklake.schema import IMPUTED_FEATURES
from tracklake.sources.workspace import materialize


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 6, MAX_CACHED_ROWS + 1)
    features = rng.normal(size=(9, len(labels))) + rng.normal(size=(9, 6))[:, labels]
    features[0], features[1] = 0.5, features[1] > 0
    genres = pa.array(["pop", "jazz", "folk", "rock", "", None]).take(labels)
    table = pa.table(
        [np.arange(len(labels)), genres, *features], ["id", "genre", *IMPUTED_FEATURES]
    )
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def fitted(examples):
    """Return classifiers of depth 2 and 5, and the total number of training passes."""
    calls = []
    original_choose_splits = forest._choose_splits

    def spy_choose_splits(*args):
        calls.append(args)
        return original_choose_splits(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "_choose_splits", spy_choose_splits)
        return *fit_classifiers(examples, [2, 5]), len(calls)


def collect_predictions(model, examples):
    predictions_df = model.predict(examples.where(col("id") < 10_000))
    return predictions_df.select(
        "id", "genre", "predicted_genre", "probability"
    ).toPandas()


def test_forests_of_different_depths_share_training_passes(
    examples, fitted, monkeypatch
):
    shallow, deep, num_passes = fitted
    assert num_passes == 5
    assert [max(tree.depth for tree in model.trees) for model in (shallow, deep)] == [
        2,
        5,
    ]
    assert (shallow.forest.getMaxDepth(), len(shallow.trees)) == (
        2,
        classifier.NUM_TREES,
    )
    monkeypatch.setattr(forest, "_MOST_COUNTS", 1)
    node_by_node = fit_classifier(examples.repartition(3), depth=2)
    assert collect_predictions(node_by_node, examples).equals(
        collect_predictions(shallow, examples)
    )


def test_custom_forest_accuracy_matches_mllib(examples, fitted, monkeypatch):
    monkeypatch.setattr(classifier, "is_large", lambda _: False)
    custom_model = fitted[1]
    mllib_model = fit_classifier(examples)
    custom_pdf, mllib_pdf = (
        collect_predictions(model, examples).dropna()
        for model in (custom_model, mllib_model)
    )
    accuracies = [
        (pdf.genre == pdf.predicted_genre).mean() for pdf in (custom_pdf, mllib_pdf)
    ]
    assert accuracies[0] == pytest.approx(accuracies[1], abs=0.02)
    assert custom_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.08
    )


def test_vectorized_predictions_match_mllib_exactly(examples, fitted):
    custom_model = fitted[1]
    mllib_model = GenreClassifier(custom_model.forest, custom_model.genres)
    assert collect_predictions(custom_model, examples).equals(
        collect_predictions(mllib_model, examples)
    )
