"""Genre classifier: a random forest on the audio features, with its genre label mapping."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, arrow_udf, col

from tracklake.errors import UnusableInputError
from tracklake.functions.kernels import to_matrix
from tracklake.functions.tree_kernels import Tree, vote
from tracklake.models.forest import fit_forests, read_trees
from tracklake.models.training import SEED, is_large, repartition_for_training
from tracklake.operators.labels import label_to_index, index_to_label
from tracklake.schema import FEATURES, IMPUTED_FEATURES
from tracklake.session import run_concurrently
from tracklake.sources import storage

# Random forest hyperparameters.
NUM_TREES = 50
MAX_DEPTH = 5

# Every tree node stores a count per class, so model size grows with the number of classes.
MAX_CLASSES = 10_000

_VECTOR = "_vector"
_CHANCES = "_chances"
_VOTE = "_vote"


@dataclass(frozen=True)
class GenreClassifier:
    """A random forest whose class ``i`` is ``genres[i]``, with an extra class for a null genre.

    A forest loaded from storage also has its ``trees`` as arrays. These give the same predictions
    as MLlib but score rows in batches, which is several times faster.
    """

    forest: RandomForestClassificationModel
    genres: list[str]
    trees: list[Tree] | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        self.forest.setFeaturesCol(_VECTOR).setProbabilityCol(_CHANCES)
        self.forest.setPredictionCol("").setRawPredictionCol("")

    def predict(
        self, df: DataFrame, columns: Sequence[str] = IMPUTED_FEATURES
    ) -> DataFrame:
        """Add ``predicted_genre`` and ``probability`` to a table or stream with no missing features."""
        if self.trees:
            return self._predict_in_batches(df, columns)
        scored = self.forest.transform(df.select("*", _as_vector(columns)))
        probabilities = col(_CHANCES)
        max_probability = array_max(probabilities)
        predicted_index = (array_position(probabilities, max_probability) - 1).cast(
            "int"
        )
        return scored.withColumn(_CHANCES, vector_to_array(probabilities)).select(
            *df.columns,
            index_to_label(self.genres, predicted_index).alias("predicted_genre"),
            max_probability.alias("probability"),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total impurity reduction."""
        return dict(
            zip(
                FEATURES, self.forest.featureImportances.toArray().tolist(), strict=True
            )
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the forest and genre labels to the new directory ``path``."""
        self.forest.write().session(spark).save(f"{path}/forest")
        storage.write_json(spark, f"{path}/genres.json", self.genres)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "GenreClassifier":
        """Load the classifier saved at ``path``."""
        return _load_classifier(
            spark, f"{path}/forest", storage.read_json(spark, f"{path}/genres.json")
        )

    def _predict_in_batches(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        trees = self.trees

        @arrow_udf("winner int, chance double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                vote(trees, to_matrix(vectors)), ["winner", "chance"]
            )

        return df.withColumn(_VOTE, predict_batch(array(*columns))).select(
            *df.columns,
            index_to_label(self.genres, col(_VOTE)["winner"]).alias("predicted_genre"),
            col(_VOTE)["chance"].alias("probability"),
        )


def fit_classifier(
    filled: DataFrame, label: str = "genre", depth: int = MAX_DEPTH
) -> GenreClassifier:
    """Fit on imputed features. Genres are indexed by descending frequency, then by name."""
    return fit_classifiers(filled, [depth], label)[0]


def fit_classifiers(
    filled: DataFrame, depths: Sequence[int], label: str = "genre"
) -> list[GenreClassifier]:
    """Fit one model per depth, as in :func:`fit_classifier`. Large inputs need only one fit."""
    counts = dict(filled.groupBy(label).count().take(MAX_CLASSES + 1))
    if not 0 < len(counts) <= MAX_CLASSES:
        raise UnusableInputError(
            f"A classifier needs 1 to {MAX_CLASSES} distinct {label} values"
        )
    genres = sorted(counts.keys() - {None}, key=lambda genre: (-counts[genre], genre))

    train_df = filled.select(*IMPUTED_FEATURES, label)
    row_count = sum(counts.values())
    label_index = label_to_index(genres, col(label))
    num_classes = max(len(genres) + 1, 2)
    if is_large(row_count):
        examples = train_df.select(label_index.alias("label"), *IMPUTED_FEATURES)
        paths = fit_forests(examples, row_count, num_classes, NUM_TREES, depths)
        return [_load_classifier(filled.sparkSession, path, genres) for path in paths]

    # Declaring the class count saves a pass over the data and bypasses MLlib's 100-class limit.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    examples = repartition_for_training(train_df, row_count).select(
        label_index.cast("double").alias("label", metadata=label_metadata),
        _as_vector(IMPUTED_FEATURES),
    )

    def fit(depth: int) -> GenreClassifier:
        forest = RandomForestClassifier(numTrees=NUM_TREES, maxDepth=depth, seed=SEED)
        return GenreClassifier(forest.setFeaturesCol(_VECTOR).fit(examples), genres)

    return run_concurrently(
        filled.sparkSession, (partial(fit, depth) for depth in depths)
    )


def _load_classifier(
    spark: SparkSession, path: str, genres: list[str]
) -> GenreClassifier:
    forest = RandomForestClassificationModel.read().session(spark).load(path)
    return GenreClassifier(forest, genres, read_trees(spark, path))


def _as_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(array(*columns)).alias(_VECTOR)
