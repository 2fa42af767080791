"""Tune the genre classifier's maximum tree depth with cross-validation."""

from collections import Counter
from collections.abc import Collection
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, pmod, try_divide

from tracklake.models.classifier import fit_classifier, fit_classifiers
from tracklake.models.release import CLASSIFIER, MEANS, write_means
from tracklake.operators.cleaning import filter_training_rows
from tracklake.operators.features import impute_features, fit_scale
from tracklake.operators.frames import repartition_small_scan, create_small_dataframe
from tracklake.schema import FEATURES
from tracklake.session import run_concurrently
from tracklake.sources.commits import create_version
from tracklake.sources.workspace import materialize

FOLDS = 3

_TRIALS_SCHEMA = "max_depth int, fold int, train_count bigint, test_count bigint, correct_count bigint"


def tune_classifier(
    tracks: DataFrame,
    model_folder: str,
    depths: Collection[int],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each depth, refit the best on all rows and save it with its imputation means.

    Only training rows with a genre are used. To avoid leakage, folds are assigned by id, so
    duplicates share a fold, and each held-out fold is imputed with the means of the other folds.
    The result has one row per depth and fold. The ``chosen`` depth has the most correct
    predictions, with ties going to the smaller depth.
    """
    spark = tracks.sparkSession
    labelled = filter_training_rows(tracks).dropna(subset="genre")
    df = materialize(
        labelled.select(pmod("id", num_folds).alias("fold"), "genre", *FEATURES)
    )
    train_dfs = [df.filter(col("fold") != fold) for fold in range(num_folds)]
    *fold_stats, overall_stats = run_concurrently(
        spark, (partial(fit_scale, split) for split in (*train_dfs, df))
    )
    depth_grid = sorted(set(depths))

    def evaluate_fold(fold: int) -> list[tuple[int, ...]]:
        means, test_df = fold_stats[fold].means, repartition_small_scan(
            df.filter(col("fold") == fold)
        )
        models = fit_classifiers(impute_features(train_dfs[fold], means), depth_grid)
        test_df, is_correct = impute_features(test_df, means), col("genre") == col(
            "predicted_genre"
        )
        count_dfs = (
            model.predict(test_df).agg(count("*"), count_if(is_correct))
            for model in models
        )
        return [
            (depth, fold, fold_stats[fold].row_count, *count_df.first())
            for depth, count_df in zip(depth_grid, count_dfs, strict=True)
        ]

    fold_results = run_concurrently(
        spark, (partial(evaluate_fold, fold) for fold in range(num_folds))
    )
    trials = sorted(chain(*fold_results))
    correct_by_depth = Counter()
    for depth, *_, correct_count in trials:
        correct_by_depth[depth] += correct_count
    best_depth = max(correct_by_depth, key=correct_by_depth.get)

    with create_version(spark, model_folder) as path:
        best_model = fit_classifier(
            impute_features(df, overall_stats.means), depth=best_depth
        )
        best_model.write(spark, f"{path}/{CLASSIFIER}")
        write_means(spark, f"{path}/{MEANS}", overall_stats.means)
    return create_small_dataframe(spark, trials, _TRIALS_SCHEMA).withColumns(
        {
            "accuracy": try_divide("correct_count", "test_count"),
            "chosen": col("max_depth") == best_depth,
        }
    )
