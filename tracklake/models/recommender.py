"""Recommender with non-negative user and item factors, fitted by alternating least squares."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tracklake.errors import UnusableInputError
from tracklake.functions.arrays import dot, mean_vector
from tracklake.models.training import SEED, get_training_partition_count
from tracklake.operators.fold_in import fold_in
from tracklake.operators.interactions import derive_ratings, log_ratings_summary
from tracklake.operators.positions import number_rows
from tracklake.operators.top_k import RECOMMENDATION_COUNT, top_k
from tracklake.session import run_concurrently
from tracklake.sources import storage
from tracklake.sources.workspace import materialize, ensure_checkpoint_folder

log = logging.getLogger(__name__)

# ALS hyperparameters.
RANK = 10
ITERATIONS = 10
REG_PARAM = 0.1

# Target maximum number of ratings that a single task handles for one user or item.
RATINGS_PER_ID = 1_000_000

ITEM_RATINGS_SCHEMA = (
    "item_id_int int, user_id int, rating_count bigint, base_rating double, rating double, "
    "rating_variance double, weight double"
)


@dataclass(frozen=True)
class Recommender:
    """User and item factor tables, each with a key and ``features``. Scores are dot products."""

    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_features``, ``item_features`` and ``prediction``; null for unknown keys."""
        for factors, name in (
            (self.users, "user_features"),
            (self.items, "item_features"),
        ):
            pairs = pairs.join(
                factors.withColumnRenamed("features", name), factors.columns[0], "left"
            )
        prediction = dot(col("user_features"), col("item_features"), RANK)
        return pairs.withColumn("prediction", prediction)

    def recommend(
        self, requested_users: DataFrame, k: int = RECOMMENDATION_COUNT
    ) -> DataFrame:
        """Return the ranked top ``k`` items for each distinct known user in ``requested_users``."""
        key = self.users.columns[0]
        known_users = self.users.join(
            requested_users.select(key).distinct(), key, "left_semi"
        )
        return top_k(known_users, self.items, k)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write both factor tables as Parquet to the new folder ``path``."""
        tables = {"users": self.users, "items": self.items}
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            ),
        )
        schemas = {name: df.schema.toDDL() for name, df in tables.items()}
        storage.write_json(spark, f"{path}/schemas.json", schemas)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load the recommender stored at ``path``."""
        schemas = storage.read_json(spark, f"{path}/schemas.json")
        return cls(
            users=spark.read.schema(schemas["users"]).parquet(f"{path}/users"),
            items=spark.read.schema(schemas["items"]).parquet(f"{path}/items"),
        )


def aggregate_item_ratings(training_df: DataFrame) -> DataFrame:
    """Derive ratings from training rows and aggregate them by item and its single user.

    An item's ``weight`` is its rating count divided by the average count of that user's items.
    """
    ratings = derive_ratings(training_df.select("track_id", "popularity_numeric"))
    items = ratings.groupBy("item_id_int", "user_id").agg(
        F.count("*").alias("rating_count"),
        avg("base_rating").alias("base_rating"),
        avg("rating").alias("rating"),
        var_pop("rating").alias("rating_variance"),
    )
    # The window partition is bounded: a user bucket holds at most 1/100,000 of the 2**31 item keys.
    avg_count = avg("rating_count").over(Window.partitionBy("user_id"))
    return items.withColumn("weight", col("rating_count") / avg_count)


def fit_on_popularity(items: DataFrame) -> Recommender | None:
    """Fit on the materialized output of :func:`aggregate_item_ratings`; return None if empty.

    ALS would send all ratings of a frequent track to one task, so it receives one weighted rating
    per item instead. An item has a single user, so fitting ``sqrt(weight)`` times its mean rating
    and dividing its vector by ``sqrt(weight)`` minimises exactly the loss over all ratings.

    For the same reason, the vectors of a user's items with same-sign ratings are scalar multiples
    of each other in every iteration. One pooled item that combines their squared ratings makes the
    same contribution to the user's normal equations. ALS therefore solves for at most two items
    per user, and each original item's vector is recovered by scaling the pooled vector.
    """
    item_count, rating_count = items.agg(F.count("*"), F.sum("rating_count")).first()
    if not item_count:
        log.warning("No track has a finite popularity; the recommender is not trained")
        return None
    log_ratings_summary(items, rating_count)

    rating, pool = col("rating"), col("pool")
    items_with_pool = items.withColumn(
        "pool", 2 * col("user_id") + (rating < 0).cast("int")
    )
    sum_squares = F.sum(col("weight") * rating * rating).alias("squares")
    pools = items_with_pool.groupBy("user_id", "pool").agg(
        sum_squares, F.count("*").alias("size")
    )
    # Regularisation scales with a user's item count, so scale the squares down by the same ratio.
    magnitude = sqrt(col("squares") / avg("size").over(Window.partitionBy("user_id")))
    pooled_rating = when(pool % 2 == 0, magnitude).otherwise(-magnitude)
    pools = materialize(pools.select("user_id", "pool", pooled_rating.alias("pooled")))

    model = _factorize(pools, item_count)
    pool_factors = model.itemFactors.withColumnRenamed("id", "pool").join(
        pools.drop("user_id"), "pool"
    )
    scale = coalesce(try_divide(rating, col("pooled")), lit(0.0))
    features = array(*((col("features")[i] * scale).cast("float") for i in range(RANK)))
    joined_df = items_with_pool.join(broadcast(pool_factors), "pool")
    return Recommender(
        users=model.userFactors.withColumnRenamed("id", "user_id"),
        items=joined_df.select("item_id_int", features.alias("features")),
    )


def fit_on_ratings(
    pairs: DataFrame,
    user_col: str = "user_id",
    item_col: str = "track_id",
    ratings_per_id: int = RATINGS_PER_ID,
) -> Recommender:
    """Fit on one ``rating`` per user-item pair. The model keeps the original ids, of any type.

    ALS needs 32-bit ids, which are assigned sequentially to avoid hash collisions. It also solves
    for each id in one task, so a user or item with more than ``ratings_per_id`` ratings is salted
    across several surrogate ids. Every fit ends with one more iteration on the original ids, each
    solved exactly from the summed normal equations of all its ratings.
    """
    pairs = materialize(pairs.select(user_col, item_col, "rating"))
    id_jobs = [
        partial(_assign_surrogate_ids, pairs, column, ratings_per_id)
        for column in (user_col, item_col)
    ]
    count, user_ids, item_ids = run_concurrently(
        pairs.sparkSession, [pairs.count, *id_jobs]
    )
    if not count:
        raise UnusableInputError("There are no ratings to fit the recommender on")

    surrogate_id = col("first_id") + pmod(F.hash(user_col, item_col), col("stand_ins"))
    with_user_ids = pairs.join(user_ids, user_col).select(
        *pairs.columns, surrogate_id.alias("_user")
    )
    ratings = with_user_ids.join(item_ids, item_col).select(
        "_user", surrogate_id, "rating"
    )

    def solve_factors(key: str, fixed_factors: DataFrame) -> DataFrame:
        factors = fold_in(pairs, fixed_factors, RANK, REG_PARAM, key)
        return materialize(factors.select(key, col("features").cast("array<float>")))

    approx_user_factors = materialize(
        _average_surrogate_factors(_factorize(ratings, count).userFactors, user_ids)
    )
    item_factors = solve_factors(item_col, approx_user_factors)
    return Recommender(users=solve_factors(user_col, item_factors), items=item_factors)


def _assign_surrogate_ids(
    pairs: DataFrame, column: str, ratings_per_id: int
) -> DataFrame:
    """Assign each ``column`` value ``stand_ins`` consecutive ids, starting at ``first_id``."""
    surrogate_count = ceil(F.count("*") / ratings_per_id).cast("int").alias("stand_ins")
    ids = materialize(pairs.groupBy(column).agg(surrogate_count))
    numbered = number_rows(
        ids, xxhash64(column), then_by=col(column), width=col("stand_ins")
    )
    first_id = col("position").cast("int").alias("first_id")
    return materialize(numbered.rows.select(column, first_id, "stand_ins"))


def _average_surrogate_factors(factors: DataFrame, ids: DataFrame) -> DataFrame:
    key, first_id = ids.columns[0], col("first_id")
    last_id = first_id + col("stand_ins") - 1
    surrogate_ids = ids.select(key, explode(sequence(first_id, last_id)).alias("id"))
    mean = mean_vector(col("features"), RANK).cast("array<float>")
    return factors.join(surrogate_ids, "id").groupBy(key).agg(mean.alias("features"))


def _factorize(ratings: DataFrame, count: int) -> ALSModel:
    """Fit ALS on (user, item, rating), truncating lineage via the session's checkpoint folder."""
    ensure_checkpoint_folder(ratings.sparkSession)
    als = ALS(
        rank=RANK, maxIter=ITERATIONS, regParam=REG_PARAM, nonnegative=True, seed=SEED
    )
    als.setNumBlocks(get_training_partition_count(ratings.sparkSession, count))
    return als.fit(ratings.toDF("user", "item", "rating"))
