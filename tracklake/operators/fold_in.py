"""ALS fold-in: solve for one side's factors (e.g. new listeners) with the other side's fixed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tracklake.functions.kernels import solve_non_negative, to_list_array, to_matrix

_SOLUTION_SCHEMA = "pair_count bigint, features array<double>, loss double"


def fold_in(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    rank: int,
    reg_param: float,
    key: str = "user_id",
) -> DataFrame:
    """Solve for each ``key``'s ``features`` by regularised non-negative least squares.

    ``fixed_factors`` holds the other key of ``ratings`` and its ``features``. ``loss`` is the
    training objective: squared error plus ``reg_param`` times the rating count times the squared
    L2 norm. Spark aggregates the normal equations per key, so even a hot key reaches the solver
    as one small row.
    """
    triu = np.triu_indices(rank)
    gram_sql = ", ".join(
        f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*triu, strict=True)
    )
    rhs_sql = ", ".join(f"sum(vector[{i}] * rating)" for i in range(rank))
    normal_equations = (
        ratings.join(fixed_factors, fixed_factors.columns[0])
        .withColumn("vector", col("features").cast("array<double>"))
        .groupBy(key)
        .agg(
            count("*").alias("pair_count"),
            F.sum(col("rating") ** 2).alias("squares"),
            expr(f"array({gram_sql})").alias("products"),
            expr(f"array({rhs_sql})").alias("targets"),
        )
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            gram = np.zeros((len(batch), rank, rank))
            gram[:, triu[0], triu[1]] = to_matrix(batch["products"])
            gram[:, triu[1], triu[0]] = gram[:, triu[0], triu[1]]
            gram += (
                reg_param * batch["pair_count"].to_numpy()[:, None, None] * np.eye(rank)
            )
            rhs = to_matrix(batch["targets"])
            factors = solve_non_negative(gram, rhs)
            loss_delta = np.einsum(
                "ni,ni->n", np.einsum("nij,nj->ni", gram, factors) - 2 * rhs, factors
            )
            loss = np.maximum(batch["squares"].to_numpy() + loss_delta, 0.0)
            key_counts = batch.select([key, "pair_count"])
            with_factors = key_counts.append_column("features", to_list_array(factors))
            yield with_factors.append_column("loss", pa.array(loss))

    return normal_equations.mapInArrow(
        solve_batches, f"{key} {normal_equations.dtypes[0][1]}, {_SOLUTION_SCHEMA}"
    )
