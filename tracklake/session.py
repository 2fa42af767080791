"""Helpers for creating a Spark session and running concurrent jobs on it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use Kryo because MLlib shuffles and checkpoints serialize JVM objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # The JVM does not JIT-compile larger methods; above this limit Spark generates smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up unreferenced checkpoints so they do not accumulate in a long-running service.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and directories come from ``spark-submit``."""
    config = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY, "1")),
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps in a thread pool, overlapping their Spark jobs to reduce idle time.

    Results are returned in the order of ``steps``; the first failure in that order is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
