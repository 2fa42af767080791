"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import (
    intake,
    preparation,
    recommendations,
    requests,
    serving,
    streams,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            intake,
            preparation,
            requests,
            recommendations,
            training,
            serving,
            streams,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
