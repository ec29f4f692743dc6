"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchcast.queries import (
    feeds,
    forecasts,
    games,
    market,
    matchups,
    models,
    players,
    plays,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            games,
            plays,
            players,
            matchups,
            models,
            market,
            forecasts,
            updates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
