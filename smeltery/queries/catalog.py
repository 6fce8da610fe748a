"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries import (
    csv_files,
    estimates,
    history,
    layers,
    predictions,
    progress,
    quality,
    reports,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    csv_files,
    progress,
    quality,
    history,
    reports,
    estimates,
    predictions,
    upkeep,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
