"""Discovery of the named queries for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from launchboard.plans import (
    catalog,
    daily,
    history,
    ingestion,
    market,
    models,
    predictions,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    daily,
    ingestion,
    catalog,
    models,
    quality,
    reports,
    history,
    market,
    predictions,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
