"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    audits,
    forecasting,
    layers,
    live,
    operations,
    preparation,
    reporting,
    series,
    storage,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    storage,
    layers,
    operations,
    preparation,
    series,
    reporting,
    audits,
    live,
    forecasting,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
