"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import (
    dashboards,
    evaluation,
    live,
    messages,
    models,
    profiles,
    reports,
    rules,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        rules,
        messages,
        profiles,
        dashboards,
        live,
        evaluation,
        reports,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
