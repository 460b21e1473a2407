"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    audits,
    dimensions,
    edits,
    facts,
    loads,
    lookups,
    models,
    previews,
    reports,
    staging,
    streams,
    takings,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (loads, staging, edits, dimensions, previews, facts, streams)
_ANALYTICS_MODULES = (audits, reports, takings, lookups, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_ANALYTICS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
