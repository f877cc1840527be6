"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coinassay.plans import (
    analytics,
    audit,
    dashboard,
    history,
    ingest,
    labels,
    models,
    quality,
    store,
    streams,
)

_QUERY_MODULES = (
    analytics,
    dashboard,
    audit,
    labels,
    ingest,
    store,
    history,
    quality,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
