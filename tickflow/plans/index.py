"""Look up the built-in queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tickflow.plans import (
    analytics,
    conversion,
    estimation,
    ingestion,
    lookups,
    monitoring,
    storage,
    streams,
)

_MODULES = (
    ingestion,
    conversion,
    storage,
    lookups,
    monitoring,
    analytics,
    streams,
    estimation,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one. Table names match those in a dataset."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(files, key=str)
    }
