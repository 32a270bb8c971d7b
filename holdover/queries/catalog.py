"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from holdover.queries import (
    audits,
    enrichment,
    ingest,
    lookups,
    monitoring,
    sizing,
    warehouse,
)

QUERY_MODULES = (enrichment, warehouse, ingest, lookups, audits, monitoring, sizing)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has a single exact result, keyed by query name."""
    statements = {
        name: getattr(import_module(f"{function.__module__}_sql"), name.upper(), None)
        for name, function in all_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
