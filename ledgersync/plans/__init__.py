"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job or a stream writes to a new target under the session's shared directory.
The ``*_sql`` modules define the equivalent queries in DuckDB SQL, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersync.plans import accounts, catalog, invoices, links, streams, suggestions

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query
        for module in (links, accounts, catalog, invoices, streams, suggestions)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
