"""Registry of named queries: entry points that run over a directory of input tables.

A named query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
also take ``target``, which defaults to a new directory under ``spark.checkpoint.dir``.
Queries that depend on a date or the home country also accept it as a parameter.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERIES: dict[str, Query] = {}

_PACKAGES_WITH_QUERIES = (
    "analysis models plans quality sources streaming warehouse".split()
)


def query(function: Query) -> Query:
    """Register a function as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for name in _PACKAGES_WITH_QUERIES:
        package = importlib.import_module(f"tillstar.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))
