"""Predefined queries that run the jobs and analyses on a directory of input tables.

Every public function of the modules in ``TOPICS`` takes ``(spark, data_dir)`` and returns a
DataFrame. Queries that write data use scratch storage and return the data read back from it.

Where a result can be expressed in plain SQL, the function ``name`` is followed by a constant
``NAME_SQL`` in DuckDB's dialect. This reference implementation favours simplicity over scalability,
and the tests compare the query's output against it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "refresh",
    "warehouse",
    "ingest",
    "metrics",
    "text",
    "customers",
    "products",
    "deliveries",
    "estimates",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
