"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.queries import (
    clubs,
    ingestion,
    members,
    modelling,
    networks,
    people,
    quality,
    streams,
    tables,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    tables,
    updates,
    quality,
    members,
    clubs,
    people,
    networks,
    modelling,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
