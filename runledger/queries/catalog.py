"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runledger.queries import (
    events,
    fields,
    ingest,
    learning,
    lineage,
    live,
    performance,
    reliability,
    reports,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    ingest,
    events,
    fields,
    reliability,
    performance,
    lineage,
    live,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring."""
    return "\n".join(
        f"{name:28}{query.__doc__}" for name, query in all_queries().items()
    )
