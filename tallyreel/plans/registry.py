"""Registry of named queries, discovered from the public functions of this package's modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyreel.plans import (
    bands,
    catalogue,
    cohorts,
    estimates,
    loading,
    profiles,
    rankings,
    raters,
    stores,
    streams,
    studies,
)

QUERY_MODULES = (
    studies,
    loading,
    stores,
    profiles,
    rankings,
    cohorts,
    bands,
    raters,
    catalogue,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and inspect.getmodule(member) is module
    if not name.startswith("_")
}


def sql_definition(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has no SQL definition."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
