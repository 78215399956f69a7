"""Catalog of the queries and their equivalent DuckDB SQL definitions."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from jamcast.plans import (
    audits,
    evaluation,
    features,
    forecasting,
    ingestion,
    roads,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    ingestion,
    features,
    training,
    forecasting,
    evaluation,
    audits,
    roads,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query packages, keyed by name."""
    return {
        name: query
        for package in _PACKAGES
        for name, query in vars(package).items()
        if inspect.isfunction(query)
        and query.__module__ == package.__name__
        and not name.startswith("_")
    }


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs, such as ``buckets`` and ``examples``, to a query."""
    ctes = (files(__package__) / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def sql_definitions() -> dict[str, str]:
    """Return the available SQL statements by query name. They read from views named after the input tables."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in sorted(files(package).iterdir(), key=str)
        if file.name.endswith(".sql")
    }
