"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftgate.queries import (
    audits,
    estimates,
    incremental,
    layers,
    monitoring,
    other_sources,
    runs,
    streams,
    triage,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        incremental,
        streams,
        runs,
        layers,
        audits,
        triage,
        monitoring,
        other_sources,
        estimates,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
