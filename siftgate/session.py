"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings, so the jobs can run on any session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that predicate pushdown needs to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate ids are few relative to the orders, so use a shuffled hash join to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use the JVM's built-in case mappings, since ICU's take seconds to load on every new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Every stage and batch runs the same quality gate, so keep its generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "siftgate",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's default configuration. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
