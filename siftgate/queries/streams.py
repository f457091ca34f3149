"""Streaming jobs run against a replay of the input tables.

The input is replayed in chunks. A job is started for each chunk and stops once it has caught up, so every chunk
after the first is processed by a job restarted from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftgate import tables
from siftgate.plans.gold_refresh import read_daily_gold
from siftgate.plans.stages import read_validation_results
from siftgate.queries.inputs import (
    RUN_ID,
    select_declared_fields,
    order_feed,
    order_fixes,
    raw_orders,
)
from siftgate.schemas import ORDER_COLUMNS
from siftgate.sources.landing import filter_files_by_landing_time, restore_files
from siftgate.sources.scratch import create_scratch_folder
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher, await_all, replay_as_stream
from siftgate.streaming.fix_matching import (
    FAILURE_COLUMNS,
    FIX_COLUMNS,
    start_fix_matching,
    write_unmatched_failures,
)
from siftgate.streaming.gates import (
    start_daily_gold,
    start_replay_filter,
    start_row_gate,
)
from siftgate.streaming.ingest import start_bronze_ingest
from siftgate.streaming.monitors import (
    start_drift_alerts,
    start_incidents,
    start_quality_windows,
)


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 7, 15, tzinfo=UTC),
) -> DataFrame:
    """Ingest order files as they land, restarting the stream at `stop_at`, and return the Bronze table."""
    warehouse, launcher = _create_scratch_environment(spark)
    feed = order_feed(spark, data_dir)
    raw_folder = create_scratch_folder(spark)
    for period in ((None, stop_at), (stop_at, None)):
        restore_files(
            filter_files_by_landing_time(feed, *period), f"{raw_folder}/orders"
        )
        await_all(start_bronze_ingest(raw_folder, warehouse, launcher))
    return select_declared_fields(warehouse.read(tables.BRONZE))


def stream_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order events as they arrive and return the union of accepted and quarantined events."""
    warehouse, launcher = _create_scratch_environment(spark)
    for events in _replay_order_events(spark, data_dir):
        await_all(start_row_gate(events, warehouse, launcher, RUN_ID))
    return read_validation_results(
        warehouse, tables.ACCEPTED_EVENTS, tables.QUARANTINE_EVENTS
    )


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily Gold under all quality rules, retracting an order when a duplicate id arrives."""
    return read_daily_gold(
        _run_stream(spark, start_daily_gold, _replay_order_events(spark, data_dir))
    )


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed events so that a redelivery doesn't quarantine a valid order."""
    warehouse = _run_stream(
        spark, start_replay_filter, _replay_order_events(spark, data_dir)
    )
    return warehouse.read(tables.DISTINCT_EVENTS).select(*ORDER_COLUMNS)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's pass rate over 24-hour windows that slide every six hours."""
    warehouse = _run_stream(
        spark, start_quality_windows, _replay_order_events(spark, data_dir)
    )
    return warehouse.read(tables.QUALITY_WINDOWS).drop("window_year")


def stream_quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts of failures into incidents per producer and reason, instead of alerting on every row."""
    return _run_stream(
        spark, start_incidents, _replay_order_events(spark, data_dir)
    ).read(tables.QUALITY_INCIDENTS)


def stream_schema_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per field and type of schema drift in the incoming records."""
    lines = replay_as_stream(
        order_feed(spark, data_dir), "landed_at", create_scratch_folder(spark)
    )
    alerts = _run_stream(spark, start_drift_alerts, lines).read(tables.DRIFT_ALERTS)
    return alerts.select(
        "field_name", "alert_type", "line_count", "first_landed_at", "first_file"
    )


def stream_fix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join failed orders to corrections sent within seven days, and return both matched and unmatched failures."""
    warehouse, launcher = _create_scratch_environment(spark)
    fix_streams = replay_as_stream(
        order_fixes(spark, data_dir), "sent_at", create_scratch_folder(spark)
    )
    for events, fixes in zip(
        _replay_order_events(spark, data_dir), fix_streams, strict=True
    ):
        await_all(start_fix_matching(events, fixes, warehouse, launcher))
    write_unmatched_failures(warehouse)
    matches = warehouse.read(tables.FIX_MATCHES).select(*FAILURE_COLUMNS, *FIX_COLUMNS)
    return matches.unionByName(
        warehouse.read(tables.UNANSWERED_FAILURES), allowMissingColumns=True
    )


def _replay_order_events(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_as_stream(
        raw_orders(spark, data_dir), "_ingestion_ts", create_scratch_folder(spark)
    )


def _create_scratch_environment(
    spark: SparkSession,
) -> tuple[CatalogWarehouse, StreamLauncher]:
    return CatalogWarehouse.in_scratch(spark), StreamLauncher(
        create_scratch_folder(spark)
    )


def _run_stream(
    spark: SparkSession,
    start: Callable[[DataFrame, CatalogWarehouse, StreamLauncher], StreamingQuery],
    input_streams: Iterator[DataFrame],
) -> CatalogWarehouse:
    warehouse, launcher = _create_scratch_environment(spark)
    for stream in input_streams:
        await_all(start(stream, warehouse, launcher))
    return warehouse
