"""Monitoring of data quality trends and producer performance."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.functions.dates import in_period, utc_date
from siftgate.operators.metrics import (
    compute_daily_run_metrics,
    detect_failure_spikes,
    compute_rule_metrics,
)
from siftgate.operators.producers import (
    compute_ingestion_lag,
    find_delivery_gaps,
    build_weekly_scorecard,
)
from siftgate.plans.metrics_history import upsert_run_metrics
from siftgate.plans.reports import quality_trend
from siftgate.queries.inputs import load_validated_orders, raw_orders, load_typed_orders
from siftgate.sources.warehouse import CatalogWarehouse


def metrics_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a metrics history with one run per ingestion date. The latest run is upserted twice to simulate a rerun."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = raw_orders(spark, data_dir)
    (latest_date,) = bronze.selectExpr(
        f"coalesce({utc_date('max(_ingestion_ts)')}, current_date())"
    ).first()
    latest_day_start = datetime.combine(latest_date, time.min, UTC)
    earlier_metrics = compute_daily_run_metrics(
        bronze.filter(in_period("_ingestion_ts", None, latest_day_start))
    )
    latest_metrics = compute_daily_run_metrics(
        bronze.filter(in_period("_ingestion_ts", latest_day_start, None))
    )
    for run_metrics in (earlier_metrics, latest_metrics, latest_metrics):
        upsert_run_metrics(warehouse, run_metrics)
    history = warehouse.read(tables.METRICS_HISTORY)
    return history.selectExpr(
        "metric_date", "* EXCEPT (metric_date, metric_month, created_at)"
    )


def report_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics history of daily runs, newest date first."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    upsert_run_metrics(
        warehouse, compute_daily_run_metrics(raw_orders(spark, data_dir))
    )
    return quality_trend(warehouse)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a check failed more than twice as often as in the preceding week."""
    return detect_failure_spikes(compute_daily_run_metrics(raw_orders(spark, data_dir)))


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pass rate of each of the twelve rules, and the orders and revenue quarantined by that rule alone."""
    return compute_rule_metrics(load_validated_orders(spark, data_dir))


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank producers by weekly pass rate, and report each one's most frequent failure reason."""
    return build_weekly_scorecard(load_validated_orders(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per producer, to determine when a date in Gold can be considered complete."""
    return compute_ingestion_lag(load_typed_orders(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a producer delivered no data, which row-level rules cannot detect."""
    return find_delivery_gaps(raw_orders(spark, data_dir))
