"""Analyst reports over stored tables. The `report_row` column preserves the sort order in any export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.operators.ordering import add_row_number
from siftgate.sources.warehouse import Warehouse


def region_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank regions by revenue, highest first."""
    regions = warehouse.read(tables.GOLD_REGION).select(
        "region", "order_count", "units_sold", "gross_revenue"
    )
    # Invalid values can make region high-cardinality, so rank within log-scale revenue buckets about 1% wide.
    revenue_bucket = "rint(100 * signum(gross_revenue) * log1p(abs(gross_revenue)))"
    return _add_report_row_number(
        regions,
        "gross_revenue DESC, region",
        bucket=f"-nanvl({revenue_bucket}, double('Infinity'))",
    )


def daily_trend(warehouse: Warehouse) -> DataFrame:
    """Return orders, active customers and revenue per day, earliest first."""
    daily_df = warehouse.read(tables.GOLD_DAILY).select(
        "order_date", "order_count", "active_customers", "gross_revenue"
    )
    return _add_report_row_number(daily_df, "order_date", bucket="year(order_date)")


def quality_trend(warehouse: Warehouse) -> DataFrame:
    """Return failures and pass rate per check, newest first, from the metrics history or, if absent, the latest run."""
    metrics = warehouse.read(
        tables.METRICS_HISTORY
        if warehouse.exists(tables.METRICS_HISTORY)
        else tables.METRICS
    )
    report = _add_report_row_number(
        metrics,
        "metric_date DESC, check_type, status, run_id",
        bucket="-year(metric_date)",
    )
    return report.select(
        "metric_date",
        "check_type",
        "status",
        "failure_count",
        "pass_rate",
        "report_row",
    )


def _add_report_row_number(df: DataFrame, order_by: str, bucket: str) -> DataFrame:
    return add_row_number(df, "report_row", [], order_by, bucket).orderBy("report_row")
