"""Persist the metrics of every run to track data quality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.sources.warehouse import CatalogWarehouse


def upsert_run_metrics(
    warehouse: CatalogWarehouse, metrics: DataFrame, table: str = tables.METRICS_HISTORY
) -> None:
    """Upsert the metrics of one or more runs into a history table, replacing existing rows with the same `run_id`.

    The table is partitioned by month, so each run rewrites one small file and a year of daily runs produces twelve.
    """
    metrics_with_month = metrics.selectExpr(
        "*", "trunc(metric_date, 'MONTH') AS metric_month"
    )
    warehouse.upsert(
        table, metrics_with_month, keys=["run_id"], partition_by=["metric_month"]
    )
