"""Incrementally refresh selected dates of the daily Gold table, leaving all other dates unchanged."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.dates import in_months_of, in_dates, utc_date
from siftgate.functions.sql import aliased
from siftgate.operators.gold import daily_volume
from siftgate.plans.incremental_gate import apply_batch, get_changed_dates
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.warehouse import CatalogWarehouse

DAILY_MEASURES = ("order_count", "gross_revenue", "active_customers")


def read_daily_gold(warehouse: CatalogWarehouse) -> DataFrame:
    return warehouse.read(tables.GOLD_DAILY).select("order_date", *DAILY_MEASURES)


def publish_daily_gold(warehouse: CatalogWarehouse, orders: DataFrame) -> None:
    """Overwrite daily Gold, partitioned by month so that restating a date rewrites only one small file."""
    daily_totals = _with_order_month(daily_volume(orders)).hint(
        "rebalance", "order_month"
    )
    warehouse.overwrite(tables.GOLD_DAILY, daily_totals, partition_by=["order_month"])


def restate_dates(
    warehouse: CatalogWarehouse, orders: DataFrame, dates: Collection[str]
) -> None:
    """Recompute `dates` (ISO strings) from approved `orders`, deleting the row of any date left without orders."""
    orders = orders.filter(in_months_of("order_ts", dates)).filter(
        in_dates(utc_date("order_ts"), dates)
    )
    if not warehouse.exists(tables.GOLD_DAILY):
        publish_daily_gold(warehouse, orders)
        return
    daily_totals = daily_volume(orders)
    warehouse.merge(
        tables.GOLD_DAILY,
        (
            _with_order_month(daily_totals)
            if warehouse.partition_columns(tables.GOLD_DAILY)
            else daily_totals
        ),
        ["order_date"],
        delete=create_local_dataframe(warehouse.spark, zip(dates), "day string").select(
            *aliased(order_date="date(day)")
        ),
        compact=True,
    )


def backfill_daily_gold(
    warehouse: CatalogWarehouse, orders: DataFrame, start: date, end: date
) -> None:
    """Rebuild the dates from `start` to `end`, inclusive, from corrected `orders`."""
    restate_dates(
        warehouse,
        orders,
        [str(start + timedelta(offset)) for offset in range((end - start).days + 1)],
    )


def refresh_daily(
    warehouse: CatalogWarehouse, bronze: DataFrame, batch_id: int
) -> list[str]:
    """Apply a batch of new, late and duplicate orders, then restate and return the affected dates."""
    apply_batch(warehouse, bronze, batch_id)
    dates = get_changed_dates(warehouse, batch_id)
    restate_dates(warehouse, warehouse.read(tables.APPROVED), dates)
    return dates


def compare_versions(
    old: DataFrame, new: DataFrame, restated_dates: Collection[str]
) -> DataFrame:
    """Compare two versions of the daily table by date. A restated date may still have the same values."""
    change_kind = f"""CASE WHEN old_order_count IS NULL THEN 'ADDED' WHEN order_count IS NULL THEN 'REMOVED'
                           WHEN {in_dates("order_date", restated_dates)} THEN 'RESTATED' ELSE 'UNCHANGED' END"""
    old_prefixed = old.withColumnsRenamed(
        {measure: f"old_{measure}" for measure in DAILY_MEASURES}
    )
    return new.join(old_prefixed, "order_date", "full").select(
        "*", *aliased(change_kind=change_kind)
    )


def _with_order_month(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.select("*", *aliased(order_month="trunc(order_date, 'MONTH')"))
