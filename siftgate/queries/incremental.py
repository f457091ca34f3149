"""Incremental updates to stored tables, without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.functions.dates import in_period, utc_month
from siftgate.functions.sql import literal, aliased
from siftgate.operators.fixes import apply_fixes, get_latest_fixes
from siftgate.plans.gold_refresh import (
    backfill_daily_gold,
    compare_versions,
    publish_daily_gold,
    read_daily_gold,
    refresh_daily,
)
from siftgate.plans.incremental_gate import apply_batch, build_batch_ledger
from siftgate.queries.inputs import (
    load_approved_orders,
    order_feed,
    order_fixes,
    raw_orders,
)
from siftgate.schemas import MALFORMED_LINE
from siftgate.sources.landing import filter_files_by_landing_time, restore_files
from siftgate.sources.scratch import materialize, create_scratch_folder
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher, await_all
from siftgate.streaming.ingest import start_bronze_ingest


def bronze_incremental_append(
    spark: SparkSession,
    data_dir: str,
    load_cutoffs: Sequence[datetime] = (
        datetime(2025, 7, 10, tzinfo=UTC),
        datetime(2025, 7, 20, tzinfo=UTC),
    ),
) -> DataFrame:
    """Load Bronze at each cutoff, then twice after all files have landed, and report which load ingested each file."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    raw_folder = create_scratch_folder(spark)
    launcher = StreamLauncher(create_scratch_folder(spark))
    feed = order_feed(spark, data_dir)
    for load_no, period in enumerate(
        [*pairwise([None, *load_cutoffs, None]), None], start=1
    ):
        if period:
            restore_files(
                filter_files_by_landing_time(feed, *period), f"{raw_folder}/orders"
            )
        await_all(start_bronze_ingest(raw_folder, warehouse, launcher, load_no))
    return (
        warehouse.read(tables.BRONZE)
        .groupBy("_source_file", *aliased(load_no="_load_no"))
        .agg(*aliased(row_count="count(*)", malformed_rows=f"count({MALFORMED_LINE})"))
    )


def incremental_gate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw orders in one batch per ingestion month, and report how each batch changed the stored tables."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = raw_orders(spark, data_dir)
    months = bronze.selectExpr(utc_month("_ingestion_ts")).distinct().collect()
    month_starts = sorted(
        datetime.combine(month, time.min, UTC) for (month,) in months
    ) or [datetime.now(UTC)]
    for start, end in pairwise([*month_starts, None]):
        apply_batch(
            warehouse,
            bronze.filter(in_period("_ingestion_ts", start, end)),
            start.year * 100 + start.month,
        )
    return build_batch_ledger(warehouse).selectExpr(
        "make_date(int(batch_id div 100), int(mod(batch_id, 100)), 1) AS batch_month",
        "* EXCEPT (batch_id)",
    )


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish daily Gold, refresh it with the orders ingested since `published_at`, and report which dates changed."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = raw_orders(spark, data_dir)
    refresh_daily(
        warehouse,
        bronze.filter(in_period("_ingestion_ts", None, published_at)),
        batch_id=1,
    )
    published = materialize(read_daily_gold(warehouse))
    restated = refresh_daily(
        warehouse,
        bronze.filter(in_period("_ingestion_ts", published_at, None)),
        batch_id=2,
    )
    return compare_versions(published, read_daily_gold(warehouse), restated)


def gold_backfill_month(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 1),
    last: date = date(2025, 3, 31),
) -> DataFrame:
    """Publish daily Gold, backfill a date range from the corrected orders, and return the full table."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    orders = materialize(
        load_approved_orders(spark, data_dir).select(
            "order_id", "customer_id", "order_ts", "order_amount"
        )
    )
    publish_daily_gold(warehouse, orders)
    backfill_daily_gold(
        warehouse,
        apply_fixes(orders, get_latest_fixes(order_fixes(spark, data_dir))),
        first,
        last,
    )
    return read_daily_gold(warehouse).selectExpr(
        "*", f"order_date BETWEEN {literal(first)} AND {literal(last)} AS rebuilt"
    )
