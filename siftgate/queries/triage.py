"""Queries for triaging duplicate and quarantined orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.operators.duplicates import (
    classify_duplicates,
    cluster_resubmissions,
    build_status_history,
    get_latest_versions,
)
from siftgate.operators.fixes import compute_daily_backlog
from siftgate.operators.quarantine import (
    sample_failures_by_reason,
    find_failure_hotspots,
    get_top_offending_values,
    compute_reason_overlap,
    compute_revenue_at_risk,
)
from siftgate.operators.repairs import build_order_repairs, repair_orders
from siftgate.operators.silver import standardize
from siftgate.plans.corrections import (
    merge_fixes,
    release_repaired_orders,
    reprocess_quarantine,
    write_versioned_orders,
)
from siftgate.plans.stages import write_silver_and_validate
from siftgate.queries.inputs import (
    RUN_ID,
    load_approved_orders,
    load_validated_orders,
    order_fixes,
    raw_orders,
    load_typed_orders,
)
from siftgate.schemas import ORDER_COLUMNS
from siftgate.sources.warehouse import CatalogWarehouse


def duplicate_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate order id as an exact replay, conflicting versions, or a missing id."""
    return classify_duplicates(standardize(raw_orders(spark, data_dir)))


def duplicate_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order that was quarantined only for having a duplicate id."""
    return get_latest_versions(load_validated_orders(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history from its events, with a validity period for each status."""
    return build_status_history(load_validated_orders(spark, data_dir))


def replay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders resubmitted under new ids, which the duplicate rule cannot detect."""
    return cluster_resubmissions(load_typed_orders(spark, data_dir))


def failure_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the producers, products and days where each failure reason is concentrated."""
    return find_failure_hotspots(load_validated_orders(spark, data_dir))


def quarantine_reason_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failure reasons co-occur, and how many rows would be released by fixing one or two of them."""
    return compute_reason_overlap(load_validated_orders(spark, data_dir))


def quarantine_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that the quality gate excludes from Gold, by region and month."""
    return compute_revenue_at_risk(load_validated_orders(spark, data_dir))


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent offending raw values per producer and failure reason."""
    return get_top_offending_values(raw_orders(spark, data_dir))


def quarantine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, deterministic sample of 50 quarantined rows per reason for manual review."""
    return sample_failures_by_reason(load_validated_orders(spark, data_dir))


def quarantine_auto_repair(
    spark: SparkSession, data_dir: str, day_first: bool | None = True
) -> DataFrame:
    """Repair unambiguous timestamps and statuses, release the orders that now pass, and return all repaired orders.

    The raw order producers format slash-separated dates as day/month/year.
    """
    warehouse = CatalogWarehouse.in_scratch(spark)
    warehouse.overwrite(tables.APPROVED, load_approved_orders(spark, data_dir))
    release_repaired_orders(
        warehouse,
        repair_orders(raw_orders(spark, data_dir), build_order_repairs(day_first)),
    )
    return warehouse.read(tables.REPAIRED_ORDERS)


def order_fix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert producer corrections into the approved orders table and return the updated table."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    write_versioned_orders(warehouse, load_approved_orders(spark, data_dir))
    merge_fixes(warehouse, order_fixes(spark, data_dir), RUN_ID)
    return warehouse.read(tables.APPROVED).selectExpr(
        *ORDER_COLUMNS,
        "order_amount",
        "coalesce(change_kind, 'KEPT') AS change_kind",
        "fix_id",
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantine table with corrections: each order is released, withdrawn or stays quarantined."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    write_silver_and_validate(
        warehouse, standardize(raw_orders(spark, data_dir)), RUN_ID
    )
    return reprocess_quarantine(warehouse, order_fixes(spark, data_dir))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily backlog of quarantined orders awaiting a correction, along with producer response times."""
    return compute_daily_backlog(
        load_validated_orders(spark, data_dir), order_fixes(spark, data_dir)
    )
