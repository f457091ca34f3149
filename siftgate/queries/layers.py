"""Queries for the individual layers of the batch job, cross-layer checks, and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.operators.gate import apply_quality_gate, get_approved_orders
from siftgate.operators.gold import compute_daily_lineage, compute_revenue_subtotals
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.reconciliation import reconcile_gold, reconcile_row_counts
from siftgate.operators.rules import build_quarantine_rows
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import cast_to_silver_schema, standardize
from siftgate.operators.undeclared import (
    infer_undeclared_types,
    flatten_undeclared_values,
    with_undeclared_fields,
)
from siftgate.plans.reports import daily_trend, region_ranking
from siftgate.plans.stages import (
    run_bronze_stage,
    run_gold_stage,
    run_quality_stage,
    run_silver_stage,
    write_silver_and_validate,
    read_validation_results,
)
from siftgate.queries.inputs import (
    RUN_ID,
    load_approved_orders,
    select_declared_fields,
    order_feed,
    restore_order_files,
    raw_orders,
)
from siftgate.schemas import BRONZE_LINEAGE, ORDER_COLUMNS, SILVER_LINEAGE
from siftgate.sources.datasets import get_dataset_path
from siftgate.sources.order_files import parse_order_lines, parse_declared_order_fields
from siftgate.sources.scratch import materialize
from siftgate.sources.warehouse import CatalogWarehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into Bronze: one row per line, fields as raw strings, malformed lines retained."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    run_bronze_stage(warehouse, restore_order_files(spark, data_dir))
    return select_declared_fields(warehouse.read(tables.BRONZE))


def bronze_undeclared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the undeclared fields of the Bronze table.

    Also registers the temp view `bronze_undeclared`, which exposes these fields cast to their merged types.
    """
    warehouse = CatalogWarehouse.in_scratch(spark)
    run_bronze_stage(warehouse, restore_order_files(spark, data_dir))
    bronze = warehouse.read(tables.BRONZE)
    inferred_types = materialize(infer_undeclared_types(bronze))
    with_undeclared_fields(bronze, inferred_types).createOrReplaceTempView(
        "bronze_undeclared"
    )
    return flatten_undeclared_values(
        bronze, inferred_types, keep=["_source_file", "order_id"]
    )


def schema_drift_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the merged schema of all order files and the Silver schema against their declared schemas."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = parse_order_lines(order_feed(spark, data_dir))
    warehouse.overwrite(
        tables.SCHEMA_CHECKS, check_layer_schemas(bronze, cast_to_silver_schema(bronze))
    )
    return warehouse.read(tables.SCHEMA_CHECKS).drop("checked_at")


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver stage on the raw orders: cast to the Silver schema and flag every row with a duplicate id."""
    return _build_silver_warehouse(spark, data_dir).read(tables.SILVER)


def silver_lenient_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the order files to the Silver schema, accepting numbers sent as strings. Unparseable values become null."""
    bronze = parse_declared_order_fields(order_feed(spark, data_dir)).select(
        *ORDER_COLUMNS, "_source_file"
    )
    return standardize(materialize(bronze), keep=["_source_file"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality stage on the raw orders, and return every row with its status, reason codes and amount."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    run_quality_stage(warehouse, RUN_ID)
    return read_validation_results(warehouse)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders that pass every rule. Business tables are built only from these."""
    return (
        _build_approved_warehouse(spark, data_dir)
        .read(tables.APPROVED)
        .select(*ORDER_COLUMNS, *SILVER_LINEAGE, "order_amount")
    )


def quarantine_orders(
    spark: SparkSession, data_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Quarantine every failing order with its reason codes, for producer feedback and reprocessing."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    warehouse.overwrite(
        tables.QUARANTINE,
        build_quarantine_rows(apply_quality_gate(raw_orders(spark, data_dir)), run_id),
    )
    return warehouse.read(tables.QUARANTINE).drop("quarantined_at")


def quality_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run's pass rate, failure counts per reason code and schema check results."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = raw_orders(spark, data_dir)
    warehouse.overwrite(
        tables.METRICS,
        compute_run_metrics(
            apply_quality_gate(bronze),
            check_layer_schemas(bronze, cast_to_silver_schema(bronze)),
            RUN_ID,
        ),
    )
    return warehouse.read(tables.METRICS).drop("metric_date", "created_at")


def gold_daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, revenue and active customers per day."""
    return _build_gold_warehouse(spark, data_dir, tables.GOLD_DAILY).read(
        tables.GOLD_DAILY
    )


def gold_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, units and revenue per sales region."""
    return _build_gold_warehouse(spark, data_dir, tables.GOLD_REGION).read(
        tables.GOLD_REGION
    )


def gold_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Gold measures by month, region and status into one dashboard table with all subtotals."""
    return compute_revenue_subtotals(load_approved_orders(spark, data_dir))


def gold_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each daily Gold row back to its source files."""
    return compute_daily_lineage(
        get_approved_orders(raw_orders(spark, data_dir), keep=BRONZE_LINEAGE)
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file across the stored layers, to verify that no rows were dropped or added."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    bronze = raw_orders(spark, data_dir)
    write_silver_and_validate(warehouse, standardize(bronze), RUN_ID)
    return reconcile_row_counts(
        bronze,
        *map(warehouse.read, (tables.SILVER, tables.APPROVED, tables.QUARANTINE)),
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of both Gold tables against the approved orders."""
    warehouse = _build_gold_warehouse(
        spark, data_dir, tables.GOLD_DAILY, tables.GOLD_REGION
    )
    return reconcile_gold(
        *map(warehouse.read, (tables.APPROVED, tables.GOLD_DAILY, tables.GOLD_REGION))
    )


def report_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional Gold table, ranked by revenue."""
    return region_ranking(_build_gold_warehouse(spark, data_dir, tables.GOLD_REGION))


def report_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Gold table, sorted by date."""
    return daily_trend(_build_gold_warehouse(spark, data_dir, tables.GOLD_DAILY))


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    """Create a scratch warehouse, register the raw orders as its Bronze table, and run the Silver stage."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    warehouse.link(tables.BRONZE, get_dataset_path(data_dir, "raw_orders"))
    run_silver_stage(warehouse)
    return warehouse


def _build_approved_warehouse(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    warehouse = CatalogWarehouse.in_scratch(spark)
    warehouse.overwrite(tables.APPROVED, load_approved_orders(spark, data_dir))
    return warehouse


def _build_gold_warehouse(
    spark: SparkSession, data_dir: str, *gold_tables: str
) -> CatalogWarehouse:
    warehouse = _build_approved_warehouse(spark, data_dir)
    run_gold_stage(warehouse, gold_tables)
    return warehouse
