"""Queries that apply the quality gate to other sources and evaluate config-driven rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.operators.configured_rules import (
    apply_rules,
    load_rules,
    estimate_rule_impact,
)
from siftgate.operators.gate import apply_quality_gate
from siftgate.operators.gold import summarize_gate_results
from siftgate.plans.other_sources import (
    TRIPS_DATASET,
    validate_invoices,
    validate_sources,
    validate_trips,
    load_invoices,
    publish_daily_trips,
)
from siftgate.plans.stages import write_silver_and_validate, read_validation_results
from siftgate.queries.inputs import (
    RUN_ID,
    restore_invoice_files,
    order_feed,
    raw_orders,
)
from siftgate.schemas import (
    DUPLICATE_FLAG,
    MALFORMED_LINE,
    ORDER_COLUMNS,
    SILVER_LINEAGE,
)
from siftgate.session import run_concurrently
from siftgate.sources.datasets import read_dataset
from siftgate.sources.invoices import INVOICE_COLUMNS, convert_invoices_to_orders
from siftgate.sources.order_files import parse_declared_order_fields
from siftgate.sources.relational import convert_line_items_to_orders
from siftgate.sources.warehouse import CatalogWarehouse


def invoice_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports of invoice lines into Bronze, retaining malformed lines."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    load_invoices(warehouse, restore_invoice_files(spark, data_dir))
    bronze = warehouse.read(tables.BRONZE_INVOICES)
    return bronze.selectExpr(
        *INVOICE_COLUMNS, f"{MALFORMED_LINE} AS malformed_line", "_source_file"
    )


def invoice_orders_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map invoice lines to orders, and return each with its validation result."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    load_invoices(warehouse, restore_invoice_files(spark, data_dir))
    validate_invoices(warehouse, RUN_ID)
    return read_validation_results(warehouse).drop("_ingestion_ts", DUPLICATE_FLAG)


def multi_source_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the union of historical orders, new order files and invoices, and summarize by source and region."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    new_orders = parse_declared_order_fields(order_feed(spark, data_dir)).select(
        *ORDER_COLUMNS, *SILVER_LINEAGE
    )
    run_concurrently(
        spark,
        lambda: warehouse.overwrite(tables.BRONZE, new_orders),
        lambda: load_invoices(warehouse, restore_invoice_files(spark, data_dir)),
    )
    sources = {
        "raw_orders": raw_orders(spark, data_dir),
        "order_feed": warehouse.read(tables.BRONZE),
        "invoice_csv": convert_invoices_to_orders(
            warehouse.read(tables.BRONZE_INVOICES)
        ),
    }
    validate_sources(warehouse, sources, RUN_ID)
    return summarize_gate_results(
        read_validation_results(warehouse), "source_table", "region"
    ).drop("failure_count")


def relational_orders_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the line items of a normalized order database, and report quality and revenue per region."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    table_names = ("lineitem", "orders", "customer", "nation", "region")
    write_silver_and_validate(
        warehouse,
        convert_line_items_to_orders(
            *(read_dataset(spark, data_dir, name) for name in table_names)
        ),
        RUN_ID,
    )
    return summarize_gate_results(read_validation_results(warehouse), "region").drop(
        "duplicate_rows", "order_count"
    )


def trip_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate taxi trips against their configured rules, and return each trip's reason codes, warnings and status."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    trips = read_dataset(spark, data_dir, TRIPS_DATASET)
    rule_config = read_dataset(spark, data_dir, "quality_rules")
    validate_trips(warehouse, trips, rule_config, RUN_ID)
    return read_validation_results(
        warehouse, tables.APPROVED_TRIPS, tables.QUARANTINE_TRIPS
    ).select(
        "trip_id",
        "pickup_ts",
        "total_amount",
        "reason_codes",
        "warning_codes",
        "quality_status",
    )


def trip_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish approved trips, their revenue and the pass rate per day and pickup zone."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    specs = load_rules(read_dataset(spark, data_dir, "quality_rules"), TRIPS_DATASET)
    publish_daily_trips(
        warehouse, apply_rules(read_dataset(spark, data_dir, TRIPS_DATASET), specs)
    )
    return warehouse.read(tables.GOLD_TRIPS)


def candidate_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each candidate order rule to measure how many approved orders and how much revenue it would flag."""
    specs = load_rules(read_dataset(spark, data_dir, "quality_rules"), "raw_orders")
    return estimate_rule_impact(apply_quality_gate(raw_orders(spark, data_dir)), specs)
