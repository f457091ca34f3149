"""Shared helpers that load and prepare the input tables for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate.operators.gate import apply_quality_gate, get_approved_orders
from siftgate.operators.silver import cast_to_silver_schema
from siftgate.schemas import BRONZE_LINEAGE, MALFORMED_LINE, ORDER_COLUMNS
from siftgate.sources.datasets import read_dataset
from siftgate.sources.invoices import INVOICE_HEADER
from siftgate.sources.landing import restore_files
from siftgate.sources.scratch import create_scratch_folder

RUN_ID = "run-1"


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_orders")


def load_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_to_silver_schema(raw_orders(spark, data_dir), keep=BRONZE_LINEAGE)


def load_validated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_quality_gate(raw_orders(spark, data_dir), keep=BRONZE_LINEAGE)


def load_approved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_approved_orders(raw_orders(spark, data_dir))


def order_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_fixes")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_feed")


def restore_order_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived order files to `orders/` in a scratch folder, and return the scratch folder."""
    folder = create_scratch_folder(spark)
    restore_files(order_feed(spark, data_dir), f"{folder}/orders")
    return folder


def restore_invoice_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived invoice exports, and return their folder."""
    folder = create_scratch_folder(spark)
    restore_files(
        read_dataset(spark, data_dir, "invoice_csv"), folder, header=INVOICE_HEADER
    )
    return folder


def select_declared_fields(bronze: DataFrame) -> DataFrame:
    """Select the nine declared fields, the malformed line, and the lineage columns except the ingestion timestamp."""
    return bronze.selectExpr(
        *ORDER_COLUMNS,
        f"{MALFORMED_LINE} AS malformed_line",
        "_source_file",
        "_source_system",
    )
