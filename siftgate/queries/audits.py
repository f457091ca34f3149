"""Audits of the source files and of the rows that passed the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate.operators.feed_audit import (
    audit_files,
    build_field_history,
    audit_cast_failures,
)
from siftgate.operators.profiling import (
    find_catalog_violations,
    compute_distribution_drift,
    find_suspicious_approved_orders,
    profile_columns,
)
from siftgate.operators.schema_checks import (
    detect_schema_drift_by_file,
    detect_renamed_fields,
)
from siftgate.queries.inputs import (
    load_approved_orders,
    load_validated_orders,
    order_feed,
    restore_order_files,
    load_typed_orders,
)
from siftgate.sources.datasets import read_dataset
from siftgate.sources.landing import read_lines
from siftgate.sources.order_files import (
    parse_with_declared_schema,
    parse_declared_order_fields,
)
from siftgate.sources.scratch import materialize


def bronze_declared_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files with the declared schema enforced, rescuing the lines that don't conform."""
    return parse_with_declared_schema(
        read_lines(spark, f"{restore_order_files(spark, data_dir)}/orders")
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and malformed lines per file, and detect duplicate files delivered under different names."""
    return audit_files(order_feed(spark, data_dir))


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that deviate from the declared schema, and how they differ."""
    return detect_schema_drift_by_file(order_feed(spark, data_dir))


def schema_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and value type that producers have sent, with when it was first and last seen."""
    return build_field_history(order_feed(spark, data_dir))


def schema_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match missing fields to the new fields that producers have likely renamed them to."""
    return detect_renamed_fields(order_feed(spark, data_dir))


def typing_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish values missing at the source from values lost to failed casts."""
    return audit_cast_failures(
        materialize(parse_declared_order_fields(order_feed(spark, data_dir)))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order column separately for approved and quarantined rows."""
    return profile_columns(load_validated_orders(spark, data_dir))


def gate_escape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspicious orders that passed validation and reached Gold."""
    return find_suspicious_approved_orders(
        load_validated_orders(spark, data_dir), load_typed_orders(spark, data_dir)
    )


def unknown_product_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved orders whose product is missing from the catalog or was already retired."""
    return find_catalog_violations(
        load_approved_orders(spark, data_dir),
        read_dataset(spark, data_dir, "product_catalog"),
    )


def value_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of regions, statuses and products."""
    return compute_distribution_drift(load_typed_orders(spark, data_dir))
