"""Approximate queries based on sketches, and statistical models."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from siftgate.models.anomalies import score_orders
from siftgate.models.failure_rate import predict_failure_rates
from siftgate.models.file_clusters import cluster_files
from siftgate.models.missing_region import predict_regions
from siftgate.models.price_bounds import compute_price_bounds
from siftgate.models.rule_mining import suggest_rules
from siftgate.models.volume_forecast import forecast_daily_rows
from siftgate.operators.rules import filter_approved
from siftgate.operators.sketches import (
    OrderIdBloomFilter,
    estimate_active_customers,
    estimate_amount_quantiles,
    find_hot_keys,
)
from siftgate.queries.inputs import (
    load_approved_orders,
    load_validated_orders,
    order_feed,
    raw_orders,
    load_typed_orders,
)
from siftgate.sources.order_files import parse_declared_order_fields

TRAINING_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 28-day active customers. The distinct counts in daily Gold are not additive."""
    return estimate_active_customers(load_approved_orders(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the order amount per region, as a basis for range rules."""
    return estimate_amount_quantiles(load_approved_orders(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder ids, that account for a disproportionate share of the rows."""
    return find_hot_keys(raw_orders(spark, data_dir))


def approx_replay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check newly landed order ids for replays using a Bloom filter of the full history, with no false negatives."""
    return OrderIdBloomFilter.build(raw_orders(spark, data_dir)).screen(
        parse_declared_order_fields(order_feed(spark, data_dir))
    )


def price_bounds_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's plausible price range by iteratively removing outliers until none remain."""
    return compute_price_bounds(load_approved_orders(spark, data_dir))


def failure_rate_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure rate per producer and product, and compare it with the rate observed after the cutoff."""
    return predict_failure_rates(load_validated_orders(spark, data_dir), train_before)


def missing_region_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the region for orders missing one, and for approved orders after the cutoff as a holdout set."""
    return predict_regions(load_validated_orders(spark, data_dir), train_before)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 1, 1),
    train_to: date = date(2025, 6, 2),
) -> DataFrame:
    """Forecast each producer's daily row count for four weeks, and compare it with the actual counts."""
    return forecast_daily_rows(load_typed_orders(spark, data_dir), train_from, train_to)


def file_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the source files by failure pattern."""
    return cluster_files(load_validated_orders(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each approved order from its customer, product, quantity, price and discount."""
    return score_orders(load_approved_orders(spark, data_dir))


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules that nearly all approved orders satisfy: patterns, value sets, ranges and dependencies."""
    return suggest_rules(
        filter_approved(load_validated_orders(spark, data_dir)), dataset="raw_orders"
    )
