"""Region imputation for orders that were quarantined only because their region is null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from siftgate.functions.sql import literal, aliased
from siftgate.operators.joins import count_rows_per_key, salted_join
from siftgate.operators.rules import IS_FAILED, IS_PASSED
from siftgate.sources.scratch import materialize

# An account with at least this many orders through one producer is treated as shared (e.g. walk-in customers).
# For these accounts, the producer predicts the region better than the customer ID alone.
SHARED_ACCOUNT_ORDER_THRESHOLD = 100


def predict_regions(validated_df: DataFrame, train_before: datetime) -> DataFrame:
    """Return a `predicted_region` for orders without one (MISSING) and, to evaluate, later approved orders (HOLDOUT).

    The prediction is the most frequent region among approved orders ingested before `train_before`, taken from the
    most specific group with enough orders: shared account and producer, then customer, then producer, then all
    orders. `confidence` is the region's share of that group, smoothed toward 0.5 for small groups.
    """
    row_kind = f"CASE WHEN {IS_FAILED} THEN 'MISSING' WHEN _ingestion_ts >= {literal(train_before)} THEN 'HOLDOUT' END"
    account_keys = ["customer_id", "_source_system"]
    orders_df = materialize(
        validated_df.filter(
            f"{IS_PASSED} OR reason_codes = array('NULL_REGION')"
        ).select("order_id", *account_keys, "region", *aliased(row_kind=row_kind))
    )
    counts_df = materialize(
        orders_df.filter("row_kind IS NULL")
        .groupBy(*account_keys, "region")
        .agg(*aliased(votes="count(*)"))
    )
    targets_df = orders_df.filter("row_kind IS NOT NULL")

    accounts_df = (
        count_rows_per_key(targets_df, account_keys)
        .join(
            _most_frequent_region(
                counts_df, account_keys, "at_producer", SHARED_ACCOUNT_ORDER_THRESHOLD
            ),
            account_keys,
            "left",
        )
        .join(
            _most_frequent_region(counts_df, ["customer_id"], "of_customer"),
            "customer_id",
            "left",
        )
    )
    producers_df = count_rows_per_key(targets_df, ["_source_system"]).join(
        _most_frequent_region(counts_df, ["_source_system"], "of_producer"),
        "_source_system",
        "left",
    )
    return (
        salted_join(
            salted_join(targets_df, accounts_df, account_keys),
            producers_df,
            ["_source_system"],
        )
        .withColumn(
            "of_everyone", _most_frequent_region(counts_df, [], "of_everyone").scalar()
        )
        .selectExpr(
            "*",
            "coalesce(at_producer, of_customer, of_producer, of_everyone) AS proposal",
        )
        .selectExpr(
            "order_id",
            "row_kind",
            "region AS actual_region",
            "proposal.region AS predicted_region",
            "proposal.confidence",
        )
    )


def _most_frequent_region(
    counts_df: DataFrame, group_keys: Sequence[str], alias: str, min_orders: int = 1
) -> DataFrame:
    """Return a struct of the most frequent `region` and its `confidence` per group with at least `min_orders`."""
    mode_expr = """named_struct('region', min(struct(-votes, region)).region,
                                'confidence', (max(votes) + 0.5d) / (sum(votes) + 1))"""
    return (
        counts_df.groupBy(*group_keys, "region")
        .agg(*aliased(votes="sum(votes)"))
        .groupBy(*group_keys)
        .agg(*aliased(**{alias: mode_expr}, all_votes="sum(votes)"))
        .filter(f"all_votes >= {min_orders}")
        .drop("all_votes")
    )
