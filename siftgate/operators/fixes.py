"""Order corrections from producers: a REPLACE upserts a complete order and a DELETE removes one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    time_bucket,
    utc_date,
)
from siftgate.functions.sql import is_missing, aliased
from siftgate.operators.gate import apply_row_level_gate
from siftgate.operators.joins import salted_join, two_sided_salted_join
from siftgate.operators.ordering import add_running_total
from siftgate.operators.rules import IS_FAILED, IS_PASSED
from siftgate.schemas import DUPLICATE_FLAG

HAS_ORDER_ID = f"NOT {is_missing('order_id')}"
IS_USABLE_FIX = f"fix_kind IN ('REPLACE', 'DELETE') AND {HAS_ORDER_ID}"

# Predicates that classify a validated fix.
IS_DELETE = "fix_kind = 'DELETE'"
IS_ACCEPTED = f"fix_kind = 'REPLACE' AND {IS_PASSED}"
IS_REJECTED = f"fix_kind = 'REPLACE' AND {IS_FAILED}"


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return each order's latest usable fix, cast and validated like an order event, with lineage from the fix.

    Earlier fixes are superseded even if the latest is rejected, because the producer no longer considers them correct.
    """
    latest_fixes = (
        fixes.filter(IS_USABLE_FIX)
        .groupBy("order_id")
        .agg(
            *aliased(
                fix="max(struct(sent_at, fix_id, * EXCEPT (sent_at, fix_id, order_id)))"
            )
        )
        .select("order_id", "fix.*")
    )
    lineage_cols = [
        "concat('fix/', fix_id) AS _source_file",
        "sent_at AS _ingestion_ts",
        f"false AS {DUPLICATE_FLAG}",
    ]
    return apply_row_level_gate(
        latest_fixes, keep=[*lineage_cols, "fix_id", "fix_kind"]
    )


def apply_fixes(orders: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Merge the latest fixes into the approved orders, upserting accepted replacements and applying deletes."""
    superseded_ids = latest_fixes.filter(f"NOT ({IS_REJECTED})").select("order_id")
    return orders.join(superseded_ids, "order_id", "left_anti").unionByName(
        latest_fixes.filter(IS_ACCEPTED).select(*orders.columns)
    )


def get_fix_outcomes(quarantine: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Return one row per quarantined id with its row count (`held_rows`), `outcome` and latest fix columns."""
    outcome_expr = f"""CASE WHEN {IS_ACCEPTED} THEN 'RELEASED' WHEN {IS_REJECTED} THEN 'STILL_FAILING'
                       WHEN {IS_DELETE} THEN 'WITHDRAWN' ELSE 'NO_FIX' END"""
    return (
        quarantine.groupBy("order_id")
        .agg(*aliased(held_rows="count(*)"))
        .join(latest_fixes, "order_id", "left")
        .select("*", *aliased(outcome=outcome_expr))
    )


def compute_daily_backlog(validated_df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count the opened, closed and still open cases per day, where a case is a quarantined order awaiting a fix."""
    cases = (
        validated_df.filter(f"{IS_FAILED} AND {HAS_ORDER_ID}")
        .groupBy("order_id")
        .agg(*aliased(opened="min(_ingestion_ts)"))
    )
    usable_fixes = fixes.filter(IS_USABLE_FIX).select("order_id", "sent_at")
    closed_cases = (
        salted_join(usable_fixes, cases, ["order_id"], "inner", "sent_at >= opened")
        .groupBy("order_id", "opened")
        .agg(*aliased(closed="min(sent_at)"))
    )
    hours_to_close = f"{micros_between('opened', 'closed')} / {MICROS_PER_HOUR}"
    daily_stats = (
        closed_cases.select(*aliased(at="closed", hours=hours_to_close))
        .union(cases.selectExpr("opened", "NULL"))
        .groupBy(*aliased(backlog_date=utc_date("at")))
        .agg(
            *aliased(
                opened_cases="count_if(hours IS NULL)",
                closed_cases="count(hours)",
                mean_hours_to_close="avg(hours)",
            )
        )
    )
    return add_running_total(
        daily_stats,
        "opened_cases - closed_cases",
        [],
        "backlog_date",
        "year(backlog_date)",
    ).selectExpr(
        "backlog_date",
        "opened_cases",
        "closed_cases",
        "running_total AS open_cases",
        "mean_hours_to_close",
    )


def match_fixes(
    failures: DataFrame,
    fixes: DataFrame,
    within_hours: int = 168,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each failed row to the fixes for its id that were sent at most `within_hours` after its ingestion.

    The join key includes a time bucket, so an id that fails all year is only compared with the fixes sent near each
    failure. Salting spreads an id that is skewed in the failures, the fixes or both across many tasks.
    """
    bucket_seconds = within_hours * 3_600
    sent_bucket = time_bucket("sent_at", bucket_seconds)
    return two_sided_salted_join(
        failures.filter(HAS_ORDER_ID).select(
            "*", *aliased(slot=time_bucket("_ingestion_ts", bucket_seconds))
        ),
        fixes.selectExpr(
            "*", f"explode(array({sent_bucket} - 1, {sent_bucket})) AS slot"
        ),
        ["order_id", "slot", *also_on],
        f"{micros_between('_ingestion_ts', 'sent_at')} BETWEEN 0 AND {within_hours * MICROS_PER_HOUR}",
    ).drop("slot")
