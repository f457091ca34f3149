"""Per-producer data quality, ingestion lag and delivery gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
    utc_week,
)
from siftgate.functions.sql import floor_div, aliased
from siftgate.operators.gate import REASON_CODES
from siftgate.operators.ordering import add_running_total
from siftgate.operators.rules import count_per_code_expr, count_reason_combinations


def build_weekly_scorecard(validated_df: DataFrame) -> DataFrame:
    """Return each producer's pass rate, most frequent failure reason and rank per ingestion week."""
    return (
        count_reason_combinations(
            validated_df,
            "_source_system",
            *aliased(week_start=utc_week("_ingestion_ts")),
            "_source_file",
        )
        .groupBy("_source_system", "week_start")
        .agg(
            *aliased(
                records_checked="sum(row_count)",
                failure_count="sum(if(size(reason_codes) > 0, row_count, 0))",
                file_count="count(DISTINCT _source_file)",
                reasons=count_per_code_expr(REASON_CODES),
            )
        )
        .selectExpr(
            "* EXCEPT (reasons)",
            "(records_checked - failure_count) / records_checked AS pass_rate",
            "array_min(transform(reasons, r -> struct(-r.failure_count, r.reason_code))).reason_code AS top_reason",
        )
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY week_start ORDER BY pass_rate DESC) AS week_rank",
        )
    )


def compute_ingestion_lag(
    orders_df: DataFrame,
    late_threshold_seconds: int = 2 * SECONDS_PER_DAY,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute the lag from event time to ingestion time per producer, with exact percentiles in seconds.

    Percentiles come from a cumulative histogram of the lags, whose running total is bucketed by day of lag.
    """
    lag_seconds = floor_div(
        micros_between("order_ts", "_ingestion_ts"), MICROS_PER_SECOND
    )
    histogram_df = orders_df.groupBy(
        "_source_system",
        *aliased(lag=f"if(order_ts > _ingestion_ts, -1, {lag_seconds})"),
    ).agg(*aliased(copies="count(*)"))
    cumulative_df = add_running_total(
        histogram_df,
        "if(lag >= 0, copies, 0)",
        ["_source_system"],
        "lag",
        f"lag div {SECONDS_PER_DAY}",
    )
    percentile_exprs = {
        f"p{percentile}_lag_seconds": f"min(if(lag >= 0 AND running_total * 100 >= {percentile} * group_total, lag, NULL))"
        for percentile in percentiles
    }
    return cumulative_df.groupBy("_source_system").agg(
        *aliased(
            untimed_rows="sum(if(lag IS NULL, copies, 0))",
            future_rows="sum(if(lag < 0, copies, 0))",
            prompt_rows=f"sum(if(lag BETWEEN 0 AND {late_threshold_seconds}, copies, 0))",
            late_rows=f"sum(if(lag > {late_threshold_seconds}, copies, 0))",
            **percentile_exprs,
        )
    )


def find_delivery_gaps(bronze_df: DataFrame) -> DataFrame:
    """Find date ranges with no rows from a producer, between its first delivery and the latest from any producer."""
    daily_counts_df = bronze_df.groupBy(
        "_source_system", *aliased(day=utc_date("_ingestion_ts"))
    ).agg(*aliased(delivered="count(*)"))
    producer_window = "OVER (PARTITION BY _source_system ORDER BY day)"
    return (
        daily_counts_df.withColumn(
            "last_day", bronze_df.selectExpr(utc_date("max(_ingestion_ts)")).scalar()
        )
        .selectExpr(
            "_source_system",
            "day + 1 AS gap_start",
            f"coalesce(lead(day) {producer_window} - 1, last_day) AS gap_end",
            f"lead(delivered) {producer_window} AS rows_on_return",
        )
        .filter("gap_start <= gap_end")
        .selectExpr(
            "* EXCEPT (rows_on_return)",
            "datediff(gap_end, gap_start) + 1 AS missing_days",
            "rows_on_return",
        )
    )
