"""Run metrics: row counts, failure counts by reason, and alerts on failure spikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date
from siftgate.functions.money import is_finite, sum_money, sum_money_or_zero
from siftgate.functions.sql import (
    exact_product,
    literal,
    aliased,
    explode_structs,
    struct_of,
)
from siftgate.operators.gate import REASON_CODES, apply_quality_gate
from siftgate.operators.rules import (
    has_reason_code,
    count_per_code_expr,
    count_reason_combinations,
)
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import cast_to_silver_schema

# The check_type of the run summary row, and the `details` values that distinguish the three kinds of metric rows.
RUN_CHECK_TYPE = "row_quality"
RUN_DETAILS = "Record-level gates before Gold"
REASON_DETAILS = "Failure count by reason code"
SCHEMA_DETAILS = "Schema contract checks"


def compute_run_metrics(
    validated_df: DataFrame,
    schema_checks_df: DataFrame,
    run_id: str,
    reason_codes: Sequence[str] = REASON_CODES,
) -> DataFrame:
    """Compute a run's metrics: a summary row, one row per observed reason code, and one per schema check result.

    Only the `reason_codes` column of `validated_df` is read. Reason rows repeat the run's pass rate. In schema rows,
    `failure_count` is the number of checks with that result, even if the result is PASS.
    """
    return _build_metric_rows(validated_df, schema_checks_df, reason_codes).selectExpr(
        f"{literal(run_id)} AS run_id",
        "*",
        f"{utc_date('current_timestamp()')} AS metric_date",
        "current_timestamp() AS created_at",
    )


def compute_daily_run_metrics(bronze_df: DataFrame) -> DataFrame:
    """Compute run metrics for all ingestion dates in one query, treating each date as an independent run."""
    validated_df = apply_quality_gate(
        bronze_df,
        keep=[f"{utc_date('_ingestion_ts')} AS metric_date"],
        within=["metric_date"],
    )
    return _build_metric_rows(
        validated_df,
        check_layer_schemas(bronze_df, cast_to_silver_schema(bronze_df)),
        REASON_CODES,
        "metric_date",
    ).selectExpr(
        "replace(string(metric_date), '-') || '000000' AS run_id",
        "* EXCEPT (metric_date)",
        "metric_date",
        "current_timestamp() AS created_at",
    )


def compute_rule_metrics(
    validated_df: DataFrame, reason_codes: Sequence[str] = REASON_CODES
) -> DataFrame:
    """Return each rule's pass rate and the rows and revenue only it rejects, including rules that never fire."""
    combinations_df = validated_df.groupBy("reason_codes").agg(
        *aliased(
            row_count="count(*)",
            revenue=sum_money("order_amount", is_finite("order_amount")),
            latest="max(_ingestion_ts)",
        )
    )
    rule_structs = (
        struct_of(
            rule_no=str(rule_no), reason_code=literal(code), fired=has_reason_code(code)
        )
        for rule_no, code in enumerate(reason_codes, start=1)
    )
    is_sole_reason = "fired AND size(reason_codes) = 1"
    return (
        combinations_df.select("*", explode_structs(rule_structs))
        .groupBy("rule_no", "reason_code")
        .agg(
            *aliased(
                records_checked="sum(row_count)",
                failure_count="sum(if(fired, row_count, 0))",
                sole_reason_rows=f"sum(if({is_sole_reason}, row_count, 0))",
                sole_reason_revenue=sum_money_or_zero("revenue", is_sole_reason),
                last_fired_at="max(if(fired, latest, NULL))",
            )
        )
        .selectExpr(
            "*", "(records_checked - failure_count) / records_checked AS pass_rate"
        )
    )


def detect_failure_spikes(
    history_df: DataFrame,
    baseline_days: int = 7,
    spike_factor: int = 2,
    min_failures: int = 5,
) -> DataFrame:
    """Return the checks whose daily failure rate exceeds `spike_factor` times the rate of the prior `baseline_days`.

    A check with no failures in that window has a baseline of 0. If the window contains no runs, there is no alert.
    """
    baseline_frame = f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    baseline_window = (
        f"PARTITION BY check_type ORDER BY unix_date(metric_date) {baseline_frame}"
    )
    date_window = "OVER (PARTITION BY metric_date)"
    return (
        history_df.filter(f"details <> '{SCHEMA_DETAILS}'")
        .groupBy("metric_date", "check_type")
        .agg(
            *aliased(
                run_rows=f"sum(if(check_type = '{RUN_CHECK_TYPE}', records_checked, NULL))",
                failure_count="sum(failure_count)",
            )
        )
        .select(
            "*",
            *aliased(
                baseline_failures=f"coalesce(sum(failure_count) OVER ({baseline_window}), 0)",
                earlier_run_rows=f"sum(run_rows) OVER ({baseline_window})",
            ),
        )
        .select(
            "*",
            *aliased(
                records_checked=f"max(run_rows) {date_window}",
                baseline_rows=f"max(earlier_run_rows) {date_window}",
            ),
        )
        .filter(f"failure_count >= {min_failures}")
        .filter(
            f"{exact_product('failure_count', 'baseline_rows')}"
            f" > {exact_product(f'{spike_factor} * baseline_failures', 'records_checked')}"
        )
        .selectExpr(
            "metric_date",
            "check_type",
            "records_checked",
            "failure_count",
            "failure_count / records_checked AS failure_share",
            "baseline_failures / baseline_rows AS baseline_share",
        )
    )


def _build_metric_rows(
    validated_df: DataFrame,
    schema_checks_df: DataFrame,
    reason_codes: Sequence[str],
    *run_keys: str,
) -> DataFrame:
    # At most four entries: there are three check types, and only one of them has two possible statuses.
    schema_results_df = (
        schema_checks_df.groupBy("check_type", "status")
        .agg(*aliased(checks="count(*)"))
        .selectExpr("sort_array(collect_list(struct(check_type, status, checks)))")
    )
    totals_df = (
        count_reason_combinations(validated_df, *run_keys)
        .groupBy(*run_keys)
        .agg(
            *aliased(
                checked="coalesce(sum(row_count), 0)",
                failed="coalesce(sum(if(size(reason_codes) > 0, row_count, 0)), 0)",
                reasons=count_per_code_expr(reason_codes),
            )
        )
    )
    pass_rate = "coalesce(try_divide(checked - failed, checked), 1)"
    run_row = _build_metric_struct(
        literal(RUN_CHECK_TYPE),
        "if(failed = 0, 'PASS', 'FAIL')",
        "failed",
        pass_rate,
        RUN_DETAILS,
    )
    reason_row = _build_metric_struct(
        "r.reason_code", "'FAIL'", "r.failure_count", pass_rate, REASON_DETAILS
    )
    schema_row = _build_metric_struct(
        "s.check_type",
        "s.status",
        "s.checks",
        "double(s.status = 'PASS')",
        SCHEMA_DETAILS,
    )
    metric_rows = f"array({run_row}) || transform(reasons, r -> {reason_row}) || transform(results, s -> {schema_row})"
    return totals_df.withColumn("results", schema_results_df.scalar()).selectExpr(
        *run_keys, f"inline({metric_rows})"
    )


def _build_metric_struct(
    check_type: str, status: str, failure_count: str, pass_rate: str, details: str
) -> str:
    return struct_of(
        check_type=check_type,
        status=status,
        records_checked="checked",
        failure_count=failure_count,
        pass_rate=pass_rate,
        details=literal(details),
    )
