"""Row-level validation for any table: apply rules and split rows by quality status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from siftgate.functions.sql import array_of, literal, aliased, struct_of

IS_PASSED = "quality_status = 'PASS'"
IS_FAILED = "quality_status = 'FAIL'"


@dataclass(frozen=True)
class Rule:
    """A rule that reports `code` where the SQL condition `fires_when` is true. A null result is not a violation."""

    code: str
    fires_when: str


def any_violation_expr(rules: Sequence[Rule]) -> str:
    return (
        "(" + (" OR ".join(f"({rule.fires_when})" for rule in rules) or "false") + ")"
    )


def reason_codes_expr(rules: Sequence[Rule]) -> str:
    """Return SQL for the array of violated rule codes, in rule order."""
    empty_array = "cast(array() AS array<string>)"
    if not rules:
        return empty_array
    # Use a sentinel longer than any code: array_remove supports codegen, whereas filtering out nulls does not.
    sentinel = literal("-" * (max(len(rule.code) for rule in rules) + 1))
    codes_array = array_of(
        f"if({rule.fires_when}, {literal(rule.code)}, {sentinel})" for rule in rules
    )
    return f"if({any_violation_expr(rules)}, array_remove({codes_array}, {sentinel}), {empty_array})"


def has_reason_code(code: str) -> str:
    """Return a SQL condition that checks whether a validated row's `reason_codes` contains `code`."""
    return f"array_contains(reason_codes, {literal(code)})"


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `reason_codes` and `quality_status`, which is FAIL if any rule is violated and PASS otherwise."""
    return df.select(
        "*",
        *aliased(
            reason_codes=reason_codes_expr(rules),
            quality_status=f"if({any_violation_expr(rules)}, 'FAIL', 'PASS')",
        ),
    )


def filter_approved(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation and can be used to build business tables."""
    return validated_df.filter(IS_PASSED)


def build_quarantine_rows(validated_df: DataFrame, run_id: str) -> DataFrame:
    """Return the failed rows with all their columns, plus `run_id` and `quarantined_at`."""
    return validated_df.filter(IS_FAILED).select(
        "*", *aliased(run_id=literal(run_id), quarantined_at="current_timestamp()")
    )


def count_reason_combinations(
    validated_df: DataFrame, *group_cols: str | Column
) -> DataFrame:
    """Return the `row_count` per group and combination of reason codes.

    Few distinct combinations occur, so reason metrics are cheaper to compute from this aggregate than from the rows.
    """
    return validated_df.groupBy(*group_cols, "reason_codes").agg(
        *aliased(row_count="count(*)")
    )


def count_per_code_expr(reason_codes: Sequence[str], weight: str = "row_count") -> str:
    """Return a SQL aggregate that builds an array of (`reason_code`, `failure_count`) for each given code that occurs."""
    count_structs = (
        struct_of(
            reason_code=literal(code),
            failure_count=f"sum(if({has_reason_code(code)}, {weight}, 0))",
        )
        for code in reason_codes
    )
    return f"filter({array_of(count_structs)}, reason -> reason.failure_count > 0)"
