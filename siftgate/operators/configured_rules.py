"""Row-level validation rules stored in a configuration table, so that a new source needs no new code.

    kind           parameter      violated when the value
    NOT_NULL                      is null
    MIN, MAX       bound          is below, above the bound; NaN is greatest
    ONE_OF         allowed        equals none of the entries
    MATCHES        pattern        does not fully match the regular expression
    NOT_BEFORE     other_column   is earlier than the other column's
    UNIQUE                        occurs more than once; nulls are equal
    DETERMINED_BY  other_column   is not the most frequent one for the other column's value

Except as noted above, a null value never violates a rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import cache

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from siftgate.functions.money import is_finite, sum_money_or_zero
from siftgate.functions.sql import (
    is_in,
    literal,
    aliased,
    explode_structs,
    quoted,
    struct_of,
)
from siftgate.operators.joins import flag_duplicates_by_keys, salted_join
from siftgate.operators.rules import IS_PASSED, Rule, reason_codes_expr
from siftgate.sources.datasets import create_local_dataframe

# Every rule becomes part of the query plan, so exceeding this limit is treated as a configuration error.
MAX_RULES = 10_000

_STATUS_EXPR = "if(size(failure_codes) = 0, 'PASS', 'FAIL')"
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
# Maps each rule kind to its supported column types and its required parameter.
_RULE_KINDS = {
    "NOT_NULL": (DataType, None),
    "MIN": (NumericType, "bound"),
    "MAX": (NumericType, "bound"),
    "ONE_OF": (StringType, "allowed"),
    "MATCHES": (StringType, "pattern"),
    "NOT_BEFORE": (_TIMESTAMP_TYPES, "other_column"),
    "UNIQUE": ((AtomicType, ArrayType, StructType), None),
    "DETERMINED_BY": (AtomicType, "other_column"),
}


@dataclass(frozen=True)
class RuleSpec:
    """One row of the configuration table. A FAIL rule quarantines a row; a WARN rule only flags it."""

    rule_id: int
    reason_code: str
    column_name: str
    rule_kind: str
    bound: float | None = None
    allowed: Sequence[str | None] | None = None
    other_column: str | None = None
    pattern: str | None = None
    severity: str = "FAIL"

    def problem(self, schema: StructType) -> str | None:
        """Return an error message if the rule cannot be applied to `schema`, or None if it is valid."""
        if self.rule_kind not in _RULE_KINDS:
            return f"unknown kind {self.rule_kind}"
        if self.severity not in ("FAIL", "WARN"):
            return f"unknown severity {self.severity}"
        supported_types, required_param = _RULE_KINDS[self.rule_kind]
        if required_param and getattr(self, required_param) is None:
            return f"missing parameter {required_param}"
        if required_param == "pattern" and not _is_valid_pattern(self.pattern):
            return f"invalid pattern {self.pattern}"
        for column in (
            [self.column_name, self.other_column]
            if required_param == "other_column"
            else [self.column_name]
        ):
            if column not in schema.names:
                return f"unknown column {column}"
            if not isinstance(schema[column].dataType, supported_types):
                return (
                    f"column {column} has type {schema[column].dataType.simpleString()}"
                )
        return None


def load_rules(config_df: DataFrame, dataset: str) -> list[RuleSpec]:
    """Load the rules for a dataset, ordered by rule id."""
    columns = [
        field.name for field in fields(RuleSpec) if field.name in config_df.columns
    ]
    rows = (
        config_df.filter(f"dataset = {literal(dataset)}")
        .select(*columns)
        .orderBy("rule_id")
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"More than {MAX_RULES} rules are configured for {dataset}.")
    return [RuleSpec(**row.asDict()) for row in rows]


def find_invalid_rules(
    spark: SparkSession, specs: Sequence[RuleSpec], schema: StructType
) -> DataFrame:
    """Return the rules that are invalid for `schema` and so never trigger, with the reason in `problem`."""
    errors = [
        (spec.rule_id, spec.reason_code, spec.problem(schema))
        for spec in specs
        if spec.problem(schema)
    ]
    return create_local_dataframe(
        spark, errors, "rule_id bigint, reason_code string, problem string"
    )


def apply_rules(df: DataFrame, specs: Sequence[RuleSpec]) -> DataFrame:
    """Add `warning_codes` from the WARN rules, and `reason_codes` and `quality_status` from the FAIL rules."""
    result_cols = aliased(
        reason_codes="failure_codes",
        warning_codes="warning_codes",
        quality_status=_STATUS_EXPR,
    )
    return with_violation_codes(df, specs).select(
        *map(quoted, df.columns), *result_cols
    )


def with_violation_codes(
    df: DataFrame,
    specs: Sequence[RuleSpec],
    duplicate_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `failure_codes` and `warning_codes` for the violated rules, each in rule order.

    `duplicate_flags` maps a column to an existing duplicate flag column, which UNIQUE rules reuse to skip counting.
    """
    prepared_df, conditions = _compile_rules(df, specs, duplicate_flags or {})
    fail_rules, warn_rules = (
        [
            Rule(spec.reason_code, condition)
            for spec, condition in zip(specs, conditions)
            if spec.severity == severity
        ]
        for severity in ("FAIL", "WARN")
    )
    code_cols = aliased(
        failure_codes=reason_codes_expr(fail_rules),
        warning_codes=reason_codes_expr(warn_rules),
    )
    return prepared_df.select(*map(quoted, df.columns), *code_cols)


def estimate_rule_impact(
    validated_df: DataFrame, specs: Sequence[RuleSpec]
) -> DataFrame:
    """Dry-run each rule independently on validated orders, reporting the rows and approved revenue it would affect."""
    base_schema = "rule_id bigint, reason_code string, usable boolean, fired_rows bigint, approved_rows_hit bigint"
    if not specs:
        return create_local_dataframe(
            validated_df.sparkSession, [], f"{base_schema}, revenue_hit double"
        )
    prepared_df, conditions = _compile_rules(validated_df, specs, {})
    impact_structs = (
        struct_of(
            rule_id=f"bigint({spec.rule_id})",
            reason_code=literal(spec.reason_code),
            usable=literal(spec.problem(validated_df.schema) is None),
            fired_rows=f"count_if({violated})",
            approved_rows_hit=f"count_if({violated} AND {IS_PASSED})",
            revenue_hit=sum_money_or_zero(
                "order_amount",
                f"{violated} AND {IS_PASSED} AND {is_finite('order_amount')}",
            ),
        )
        for spec, violated in zip(specs, conditions)
    )
    return prepared_df.agg(explode_structs(impact_structs))


def _compile_rules(
    df: DataFrame, specs: Sequence[RuleSpec], duplicate_flags: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Return `df` with the helper columns that cross-row rules need, and each rule's SQL violation condition."""
    unique_keys = {
        f"_rule_{index}": [spec.column_name]
        for index, spec in enumerate(specs)
        if spec.rule_kind == "UNIQUE"
        and spec.column_name not in duplicate_flags
        and not spec.problem(df.schema)
    }
    prepared_df = flag_duplicates_by_keys(df, unique_keys)
    conditions = []
    for index, spec in enumerate(specs):
        value_col = quoted(spec.column_name)
        helper_col = f"_rule_{index}"
        match None if spec.problem(df.schema) else spec.rule_kind:
            case "NOT_NULL":
                condition = f"{value_col} IS NULL"
            case "MIN":
                condition = f"{value_col} < {literal(spec.bound)}"
            case "MAX":
                condition = f"{value_col} > {literal(spec.bound)}"
            case "ONE_OF":
                condition = f"{value_col} IS NOT NULL AND {is_in(value_col, spec.allowed)} IS NOT TRUE"
            case "MATCHES":
                condition = f"NOT {_full_match(value_col, spec.pattern)}"
            case "NOT_BEFORE":
                condition = f"{value_col} < {quoted(spec.other_column)}"
            case "UNIQUE":
                condition = quoted(duplicate_flags.get(spec.column_name, helper_col))
            case "DETERMINED_BY":
                prepared_df = salted_join(
                    prepared_df,
                    _most_frequent_values(df, spec, helper_col),
                    [spec.other_column],
                )
                condition = f"{quoted(spec.other_column)} IS NOT NULL AND {value_col} <> {helper_col}"
            case _:
                condition = "false"
        conditions.append(f"({condition})")
    return prepared_df, conditions


def _most_frequent_values(df: DataFrame, spec: RuleSpec, output_col: str) -> DataFrame:
    """Return the mode of the rule's column for each value of `other_column`, breaking ties by smallest value."""
    key = quoted(spec.other_column)
    mode_expr = "min(if(_value IS NULL, NULL, struct(-_copies, _value)))._value"
    return (
        df.groupBy(key, *aliased(_value=quoted(spec.column_name)))
        .agg(*aliased(_copies="count(*)"))
        .groupBy(key)
        .agg(*aliased(**{output_col: mode_expr}, _key_rows="sum(_copies)"))
    )


def _full_match(text_expr: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text_expr} RLIKE {anchored_pattern})"


@cache
def _is_valid_pattern(pattern: str) -> bool:
    """Check that the pattern compiles in Spark, whose regex syntax differs from Python's."""
    try:
        SparkSession.active().sql(f"SELECT {_full_match(literal(''), pattern)}").first()
    except SparkRuntimeException:
        return False
    return True
