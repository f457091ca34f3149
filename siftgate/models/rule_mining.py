"""Mining of new row-level validation rules from approved orders."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import astuple, replace
from itertools import permutations

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StringType, TimestampType

from siftgate.functions.money import is_finite
from siftgate.functions.sql import literal, aliased, explode_structs, struct_of
from siftgate.operators.configured_rules import RuleSpec, estimate_rule_impact
from siftgate.schemas import BRONZE_LINEAGE, ORDER_COLUMNS
from siftgate.session import run_concurrently
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.scratch import materialize

MINED_COLUMNS = (*ORDER_COLUMNS, "order_amount", *BRONZE_LINEAGE)

# Rules that approved orders satisfy by construction, so suggesting them would be redundant.
ENFORCED_RULES = frozenset(
    {(column, "NOT_NULL") for column in MINED_COLUMNS if column != "status"}
    | {
        ("quantity", "MIN"),
        ("discount_amount", "MIN"),
        ("status", "ONE_OF"),
        ("order_id", "UNIQUE"),
    }
)

_SPEC_SCHEMA = """rule_id bigint, reason_code string, column_name string, rule_kind string, bound double,
                   allowed array<string>, other_column string, pattern string, severity string"""
_CODE_PREFIXES = {
    "NOT_NULL": "NULL",
    "MIN": "LOW",
    "MAX": "HIGH",
    "ONE_OF": "UNKNOWN",
    "MATCHES": "MALFORMED",
    "NOT_BEFORE": "EARLY",
    "UNIQUE": "REPEATED",
    "DETERMINED_BY": "INCONSISTENT",
}


def suggest_rules(
    orders_df: DataFrame,
    dataset: str,
    tolerance: float = 0.025,
    columns: Sequence[str] = MINED_COLUMNS,
    enforced_rules: Collection[tuple[str, str]] = ENFORCED_RULES,
) -> DataFrame:
    """Return rules violated by at most a `tolerance` fraction of approved orders, as rule configuration rows.

    Candidates are generated from bounded-size summaries, then evaluated on every order to get exact `violating_rows`
    and `revenue_hit`. Rules with no violations get severity FAIL; the rest get WARN.
    """
    orders_df = materialize(
        orders_df.select(*dict.fromkeys([*columns, "order_amount", "quality_status"]))
    )
    row_count = orders_df.count()
    candidates = (
        spec
        for spec in _generate_candidate_rules(
            orders_df.select(*columns), row_count, tolerance
        )
        if row_count
    )
    new_specs = [
        spec
        for spec in candidates
        if (spec.column_name, spec.rule_kind) not in enforced_rules
    ]
    specs = [
        replace(spec, rule_id=rule_id)
        for rule_id, spec in enumerate(new_specs, start=1)
    ]
    return (
        create_local_dataframe(
            orders_df.sparkSession, map(astuple, specs), _SPEC_SCHEMA
        )
        .join(
            estimate_rule_impact(orders_df, specs).select(
                "rule_id", "fired_rows", "revenue_hit"
            ),
            "rule_id",
        )
        .filter(f"fired_rows <= {literal(tolerance * row_count)}")
        .selectExpr(
            "rule_id",
            f"{literal(dataset)} AS dataset",
            "* EXCEPT (rule_id, severity, fired_rows, revenue_hit)",
            "if(fired_rows = 0, 'FAIL', 'WARN') AS severity",
            "fired_rows AS violating_rows",
            f"1 - fired_rows / {row_count} AS confidence",
            "revenue_hit",
        )
    )


def _generate_candidate_rules(
    orders_df: DataFrame, row_count: int, tolerance: float
) -> Iterator[RuleSpec]:
    string_cols, numeric_cols, timestamp_cols = (
        [
            column.name
            for column in orders_df.schema
            if isinstance(column.dataType, data_type)
        ]
        for data_type in (StringType, NumericType, TimestampType)
    )
    tail = tolerance / 4
    profile_exprs = {name: f"approx_count_distinct({name})" for name in string_cols} | {
        name: f"percentile_approx(if({is_finite(name)}, double({name}), NULL), array({tail}, {1 - tail}), 2000)"
        for name in numeric_cols
    }
    template_exprs = {
        name: f"translate({name}, '012345678', '999999999')" for name in string_cols
    }
    profile, dominant_values, templates = run_concurrently(
        orders_df.sparkSession,
        lambda: orders_df.select(*aliased(**profile_exprs)).first(),
        lambda: _find_dominant_values(
            orders_df, {name: name for name in string_cols}, row_count, tolerance
        ),
        lambda: _find_dominant_values(orders_df, template_exprs, row_count, tolerance),
    )
    key_cols = [name for name in string_cols if profile[name] > 0.8 * row_count]

    yield from (_make_rule_spec(name, "NOT_NULL") for name in orders_df.columns)
    yield from (_make_rule_spec(name, "UNIQUE") for name in key_cols)
    for name in string_cols:
        if name in dominant_values and name not in key_cols:
            yield _make_rule_spec(name, "ONE_OF", allowed=dominant_values[name])
        elif name in templates:
            yield _make_rule_spec(
                name,
                "MATCHES",
                pattern="|".join(map(_template_to_regex, templates[name])),
            )
    for name in numeric_cols:
        if profile[name]:
            low, high = profile[name]
            yield _make_rule_spec(
                name, "MIN", bound=0.0 - _ceil_to_two_significant_digits(-low)
            )
            yield _make_rule_spec(
                name, "MAX", bound=_ceil_to_two_significant_digits(high)
            )
    yield from (
        _make_rule_spec(later, "NOT_BEFORE", other_column=earlier)
        for later, earlier in permutations(timestamp_cols, 2)
    )

    categorical_cols = [
        name for name in dominant_values if len(dominant_values[name]) > 1
    ]
    pairs = [
        (name, other)
        for name in categorical_cols
        for other in string_cols
        if other != name and other not in key_cols
    ]
    for dependency in _find_functional_dependencies(orders_df, pairs, tolerance):
        yield _make_rule_spec(
            dependency.column_name,
            "DETERMINED_BY",
            other_column=dependency.other_column,
        )


def _find_dominant_values(
    orders_df: DataFrame, exprs: Mapping[str, str], row_count: int, tolerance: float
) -> dict[str, list[str]]:
    """Return the frequent values of each named expression, if together with nulls they cover nearly all rows."""
    if not exprs:
        return {}
    # At most 1 / min_support values per expression can reach this frequency, which bounds the collect.
    min_support = tolerance / 5
    value_counts = (
        orders_df.select(
            explode_structs(
                struct_of(name=literal(name), value=expr)
                for name, expr in exprs.items()
            )
        )
        .groupBy("name", "value")
        .agg(*aliased(copies="count(*)"))
        .filter(f"copies >= {literal(min_support * row_count)} OR value IS NULL")
        .collect()
    )
    values = defaultdict(list)
    covered_rows = defaultdict(int)
    for name, value, frequency in value_counts:
        covered_rows[name] += frequency
        if value is not None:
            values[name].append(value)
    return {
        name: sorted(values[name])
        for name in exprs
        if values[name] and covered_rows[name] >= (1 - tolerance) * row_count
    }


def _find_functional_dependencies(
    orders_df: DataFrame, pairs: Sequence[tuple[str, str]], tolerance: float
) -> list[Row]:
    """Return the pairs whose second column determines the first. A key's first row does not count as evidence."""
    if not pairs:
        return []
    pair_structs = (
        struct_of(
            column_name=literal(dependent),
            other_column=literal(determinant),
            key=determinant,
            value=dependent,
        )
        for dependent, determinant in pairs
    )
    pair_cols = ["column_name", "other_column"]
    return (
        orders_df.select(explode_structs(pair_structs))
        .filter("key IS NOT NULL AND value IS NOT NULL")
        .groupBy(*pair_cols, "key", "value")
        .agg(*aliased(copies="count(*)"))
        .groupBy(*pair_cols, "key")
        .agg(
            *aliased(evidence="sum(copies) - 1", exceptions="sum(copies) - max(copies)")
        )
        .groupBy(*pair_cols)
        .agg(*aliased(exception_share="try_divide(sum(exceptions), sum(evidence))"))
        .filter(f"exception_share <= {literal(tolerance)}")
        .orderBy(*pair_cols)
        .take(len(pairs))
    )


def _make_rule_spec(column: str, kind: str, **parameters) -> RuleSpec:
    return RuleSpec(
        0,
        f"{_CODE_PREFIXES[kind]}_{column.strip('_').upper()}",
        column,
        kind,
        **parameters,
    )


def _template_to_regex(template: str) -> str:
    """Convert a digit-masked template to a regex, e.g. `SO-9999` to `SO\\-\\d{4}`."""
    return re.sub("9+", lambda digits: rf"\d{{{len(digits[0])}}}", re.escape(template))


def _ceil_to_two_significant_digits(number: float) -> float:
    if not number:
        return 0.0
    decimal_places = 1 - math.floor(math.log10(abs(number)))
    rounded = round(number, decimal_places)
    return (
        rounded
        if rounded >= number
        else round(rounded + 10.0**-decimal_places, decimal_places)
    )
