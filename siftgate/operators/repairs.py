"""Repair unambiguous data errors without waiting for a correction from the producer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from siftgate.functions.casts import parse_slashed_timestamp
from siftgate.functions.dates import micros_between
from siftgate.functions.sql import is_in, aliased
from siftgate.operators.gate import ORDER_STATUSES, validate_orders
from siftgate.operators.rules import Rule, any_violation_expr, reason_codes_expr
from siftgate.operators.silver import cast_to_silver_schema, flag_duplicate_ids
from siftgate.schemas import ORDER_COLUMNS, SILVER_LINEAGE


@dataclass(frozen=True)
class Repair:
    """A fix for `column`. `value` is SQL over the raw row that yields the typed value, or null if not applicable."""

    code: str
    column: str
    value: str


def build_order_repairs(
    day_first: bool | None = None, max_delay: timedelta = timedelta(days=45)
) -> list[Repair]:
    """Build repairs for timestamps in undeclared formats and for misspelled statuses.

    `day_first` specifies the producer's format for slash-separated dates. If None, only unambiguous dates are repaired.
    A repaired timestamp must also be at most `max_delay` before the row's ingestion time. This check can reject a parsed
    value, but is never used to resolve an ambiguous date.
    """

    def null_if_out_of_range(timestamp_expr: str) -> str:
        delay_micros = micros_between(timestamp_expr, "_ingestion_ts")
        return f"if({delay_micros} BETWEEN 0 AND {max_delay // timedelta(microseconds=1)}, {timestamp_expr}, NULL)"

    day_first_ts, month_first_ts = (
        parse_slashed_timestamp("order_ts", is_day_first)
        for is_day_first in (True, False)
    )
    slashed_ts = {
        True: day_first_ts,
        False: month_first_ts,
        None: f"if({day_first_ts} <> {month_first_ts}, NULL, coalesce({day_first_ts}, {month_first_ts}))",
    }[day_first]
    epoch_ts = (
        r"timestamp_seconds(bigint(if(order_ts RLIKE r'^\d{10}\z', order_ts, NULL)))"
    )
    normalized_status = "upper(trim(status))"
    is_padded = f"contains(status, ' ') AND {is_in(normalized_status, ORDER_STATUSES)}"
    return [
        Repair(
            "EPOCH_ORDER_TS",
            "order_ts",
            f"if(octet_length(order_ts) = 10, {null_if_out_of_range(epoch_ts)}, NULL)",
        ),
        Repair(
            "SLASHED_ORDER_TS",
            "order_ts",
            f"if(contains(order_ts, '/'), {null_if_out_of_range(slashed_ts)}, NULL)",
        ),
        Repair(
            "PADDED_STATUS", "status", f"if({is_padded}, {normalized_status}, NULL)"
        ),
        Repair(
            "STATUS_SPELLING",
            "status",
            f"if({normalized_status} = 'CANCELED', 'CANCELLED', NULL)",
        ),
    ]


def repair_orders(bronze_df: DataFrame, repairs: Sequence[Repair]) -> DataFrame:
    """Repair and revalidate the rows that any repair applies to. The `repairs` column lists the codes applied.

    Only these rows are cast and joined. Their IDs are still checked against all rows, so no duplicate is approved.
    """
    repair_rules = [
        Rule(repair.code, f"_repair_{index} IS NOT NULL")
        for index, repair in enumerate(repairs)
    ]
    repair_exprs = {
        f"_repair_{index}": repair.value for index, repair in enumerate(repairs)
    }
    typed_df = cast_to_silver_schema(
        bronze_df.select("*", *aliased(**repair_exprs)).filter(
            any_violation_expr(repair_rules)
        ),
        keep=[*SILVER_LINEAGE, *repair_exprs],
    )
    for repair_col, repair in zip(repair_exprs, repairs):
        typed_df = typed_df.withColumn(
            repair.column, coalesce(repair_col, repair.column)
        )
    repaired_df = typed_df.select(
        *ORDER_COLUMNS,
        *SILVER_LINEAGE,
        *aliased(repairs=reason_codes_expr(repair_rules)),
    )
    return validate_orders(
        flag_duplicate_ids(repaired_df, among=cast_to_silver_schema(bronze_df))
    )
