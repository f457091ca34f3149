"""The quality gate for orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.money import round_cents
from siftgate.functions.sql import is_in, is_missing, aliased, quoted
from siftgate.operators.rules import (
    Rule,
    any_violation_expr,
    apply_rules,
    filter_approved,
    reason_codes_expr,
)
from siftgate.operators.silver import cast_to_silver_schema, flag_duplicate_ids
from siftgate.schemas import DUPLICATE_FLAG, SILVER_LINEAGE

# Valid order statuses.
ORDER_STATUSES = ("CREATED", "PAID", "SHIPPED", "CANCELLED", "RETURNED")

# Row-level rules, in the order their reason codes are reported. Each depends on a single row only.
ROW_RULES = (
    Rule("NULL_ORDER_ID", is_missing("order_id")),
    Rule("NULL_CUSTOMER_ID", "customer_id IS NULL"),
    Rule("NULL_OR_INVALID_ORDER_TS", "order_ts IS NULL"),
    Rule("NULL_REGION", "region IS NULL"),
    Rule("NULL_PRODUCT_ID", "product_id IS NULL"),
    Rule("NULL_QUANTITY", "quantity IS NULL"),
    Rule("NULL_UNIT_PRICE", "unit_price IS NULL"),
    Rule("INVALID_QUANTITY", "quantity <= 0"),
    Rule("INVALID_UNIT_PRICE", "unit_price < 0"),
    Rule("INVALID_DISCOUNT", "discount_amount < 0"),
    Rule("INVALID_STATUS", f"NOT {is_in('status', ORDER_STATUSES)}"),
)
DUPLICATE_RULE = Rule("DUPLICATE_ORDER_ID", DUPLICATE_FLAG)
ORDER_RULES = (*ROW_RULES, DUPLICATE_RULE)
REASON_CODES = tuple(rule.code for rule in ORDER_RULES)

ORDER_AMOUNT = round_cents("quantity * unit_price - discount_amount")


def validate_orders(
    silver: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Validate typed orders and add `order_amount`. Failed rows get an amount too, to show the quarantined revenue."""
    return apply_rules(silver, rules).select("*", *aliased(order_amount=ORDER_AMOUNT))


def apply_quality_gate(
    bronze: DataFrame, keep: Sequence[str] = SILVER_LINEAGE, within: Sequence[str] = ()
) -> DataFrame:
    """Cast raw order events and validate them against all rules. Duplicate ids are detected per `within` group.

    Equivalent to `validate_orders` on Silver rows, but the row-level rules run before the duplicate detection join,
    so columns used only by those rules are never shuffled.
    """
    checked_df = cast_to_silver_schema(bronze, keep).select(
        "*",
        *aliased(
            _reasons=reason_codes_expr(ROW_RULES), _faulty=any_violation_expr(ROW_RULES)
        ),
    )
    return flag_duplicate_ids(checked_df, within).selectExpr(
        "* EXCEPT (_reasons, _faulty)",
        f"if({DUPLICATE_FLAG}, _reasons || array('{DUPLICATE_RULE.code}'), _reasons) AS reason_codes",
        f"if({DUPLICATE_FLAG} OR _faulty, 'FAIL', 'PASS') AS quality_status",
        f"{ORDER_AMOUNT} AS order_amount",
    )


def get_approved_orders(
    bronze: DataFrame, keep: Sequence[str] = SILVER_LINEAGE
) -> DataFrame:
    """Return the rows that pass `apply_quality_gate`.

    Invalid rows are filtered out before the duplicate detection join, but their ids still count toward duplicates.
    """
    valid_df = filter_approved(apply_row_level_gate(bronze, keep)).drop(
        "reason_codes", "quality_status", "order_amount"
    )
    unique_df = flag_duplicate_ids(
        valid_df, among=cast_to_silver_schema(bronze, keep=[])
    ).filter(f"NOT {DUPLICATE_FLAG}")
    return validate_orders(unique_df, rules=[])


def apply_row_level_gate(
    bronze: DataFrame, keep: Sequence[str] = SILVER_LINEAGE
) -> DataFrame:
    """Like `apply_quality_gate` without the duplicate rule, so it needs no shuffle and supports streaming."""
    typed_df = cast_to_silver_schema(bronze, keep)
    # The generator blocks predicate pushdown of later filters on the validation result, which would reparse timestamps.
    columns = (
        "explode(array(order_ts)) AS order_ts" if name == "order_ts" else quoted(name)
        for name in typed_df.columns
    )
    return validate_orders(typed_df.selectExpr(*columns), ROW_RULES)
