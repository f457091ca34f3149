"""Profile validated orders for anomalies that the validation rules do not catch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date, utc_month
from siftgate.functions.money import is_finite, sum_money
from siftgate.functions.sql import (
    array_of,
    is_blank,
    literal,
    aliased,
    explode_structs,
    struct_of,
)
from siftgate.operators.joins import flag_matching_keys, find_duplicate_keys, screen
from siftgate.operators.rules import (
    Rule,
    any_violation_expr,
    filter_approved,
    reason_codes_expr,
)
from siftgate.schemas import ORDER_FIELDS, Field

# Rules that flag an approved order as suspicious, in reporting order.
SUSPICIOUS_ORDER_RULES = (
    Rule("MISSING_STATUS", "status IS NULL"),
    Rule("BLANK_CUSTOMER_ID", is_blank("customer_id")),
    Rule("BLANK_REGION", is_blank("region")),
    Rule("BLANK_PRODUCT_ID", is_blank("product_id")),
    Rule("NEGATIVE_AMOUNT", "order_amount < 0"),
    Rule("NON_FINITE_AMOUNT", f"NOT {is_finite('order_amount')}"),
    Rule("FUTURE_ORDER_TS", "order_ts > _ingestion_ts"),
    Rule("LOOKALIKE_ORDER_ID", "has_lookalike"),
)


def profile_columns(
    validated_df: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Compute each column's completeness, exact cardinality and range, separately for passed and failed rows.

    All columns share one scan and one shuffle. Values are unpivoted into typed struct fields rather than cast to strings.
    """
    column_structs = []
    for position, field in enumerate(fields):
        typed_values = {
            "text": "string(NULL)",
            "instant": "timestamp(NULL)",
            "number": "double(NULL)",
        }
        type_key = {"string": "text", "timestamp": "instant"}.get(
            field.silver_type, "number"
        )
        typed_values[type_key] = (
            f"double({field.name})" if type_key == "number" else field.name
        )
        column_structs.append(struct_of(position=str(position), **typed_values))
    finite_number = f"if({is_finite('number')}, number, NULL)"
    is_null = "text IS NULL AND instant IS NULL AND number IS NULL"
    return (
        validated_df.select("quality_status", explode_structs(column_structs))
        .groupBy("quality_status", "position", "text", "instant", "number")
        .agg(*aliased(copies="count(*)"))
        .groupBy("quality_status", "position")
        .agg(
            *aliased(
                column_name=f"{array_of(literal(field.name) for field in fields)}[position]",
                required=f"{array_of(literal(field.required) for field in fields)}[position]",
                row_count="sum(copies)",
                null_count=f"sum(if({is_null}, copies, 0))",
                blank_count=f"sum(if({is_blank('text')}, copies, 0))",
                distinct_count=f"count_if(NOT ({is_null}))",
                min_number=f"min({finite_number})",
                max_number=f"max({finite_number})",
            )
        )
        .drop("position")
    )


def find_suspicious_approved_orders(
    validated_df: DataFrame, typed_df: DataFrame | None = None
) -> DataFrame:
    """Return the approved orders that match any of `SUSPICIOUS_ORDER_RULES`, each with its `findings`.

    If `typed_df` holds the same orders, duplicate normalized IDs are counted there, avoiding the quality gate's join.
    """
    normalized_id = "upper(trim(order_id)) AS folded_id"
    normalized_df = validated_df.selectExpr("*", normalized_id)
    duplicate_ids_df = find_duplicate_keys(
        (validated_df if typed_df is None else typed_df).selectExpr(normalized_id),
        ["folded_id"],
    )
    # Prefilter so that only orders with another finding or a possible duplicate normalized ID reach the join.
    candidates_df = screen(
        filter_approved(normalized_df), duplicate_ids_df, ["folded_id"], "has_lookalike"
    ).filter(any_violation_expr(SUSPICIOUS_ORDER_RULES))
    return (
        flag_matching_keys(
            candidates_df.drop("has_lookalike"),
            duplicate_ids_df,
            ["folded_id"],
            "has_lookalike",
        )
        .filter(any_violation_expr(SUSPICIOUS_ORDER_RULES))
        .select(
            "order_id",
            "_source_file",
            "order_amount",
            *aliased(findings=reason_codes_expr(SUSPICIOUS_ORDER_RULES)),
        )
    )


def find_catalog_violations(orders_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Summarize orders per product that is missing from the catalog (UNKNOWN) or was RETIRED by the order date.

    Orders are pre-aggregated by product and day so that popular products do not skew the join.
    """
    return (
        orders_df.groupBy("product_id", *aliased(order_date=utc_date("order_ts")))
        .agg(
            *aliased(
                orders="count(*)",
                revenue=sum_money("order_amount"),
                first_ts="min(order_ts)",
            )
        )
        .join(
            catalog_df.selectExpr(
                "product_id", "category", "retired_on", "true AS listed"
            ),
            "product_id",
            "left",
        )
        .filter("listed IS NULL OR order_date >= retired_on")
        .groupBy(
            "product_id",
            *aliased(finding="if(listed, 'RETIRED', 'UNKNOWN')"),
            "category",
        )
        .agg(
            *aliased(
                order_count="sum(orders)",
                gross_revenue=sum_money("revenue"),
                first_order_ts="min(first_ts)",
            )
        )
    )


def compute_distribution_drift(
    orders_df: DataFrame, columns: Sequence[str] = ("region", "status", "product_id")
) -> DataFrame:
    """Compute each column's population stability index (PSI) between consecutive ingestion months.

    PSI sums (p - q) * ln(p / q) over the value proportions, smoothed by adding 0.5 to each count. Since p and q both
    sum to 1, the monthly totals cancel out of the logarithm, so there is no need to join back to them.
    """
    value_structs = (
        struct_of(column_name=literal(column), value=f"string({column})")
        for column in columns
    )
    period_structs = (
        struct_of(batch_month="month", now="copies", before="0L"),
        struct_of(batch_month="add_months(month, 1)", now="0L", before="copies"),
    )
    log_ratio = "ln((now + 0.5d) / (before + 0.5d))"
    current_term, previous_term = (
        f"sum(({count_col} + 0.5d) * {log_ratio}) / sum({count_col} + 0.5d)"
        for count_col in ("now", "before")
    )
    return (
        orders_df.select(*aliased(month=utc_month("_ingestion_ts")), *columns)
        .select("month", explode_structs(value_structs))
        .groupBy("column_name", "value", "month")
        .agg(*aliased(copies="count(*)"))
        .select("column_name", "value", explode_structs(period_structs))
        .groupBy("column_name", "batch_month", "value")
        .agg(*aliased(now="sum(now)", before="sum(before)"))
        .groupBy("column_name", "batch_month")
        .agg(
            *aliased(
                value_count="count(*)",
                new_values="count_if(before = 0)",
                lost_values="count_if(now = 0)",
                stability_index=f"greatest({current_term} - {previous_term}, 0)",
            )
        )
        .filter("new_values < value_count AND lost_values < value_count")
    )
