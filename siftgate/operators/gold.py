"""The Gold layer: business metrics over approved orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date, utc_month
from siftgate.functions.money import sum_money, sum_money_or_zero
from siftgate.functions.sql import array_of, literal, aliased
from siftgate.operators.rules import IS_FAILED, IS_PASSED
from siftgate.schemas import DUPLICATE_FLAG

_DIMENSIONS = {"M": "order_month", "R": "region", "S": "status"}
# The cube's grouping sets, ordered by grouping id.
_GRAINS = ("MRS", "MR", "MS", "M", "RS", "R", "S", "ALL")
# Maps each sort order to the grains whose groups it keeps contiguous, and the number of leading columns each uses.
_SORT_ORDERS = {
    "RS": {"R": 1, "RS": 2},
    "SM": {"S": 1, "MS": 2},
    "MRS": {"ALL": 0, "M": 1, "MR": 2, "MRS": 3},
}


def daily_volume(orders: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Aggregate order count, revenue and distinct customers per UTC day.

    Approved order ids are unique, so a row count gives the order count and avoids shuffling every id. Pass
    `unique_ids=False` for rows that have not been validated against the duplicate rule.
    """
    return orders.groupBy(*aliased(order_date=utc_date("order_ts"))).agg(
        *aliased(
            order_count=_order_count_expr(unique_ids),
            gross_revenue=sum_money("order_amount"),
            active_customers="count(DISTINCT customer_id)",
        )
    )


def region_revenue(orders: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Aggregate order count, units and revenue per sales region. See `daily_volume` for `unique_ids`."""
    return orders.groupBy("region").agg(
        *aliased(
            order_count=_order_count_expr(unique_ids),
            units_sold="sum(quantity)",
            gross_revenue=sum_money("order_amount"),
        )
    )


def compute_revenue_subtotals(orders: DataFrame) -> DataFrame:
    """Aggregate metrics for every grouping set of month, region and status; `grain` names the set, e.g. MS or ALL.

    Each customer is flagged once per group they have orders in, which makes distinct customer counts additive. The
    cube's eightfold expansion therefore applies only to the totals per month, region and status, not to customer rows.
    """
    customer_totals = orders.groupBy(
        *aliased(order_month=utc_month("order_ts")), "region", "status", "customer_id"
    ).agg(
        *aliased(
            orders="count(*)", units="sum(quantity)", revenue=sum_money("order_amount")
        )
    )
    customer_counts = {
        f"customers_{grain}": f"count_if(first_in_{grain} AND customer_id IS NOT NULL)"
        for grain in _GRAINS
    }
    return (
        _flag_first_row_per_grain(customer_totals)
        .groupBy(*_DIMENSIONS.values())
        .agg(
            *aliased(
                orders="sum(orders)",
                units="sum(units)",
                revenue=sum_money("revenue"),
                **customer_counts,
            )
        )
        .cube(*_DIMENSIONS.values())
        .agg(
            *aliased(
                grain=f"{array_of(map(literal, _GRAINS))}[grouping_id()]",
                order_count="sum(orders)",
                units_sold="sum(units)",
                active_customers=f"{array_of(f'sum({column})' for column in customer_counts)}[grouping_id()]",
                gross_revenue=sum_money("revenue"),
            )
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def compute_daily_lineage(orders: DataFrame) -> DataFrame:
    """Aggregate each source file's contribution to Gold per day, to identify the days to restate if a file is wrong."""
    return orders.groupBy(
        *aliased(order_date=utc_date("order_ts")), "_source_system", "_source_file"
    ).agg(
        *aliased(
            order_count="count(*)",
            gross_revenue=sum_money("order_amount"),
            last_ingested_at="max(_ingestion_ts)",
        )
    )


def summarize_gate_results(validated_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the checked, failed and duplicate row counts per group, along with metrics for the approved orders."""
    return validated_df.groupBy(*group_cols).agg(
        *aliased(
            records_checked="count(*)",
            failure_count=f"count_if({IS_FAILED})",
            duplicate_rows=f"count_if({DUPLICATE_FLAG})",
            order_count=f"count_if({IS_PASSED})",
            units_sold=f"sum(if({IS_PASSED}, quantity, 0))",
            gross_revenue=sum_money_or_zero("order_amount", IS_PASSED),
        )
    )


def _flag_first_row_per_grain(customer_totals: DataFrame) -> DataFrame:
    """Add a `first_in_<grain>` flag for every grain, true on exactly one row per customer in each of its groups.

    A customer has one row per month, region and status, so window partitions stay small regardless of order count.
    """
    for sort_order, grains in _SORT_ORDERS.items():
        columns = [_DIMENSIONS[dimension] for dimension in sort_order]
        window = f"OVER (PARTITION BY customer_id ORDER BY {', '.join(columns)})"
        group_starts = [
            f"row_number() {window} = 1",
            *(f"lag({name}) {window} IS DISTINCT FROM {name}" for name in columns),
        ]
        flags = {
            f"first_in_{grain}": " OR ".join(group_starts[: n_columns + 1])
            for grain, n_columns in grains.items()
        }
        customer_totals = customer_totals.select("*", *aliased(**flags))
    return customer_totals


def _order_count_expr(unique_ids: bool) -> str:
    return "count(*)" if unique_ids else "count(DISTINCT order_id)"
