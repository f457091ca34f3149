"""Dashboard subtotals match GROUP BY CUBE without shuffling each customer once for each of the eight grouping sets."""

from __future__ import annotations

import pytest

from siftgate.operators.gold import compute_revenue_subtotals
from tests.comparing import assert_same_rows
from tests.test_revisions import count_rows_shuffled_and_written

REFERENCE_CUBE_SQL = """
    SELECT coalesce(nullif(concat(if(grouping(order_month) = 0, 'M', ''), if(grouping(region) = 0, 'R', ''),
                                  if(grouping(status) = 0, 'S', '')), ''), 'ALL') AS grain,
           order_month, region, status, count(*), sum(quantity), count(DISTINCT customer_id),
           round(sum(order_amount), 2)
    FROM (SELECT *, trunc(order_ts, 'MONTH') AS order_month FROM {orders})
    GROUP BY CUBE (order_month, region, status)"""


def create_edge_case_orders_df(spark, num_orders, customer_id_expr):
    """Create synthetic orders with nulls in every generated column and one NaN amount."""

    def random_choice_expr(seed, *values):
        return f"array({', '.join(values)}, NULL)[pmod(hash(id, {seed}), {len(values) + 1})]"

    return spark.range(num_orders, numPartitions=3).selectExpr(
        f"{customer_id_expr} AS customer_id",
        random_choice_expr(
            1, "TIMESTAMP'2025-01-31 23:59:59Z'", "TIMESTAMP'2025-02-01 00:00:00Z'"
        )
        + " AS order_ts",
        random_choice_expr(2, "'FENLAND'", "'MOOR'", "''") + " AS region",
        random_choice_expr(3, "'PAID'", "'SHIPPED'") + " AS status",
        random_choice_expr(4, "1", "5") + " AS quantity",
        f"if(id = 7, double('NaN'), {random_choice_expr(5, '0.1d', '19.99d', '-3.07d')}) AS order_amount",
    )


@pytest.mark.parametrize("n_orders", [0, 1, 1_000])
def test_subtotals_match_cube_with_null_blank_and_skewed_customers_and_duplicate_rows(
    spark, n_orders
):
    customer_id_expr = "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'guest' ELSE string(id % 150) END"
    base_df = create_edge_case_orders_df(spark, n_orders, customer_id_expr)
    orders_df = base_df.union(base_df.filter("quantity = 5"))
    assert_same_rows(
        compute_revenue_subtotals(orders_df),
        spark.sql(REFERENCE_CUBE_SQL, orders=orders_df),
    )


def test_customers_are_not_shuffled_once_per_grain(spark, tmp_path):
    subtotals_df = compute_revenue_subtotals(
        create_edge_case_orders_df(spark, 10_000, "string(id)")
    )
    rows_shuffled, _ = count_rows_shuffled_and_written(
        spark, tmp_path, subtotals_df.collect
    )
    assert rows_shuffled < 2 * 10_000 + 1_000
