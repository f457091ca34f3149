"""Order source backed by a normalized relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.sql import aliased
from siftgate.operators.joins import (
    KEY_ROW_COUNT,
    ROWS_PER_SHARD,
    broadcast_if_small,
    salted_join,
)
from siftgate.operators.silver import cast_to_silver_schema
from siftgate.schemas import DUPLICATE_FLAG
from siftgate.sources.scratch import materialize


def convert_line_items_to_orders(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Convert each line item to a Silver order. Dangling foreign keys produce nulls for the quality gate to report.

    A single aggregation over two line item columns finds both duplicate ids and skewed order keys.
    """
    nation_regions = nation.join(
        region, nation.n_regionkey == region.r_regionkey
    ).selectExpr("n_nationkey AS c_nationkey", "r_name AS region")
    customers = customer.selectExpr("c_custkey AS customer_id", "c_nationkey")
    if (broadcast_nations := broadcast_if_small(nation_regions)) is not None:
        customers = customers.join(broadcast_nations, "c_nationkey", "left")
    else:
        customers = salted_join(
            customers, nation_regions.dropna(subset="c_nationkey"), ["c_nationkey"]
        )
    order_headers = salted_join(
        orders.selectExpr(
            "o_orderkey AS l_orderkey",
            "o_custkey AS customer_id",
            "o_orderdate AS order_ts",
        ),
        customers,
        ["customer_id"],
    )
    items = lineitem.select(
        "l_orderkey",
        *aliased(
            order_id="concat(l_orderkey, '-', l_linenumber)",
            product_id="l_partkey",
            quantity="try_cast(l_quantity AS int)",
            unit_price="try_divide(l_extendedprice, try_cast(l_quantity AS int))",
            discount_amount="l_extendedprice * l_discount",
            status="if(l_returnflag = 'R', 'RETURNED', 'SHIPPED')",
        ),
    )
    duplicate_or_skewed_keys = materialize(
        items.groupingSets([["l_orderkey"], ["order_id"]], "l_orderkey", "order_id")
        .agg(*aliased(is_id="grouping(order_id) = 0", _key_rows="count(*)"))
        .filter(f"{KEY_ROW_COUNT} > if(is_id, 1, {ROWS_PER_SHARD})")
    )
    duplicate_ids = duplicate_or_skewed_keys.filter("is_id").select(
        "order_id", KEY_ROW_COUNT, "is_id"
    )
    flagged_items = salted_join(items, duplicate_ids, ["order_id"])
    joined = salted_join(
        flagged_items,
        order_headers,
        ["l_orderkey"],
        counts=duplicate_or_skewed_keys.filter("NOT is_id"),
    )
    return cast_to_silver_schema(
        joined, keep=[f"is_id IS NOT NULL AS {DUPLICATE_FLAG}"]
    )
