"""Reconciliation checks across the layers of a run. Each total is computed independently from its own table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.money import sum_money, sum_money_or_zero
from siftgate.functions.sql import literal, aliased, explode_structs, struct_of
from siftgate.operators.rules import IS_PASSED


def compute_table_totals(
    table_dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return one row per table: its name in the `label` column, its `row_count`, and its total `amount`, if any."""
    total_dfs = []
    for name, df in table_dfs.items():
        amount_col = next(
            (
                column
                for column in ("order_amount", "gross_revenue")
                if column in df.columns
            ),
            None,
        )
        amount_expr = sum_money(amount_col) if amount_col else "double(NULL)"
        total_dfs.append(
            df.selectExpr(
                f"{literal(name)} AS {label}",
                "count(*) AS row_count",
                f"{amount_expr} AS amount",
            )
        )
    return reduce(DataFrame.union, total_dfs)


def reconcile_row_counts(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    approved_df: DataFrame,
    quarantine_df: DataFrame,
) -> DataFrame:
    """Count each source file's rows in every layer and report whether the counts balance."""
    layers = {
        "bronze_rows": bronze_df,
        "silver_rows": silver_df,
        "valid_rows": approved_df,
        "quarantined_rows": quarantine_df,
    }
    tagged_dfs = (
        df.selectExpr("_source_file", f"{index} AS layer")
        for index, df in enumerate(layers.values())
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("_source_file")
        .agg(
            *aliased(
                **{
                    name: f"count_if(layer = {index})"
                    for index, name in enumerate(layers)
                }
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(valid_rows, bronze_rows), 1) AS pass_rate",
            "bronze_rows = silver_rows AND silver_rows = valid_rows + quarantined_rows AS balanced",
        )
    )


def reconcile_gold(
    approved_df: DataFrame, daily_df: DataFrame, regional_df: DataFrame
) -> DataFrame:
    """Return totals for the approved orders and both Gold tables, with `order_gap` relative to the approved count.

    Evaluating the result raises an error if `approved_df` contains a row that did not pass validation.
    """
    checked_order_count = f"if({IS_PASSED}, 1, raise_error('A failed order is among the approved orders.'))"
    dataset_specs = {
        tables.APPROVED: (approved_df, checked_order_count, "quantity", "order_amount"),
        tables.GOLD_DAILY: (daily_df, "order_count", "NULL", "gross_revenue"),
        tables.GOLD_REGION: (regional_df, "order_count", "units_sold", "gross_revenue"),
    }
    tagged_dfs, total_exprs = [], {}
    for name, (df, orders_expr, units_expr, revenue_expr) in dataset_specs.items():
        tagged_dfs.append(
            df.select(
                *aliased(
                    dataset=literal(name),
                    orders=orders_expr,
                    units=units_expr,
                    revenue=revenue_expr,
                )
            )
        )
        dataset_filter = f"dataset = '{name}'"
        total_exprs[name] = struct_of(
            dataset=literal(name),
            order_count=f"coalesce(sum(if({dataset_filter}, orders, 0)), 0)",
            units_sold=(
                "bigint(NULL)"
                if units_expr == "NULL"
                else f"coalesce(sum(if({dataset_filter}, units, 0)), 0)"
            ),
            gross_revenue=sum_money_or_zero("revenue", dataset_filter),
        )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .agg(*aliased(**total_exprs))
        .select(
            explode_structs(total_exprs),
            *aliased(approved_orders=f"{tables.APPROVED}.order_count"),
        )
        .selectExpr(
            "* EXCEPT (approved_orders)", "order_count - approved_orders AS order_gap"
        )
    )
