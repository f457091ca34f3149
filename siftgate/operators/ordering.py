"""Running totals and row numbers over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate.functions.sql import aliased
from siftgate.operators.joins import null_safe_join


def add_running_total(
    df: DataFrame,
    value_expr: str,
    group_cols: Sequence[str],
    order_by: str,
    bucket_expr: str,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value_expr` per group in `order_by` order, and `group_total`.

    `bucket_expr` splits a group into buckets of bounded size and must be non-decreasing in `order_by` order. Rows are
    sorted only within their bucket; offsets from the other buckets are joined from a table with one row per bucket.
    """
    bucketed_df = df.select("*", *aliased(_bucket=bucket_expr))
    bucket_keys = [*group_cols, "_bucket"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*aliased(_total=f"sum({value_expr})"))
        .selectExpr(
            *bucket_keys,
            f"sum(_total) OVER ({partition_clause} ORDER BY _bucket) - _total AS _offset",
            f"sum(_total) OVER ({partition_clause}) AS group_total",
        )
    )
    bucket_running_total = f"sum({value_expr}) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return null_safe_join(
        bucketed_df.select("*", *aliased(_within=bucket_running_total)),
        offsets_df,
        bucket_keys,
    ).selectExpr(
        "* EXCEPT (_bucket, _within, _offset)", "_offset + _within AS running_total"
    )


def add_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: str,
    bucket_expr: str,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`. See `add_running_total` for `bucket_expr`."""
    return add_running_total(df, "1", group_cols, order_by, bucket_expr).selectExpr(
        "* EXCEPT (running_total, group_total)", f"running_total AS {output_col}"
    )
