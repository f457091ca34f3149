"""The Silver layer: standardize raw order events to a fixed, typed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from siftgate.functions.casts import lenient_cast
from siftgate.functions.sql import literal, quoted
from siftgate.operators.joins import flag_duplicates
from siftgate.schemas import (
    DUPLICATE_FLAG,
    OPTIONAL_LINEAGE,
    ORDER_FIELDS,
    SILVER_LINEAGE,
    Field,
)


def cast_to_silver_schema(
    raw_df: DataFrame,
    keep: Sequence[str] = SILVER_LINEAGE,
    fields: Sequence[Field] = ORDER_FIELDS,
) -> DataFrame:
    """Select `fields` cast to their Silver types, followed by the columns or expressions in `keep`.

    Unparseable values and columns missing from `raw_df` become null. Column name matching is exact and
    case-sensitive. No rows are dropped: the quality gate validates the nulls downstream.
    """
    source_types = {column.name: column.dataType for column in raw_df.schema}
    cast_exprs = [
        f"{_silver_cast_expr(field, source_types.get(field.name))} AS {quoted(field.name)}"
        for field in fields
    ]
    return raw_df.selectExpr(*cast_exprs, *keep)


def get_lineage_columns(bronze_df: DataFrame) -> list[str]:
    """Return the lineage columns to persist: the required ones, plus any optional ones present in `bronze_df`."""
    return [
        *SILVER_LINEAGE,
        *(column for column in OPTIONAL_LINEAGE if column in bronze_df.columns),
    ]


def flag_duplicate_ids(
    orders_df: DataFrame, group_cols: Sequence[str] = (), among: DataFrame | None = None
) -> DataFrame:
    """Flag every row whose order ID is duplicated within its `group_cols` group. See `flag_duplicates`."""
    return flag_duplicates(orders_df, [*group_cols, "order_id"], DUPLICATE_FLAG, among)


def standardize(
    bronze_df: DataFrame, keep: Sequence[str] = SILVER_LINEAGE
) -> DataFrame:
    """Convert Bronze order events to typed Silver rows with lineage columns and a duplicate ID flag."""
    return flag_duplicate_ids(cast_to_silver_schema(bronze_df, keep))


def _silver_cast_expr(field: Field, source_type: DataType | None) -> str:
    if source_type is None:
        value_expr = f"cast(NULL AS {field.silver_type})"
    else:
        value_expr = lenient_cast(quoted(field.name), source_type, field.silver_type)
    if field.upper_case:
        value_expr = f"upper({value_expr})"
    return (
        value_expr
        if field.default is None
        else f"coalesce({value_expr}, {literal(field.default)})"
    )
