"""Helpers for running Arrow UDFs over text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words and code points use many times the memory of the raw text, so batches are processed in slices of this size.
SLICE_BYTES = 2**20


def sanitize_text(text: str | Column = "text") -> Column:
    """Convert `text` to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_batch_udf(
    result_type: str,
    func_factory: Callable[[], Callable[..., Sequence]],
    text: str | Column = "text",
    *extra_cols: str | Column,
) -> Column:
    """Compute a column of `result_type` from `text` with an Arrow UDF.

    `func_factory` is called once per task. The function it returns receives a slice of `text` and of each of the
    `extra_cols` as Arrow arrays, and returns one value per row.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield map_slices(func, arrow_type, columns, slice_by_bytes(columns[0]))

    # Mark as nondeterministic so that a downstream filter on the result is not pushed down, evaluating the UDF twice.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def apply_text_udf(
    result_type: str,
    func_factory: Callable[[], Callable[[str], object]],
    text: str | Column = "text",
) -> Column:
    """Like `apply_batch_udf`, but for a function that processes one text at a time."""

    def make_batch_func() -> Callable[[pa.Array], list]:
        func = func_factory()
        return lambda texts: [func(text) for text in texts.to_pylist()]

    return apply_batch_udf(result_type, make_batch_func, text)


def map_slices(
    func: Callable[..., Sequence],
    result_type: pa.DataType,
    columns: Sequence[pa.Array],
    slices: Sequence[slice],
) -> pa.Array:
    """Apply `func` to each slice of `columns` and concatenate the results."""
    return pa.concat_arrays(
        [
            pa.array(func(*(column[row_slice] for column in columns)), result_type)
            for row_slice in slices
        ]
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split `texts` into contiguous slices of about `size` bytes, excluding the first text of each slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), size)


def slice_by_weight(weights: np.ndarray, size: int) -> list[slice]:
    """Split items into contiguous slices with a total weight below `size`, excluding the first item of each slice."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
