"""Helpers for input tables stored as `<folder>/<name>.parquet` and for small in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_dataset_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_dataset_path(folder, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Using Arrow embeds them in the plan, so no Spark job is needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
