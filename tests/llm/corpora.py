"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, text string")


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal value "extra" for each of the space-separated `column_names`."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds have no long passages in common."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
