"""Finding out which fields and types JSON lines hold, from the few shapes that they come down to."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from siftgate.functions.json_records import per_value, read_fields
from siftgate.functions.json_values import merged, new_decoder, shape_of, type_name
from siftgate.functions.sql import named
from siftgate.schemas import SHAPE

# File readers drop a byte order mark at the start of a file. Dropping it at the start of any line makes an archived
# line read like a delivered one, wherever its file was cut or joined.
UNMARKED_LINE = r"if(startswith(line_text, '\ufeff'), trim(LEADING '\ufeff' FROM line_text), line_text)"
IS_BLANK_LINE = (
    r"(if(startswith(line_text, '{'), false, line_text RLIKE r'^\ufeff*+[ \t]*+\z'))"
)

# A field with very many shapes, such as an object keyed by ids, is merged in this many parts first.
_SHAPE_PARTS = 256


def kind_of(shape: str) -> str:
    """One of null, boolean, integer, float, string, array and object; null for a field that is absent."""
    return f"""CASE left({shape}, 1) WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'
                                     WHEN '0' THEN if({shape} = '0', 'integer', 'float')
                                     WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' END"""


def count_shapes(rows: DataFrame, *by: str) -> DataFrame:
    """Count the `lines` of each shape, in Bronze rows or in rows of `line_text`. A stream keeps one row per line.

    `fields` maps each top-level name to the shape of its value. It is null unless the line is one JSON object.
    """

    @arrow_udf("map<string, string>")
    def members(shapes: pa.Array) -> pa.Array:
        distinct = shapes.dictionary_encode()
        records = map(new_decoder(), distinct.dictionary.to_pylist())
        pairs = [
            [(name, shape_of(value)) for name, value in record.items()]
            for record in records
        ]
        return pa.array(pairs, pa.map_(pa.string(), pa.string())).take(distinct.indices)

    if SHAPE not in rows.columns:
        lines = rows.select(*by, *named(line_text=UNMARKED_LINE))
        rows = lines.select(
            *by, read_fields("line_text", [], shape=SHAPE)[SHAPE].alias(SHAPE)
        )
    counted = (
        rows.withColumn("count", expr("1L"))
        if rows.isStreaming
        else rows.groupBy(*by, SHAPE).count()
    )
    return counted.select(
        *by, members.asNondeterministic()(SHAPE).alias("fields"), *named(lines="count")
    )


def field_shapes(rows: DataFrame, *by: str) -> DataFrame:
    """Partial counts of the `lines` in which a `field_name` has a value of some `shape`."""
    return count_shapes(rows, *by).selectExpr(
        *by, "explode(fields) AS (field_name, shape)", "lines"
    )


def field_types(rows: DataFrame, *by: str) -> DataFrame:
    """The merged schema of each group of lines: `column_name`, `actual_type` and the lines that have a value."""
    return merged_fields(rows, *by).selectExpr(
        *by, "field_name AS column_name", "type AS actual_type", "value_lines"
    )


def merged_fields(rows: DataFrame, *by: str) -> DataFrame:
    """Per group and `field_name`: the `shape` and `type` that hold all of its values, and its `value_lines`."""
    fields = field_shapes(rows, *by).select(
        "*",
        *named(
            value_lines="if(shape = 'null', 0, lines)",
            part=f"pmod(hash(shape), {_SHAPE_PARTS})",
        ),
    )
    totals = named(
        shapes="'[' || array_join(collect_set(shape), ',') || ']'",
        value_lines="sum(value_lines)",
    )
    for keys in ([*by, "field_name", "part"], [*by, "field_name"]):
        grouped = (
            fields.groupBy(*keys)
            .agg(*totals)
            .withColumn("merged", _merged_type("shapes"))
        )
        fields = grouped.select(*keys, "merged.*", "value_lines")
    return fields


def _merged_type(shapes: str) -> Column:
    def merge(values: list) -> tuple[str, str]:
        model = merged(values)
        return shape_of(model), type_name(model)

    return per_value(
        pa.struct({"shape": pa.string(), "type": pa.string()}), merge, shapes
    )
