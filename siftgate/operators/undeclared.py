"""Operators for fields outside the declared schema, which Bronze stores as one JSON object per row."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, from_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from siftgate.functions.json_records import (
    is_flat_json_object,
    map_json_values,
    parse_json_fields,
)
from siftgate.functions.json_values import (
    coerce_to_type,
    to_json_text,
    iter_leaves,
    new_decoder,
)
from siftgate.functions.sql import is_in, literal, aliased, quoted, struct_of
from siftgate.operators.joins import KEY_ROW_COUNT, salted_join
from siftgate.operators.json_lines import merge_field_schemas
from siftgate.operators.rules import Rule, reason_codes_expr
from siftgate.schemas import FILLED_FIELDS, ORDER_COLUMNS, OTHER_FIELDS

# Spark processes nested types recursively. Values nested deeper than this remain JSON text inside their column.
MAX_TYPED_DEPTH = 64

_LEAF_TYPES = ("bigint", "double", "boolean", "string")


def infer_undeclared_types(bronze: DataFrame) -> DataFrame:
    """Return each undeclared `field_name` with its `value_lines` and the `shape` and `type` that fit all its values."""
    return merge_field_schemas(bronze).filter(
        f"NOT {is_in('field_name', ORDER_COLUMNS)}"
    )


def with_undeclared_fields(bronze: DataFrame, field_types: DataFrame) -> DataFrame:
    """Add an `undeclared` struct containing each field from `infer_undeclared_types` in its merged type.

    The fields are nested because their names may collide with Bronze columns. Select `undeclared.*` to expand them.
    """
    decode = new_decoder()
    field_shapes = {
        field.field_name: decode(field.shape) for field in sorted(field_types.collect())
    }
    shape = coerce_to_type(field_shapes, field_shapes, MAX_TYPED_DEPTH)
    string_fields = (
        "|".join(re.escape(name) for name, value in shape.items() if type(value) is str)
        or "(?!)"
    )
    # Spark reformats numbers that it parses into string fields, so quote them first to preserve the original text.
    unquoted_number_pattern = literal(rf'("(?:{string_fields})":) ?+([-\d][^,}}]*+)')
    flat_json = expr(
        f"""regexp_replace({OTHER_FIELDS}, {unquoted_number_pattern}, '$1"$2"')"""
    )
    nested_json = map_json_values(
        pa.string(),
        lambda record: to_json_text(coerce_to_type(record, shape, MAX_TYPED_DEPTH)),
        f"if({is_flat_json_object(OTHER_FIELDS)}, NULL, {OTHER_FIELDS})",
    )
    return bronze.withColumn(
        "undeclared",
        from_json(coalesce(nested_json, flat_json), _infer_spark_type(shape)),
    )


def flatten_undeclared_values(
    bronze: DataFrame, field_types: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per leaf value of the fields in `field_types`, at any depth, with its record's `keep` columns.

    `value_path` is the leaf's JSON Pointer. Its type determines which of four value columns is set. Nulls are skipped.
    """
    types_with_counts = field_types.withColumnRenamed("value_lines", KEY_ROW_COUNT)
    typed = salted_join(
        _explode_undeclared_fields(bronze, keep),
        types_with_counts,
        ["field_name"],
        "inner",
    )
    is_simple = rf"{is_in('type', _LEAF_TYPES)} AND NOT contains(sent, '\\')"
    scalar_leaf = struct_of(
        path="''", leaf_type="type", text="""trim(BOTH '"' FROM sent)"""
    )
    leaves_type = pa.list_(
        pa.struct(dict.fromkeys(["path", "leaf_type", "text"], pa.string()))
    )
    leaves = map_json_values(
        leaves_type,
        lambda *decoded: list(iter_leaves(*decoded)),
        f"if({is_simple}, NULL, sent)",
        "shape",
    )
    value_exprs = {
        f"{dtype}_value": f"try_cast(if(leaf_type = '{dtype}', text, NULL) AS {dtype})"
        for dtype in _LEAF_TYPES
    }
    json_pointer = "'/' || replace(replace(field_name, '~', '~0'), '/', '~1') || path"
    return (
        typed.withColumn("parts", leaves)
        .selectExpr("*", f"inline(coalesce(parts, array({scalar_leaf})))")
        .select(
            *keep,
            "field_name",
            *aliased(field_type="type", value_path=json_pointer, **value_exprs),
        )
    )


def fill_from_renamed(bronze: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Fill null declared fields from the undeclared fields mapped to them, and list the filled ones in FILLED_FIELDS.

    If several fields map to the same target, the first non-null value is used.
    """
    validate_field_mapping(mapping)
    struct_ddl = ", ".join(f"f{position}: string" for position in range(len(mapping)))
    sources = {
        declared: ", ".join(
            f"fields.f{n}"
            for n, target in enumerate(mapping.values())
            if target == declared
        )
        for declared in mapping.values()
    }
    fill_rules = [
        Rule(name, f"{name} IS NULL AND coalesce({values}) IS NOT NULL")
        for name, values in sources.items()
    ]
    columns = {name: quoted(name) for name in bronze.columns} | {
        n: f"coalesce({n}, {s})" for n, s in sources.items()
    }
    if mapping:
        bronze = bronze.withColumn(
            "fields",
            parse_json_fields(OTHER_FIELDS, list(mapping)).cast(
                f"struct<{struct_ddl}>"
            ),
        )
    return bronze.select(
        *aliased(**columns, **{FILLED_FIELDS: reason_codes_expr(fill_rules)})
    )


def validate_field_mapping(mapping: Mapping[str, str]) -> None:
    if invalid := set(mapping.values()) - set(ORDER_COLUMNS) | set(mapping) & set(
        ORDER_COLUMNS
    ):
        raise ValueError(
            f"A mapping leads from undeclared to declared fields, unlike {', '.join(sorted(invalid))}."
        )


def _explode_undeclared_fields(bronze: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per non-null undeclared field, with its `field_name` and its JSON text in `sent`."""
    key_value_pattern = """r'"([^"]*+)": ?+("[^"]*+"|[^,}]++)'"""
    names, values = (
        f"regexp_extract_all(plain, {key_value_pattern}, {group})" for group in (1, 2)
    )
    decoded = map_json_values(
        pa.map_(pa.string(), pa.string()),
        lambda record: [(name, to_json_text(value)) for name, value in record.items()],
        f"if(size(array_distinct(names)) = size(names) AND names IS NOT NULL, NULL, {OTHER_FIELDS})",
    )
    return (
        bronze.filter(f"{OTHER_FIELDS} IS NOT NULL")
        .select(
            *keep,
            OTHER_FIELDS,
            *aliased(
                plain=f"if({is_flat_json_object(OTHER_FIELDS)}, {OTHER_FIELDS}, NULL)"
            ),
        )
        .select("*", *aliased(names=names))
        .withColumn("decoded", decoded)
        .selectExpr(
            *keep,
            f"explode(coalesce(decoded, map_from_arrays(names, {values}))) AS (field_name, sent)",
        )
        .filter("sent <> 'null'")
    )


def _infer_spark_type(shape: Any) -> DataType:
    if type(shape) is dict:
        return StructType(
            [StructField(name, _infer_spark_type(item)) for name, item in shape.items()]
        )
    if type(shape) is list:
        return ArrayType(_infer_spark_type(shape[0]))
    return {bytes: LongType, bytearray: DoubleType, bool: BooleanType}.get(
        type(shape), StringType
    )()
