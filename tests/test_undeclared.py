from __future__ import annotations

import pytest

from siftgate.operators.undeclared import (
    fill_from_renamed,
    infer_undeclared_types,
    flatten_undeclared_values,
    with_undeclared_fields,
)
from siftgate.sources.order_files import parse_order_lines
from siftgate.sources.scratch import materialize
from tests.building import ARCHIVE_SCHEMA, make_archive_rows, line, table
from tests.comparing import assert_same_rows


def create_bronze_df(spark, lines):
    return materialize(
        parse_order_lines(
            table(spark, make_archive_rows({"a.json": lines}), ARCHIVE_SCHEMA)
        )
    )


def test_undeclared_fields_become_columns_with_merged_types(spark):
    lines = [
        '{"order_id":"A","n":1,"m":1.50}',
        line("B", n=0.5, m=[1], ship={"days": [2], "Days": "x"}),
        line("C"),
    ]
    bronze_df = create_bronze_df(spark, lines)
    typed_df = with_undeclared_fields(
        bronze_df, infer_undeclared_types(bronze_df)
    ).select("order_id", "undeclared.*")
    assert typed_df.dtypes[1:] == [
        ("m", "string"),
        ("n", "double"),
        ("ship", "struct<Days:string,days:array<bigint>>"),
    ]
    assert sorted(typed_df.collect()) == [
        ("A", "1.50", 1.0, None),
        ("B", "[1]", 0.5, ("x", [2])),
        ("C", None, None, None),
    ]


def test_values_are_flattened_at_any_nesting_depth(spark):
    bronze_df = create_bronze_df(
        spark, ['{"n":1,"deep":' + "[" * 3000 + "7" + "]" * 3000 + "}"]
    )
    types_df = materialize(infer_undeclared_types(bronze_df))
    flattened_df = flatten_undeclared_values(bronze_df, types_df, keep=[]).select(
        "field_type", "value_path", "bigint_value"
    )
    expected_nested_row = (
        "array<" * 3000 + "bigint" + ">" * 3000,
        "/deep" + "/0" * 3000,
        7,
    )
    assert_same_rows(flattened_df, [("bigint", "/n", 1), expected_nested_row])
    innermost_df = with_undeclared_fields(bronze_df, types_df).selectExpr(
        "undeclared.n", "undeclared.deep" + "[0]" * 63
    )
    assert innermost_df.first() == (1, "[" * 2937 + "7" + "]" * 2937)


def test_null_column_is_filled_from_first_non_null_mapped_field(spark):
    bronze_df = create_bronze_df(
        spark,
        [
            line("A", region=None, **{"sales area": "x", "Zone": "y"}),
            line("B", zone="z"),
        ],
    )
    filled_df = fill_from_renamed(
        bronze_df, {"zone": "region", "Zone": "region", "sales area": "region"}
    )
    assert_same_rows(
        filled_df.select("region", "_filled_fields"),
        [("y", ["region"]), ("Fenland", [])],
    )
    with pytest.raises(ValueError, match="colour, region"):
        fill_from_renamed(bronze_df, {"region": "status", "color": "colour"})
