from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from siftgate.operators.json_lines import infer_field_types
from siftgate.operators.schema_checks import check_schema
from siftgate.queries.audits import schema_drift_by_file
from siftgate.queries.layers import schema_drift_checks
from siftgate.schemas import DUPLICATE_FLAG, RAW_TYPES, SILVER_TYPES
from tests.building import ARCHIVE_SCHEMA, make_archive_rows, table
from tests.comparing import assert_same_rows
from tests.odd_tables import make_edge_case_feed, write_tables


def infer_merged_type(values: list) -> str:
    values = [value for value in values if value is not None]
    value_types = frozenset(map(type, values))
    if value_types == {list}:
        return (
            f"array<{infer_merged_type([item for value in values for item in value])}>"
        )
    if value_types == {dict}:
        names = sorted({name for value in values for name in value})
        return f"struct<{','.join(f'{name}:{infer_merged_type([value.get(name) for value in values])}' for name in names)}>"
    if value_types and value_types <= {int, float}:
        return "double" if float in value_types else "bigint"
    return "boolean" if value_types == {bool} else "string"


def reference_schema_checks(lines: list[str]) -> list[tuple]:
    values_by_field = defaultdict(list)
    for line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        for name, value in record.items() if isinstance(record, dict) else ():
            values_by_field[name].append(value)
    checks = [
        (name, "schema_missing_column", "FAIL", None, RAW_TYPES[name], 0)
        for name in RAW_TYPES - values_by_field.keys()
    ]
    for name, values in values_by_field.items():
        actual_type = infer_merged_type(values)
        expected_type = RAW_TYPES.get(name)
        non_null_count = len(values) - values.count(None)
        if expected_type:
            status = "PASS" if actual_type == expected_type else "FAIL"
            checks.append(
                (
                    name,
                    "schema_type_match",
                    status,
                    actual_type,
                    expected_type,
                    non_null_count,
                )
            )
        elif not name.startswith("_") and name != DUPLICATE_FLAG:
            checks.append(
                (name, "schema_extra_column", "WARN", actual_type, None, non_null_count)
            )
    return checks


@pytest.fixture(params=["ordinary", "odd"])
def feed_folder(request, data_root, tmp_path) -> str:
    sample_dir = f"{data_root}/sf0.01"
    return (
        sample_dir
        if request.param == "ordinary"
        else write_tables({"order_feed": make_edge_case_feed()}, tmp_path, sample_dir)
    )


def test_merged_schema_checks_match_reference_implementation(spark, feed_folder):
    lines = pq.read_table(f"{feed_folder}/order_feed.parquet")["line_text"].to_pylist()
    raw_checks = [("raw", *check[:-1]) for check in reference_schema_checks(lines)]
    silver_checks = [
        ("silver", name, "schema_type_match", "PASS", dtype, dtype)
        for name, dtype in SILVER_TYPES.items()
    ]
    assert_same_rows(
        schema_drift_checks(spark, feed_folder), raw_checks + silver_checks
    )


def test_per_file_schema_checks_match_reference_implementation(spark, feed_folder):
    lines_by_file = defaultdict(list)
    for row in pq.read_table(f"{feed_folder}/order_feed.parquet").to_pylist():
        lines_by_file[row["file_name"]].append(row["line_text"])
    expected = [
        (name, *check)
        for name in lines_by_file
        for check in reference_schema_checks(lines_by_file[name])
        if check[2] != "PASS"
    ]
    assert_same_rows(schema_drift_by_file(spark, feed_folder), expected)


def test_nested_types_are_merged_at_every_level(spark):
    cases = {
        "numbers": [1, 2.0, None],
        "mixed": [1, True],
        "arrays": [[], [[1], [0.5]], None],
        "array_or_object": [[1], {"a": 1}],
        "objects": [{"b": 1, "B": "x"}, {"a b`": [{"c": None}], "b": "x", "BIGINT": 1}],
        "hollow": [{}],
    }
    lines = [
        json.dumps({name: value}) for name, values in cases.items() for value in values
    ]
    inferred_df = infer_field_types(
        table(spark, make_archive_rows({"a.json": lines}), ARCHIVE_SCHEMA)
    ).drop("value_lines")
    assert_same_rows(
        inferred_df,
        [(name, infer_merged_type(values)) for name, values in cases.items()],
    )


def test_check_schema_requires_exact_names_and_types(spark):
    df = spark.sql(
        f"SELECT 1 AS fits, 1 AS retyped, 1 AS Renamed, 1 AS _lineage, true AS {DUPLICATE_FLAG}"
    )
    assert_same_rows(
        check_schema(df, {"fits": "int", "retyped": "bigint", "renamed": "int"}),
        [
            ("fits", "schema_type_match", "PASS", "int", "int"),
            ("retyped", "schema_type_match", "FAIL", "int", "bigint"),
            ("renamed", "schema_missing_column", "FAIL", None, "int"),
            ("Renamed", "schema_extra_column", "WARN", "int", None),
        ],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_nested_field_names_are_case_sensitive_regardless_of_line_order(spark, order):
    lines_df = table(
        spark,
        make_archive_rows({"a.json": ['{"m":{"a":1}}', '{"m":{"A":2}}'][::order]}),
        ARCHIVE_SCHEMA,
    )
    assert_same_rows(
        infer_field_types(lines_df), [("m", "struct<A:bigint,a:bigint>", 2)]
    )
