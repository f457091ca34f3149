"""Detect schema drift by comparing the actual columns with the expected schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftgate.functions.sql import (
    array_of,
    is_in,
    literal,
    aliased,
    explode_structs,
    struct_of,
)
from siftgate.operators.json_lines import (
    count_shapes,
    infer_field_types,
    json_kind_expr,
)
from siftgate.schemas import DUPLICATE_FLAG, JSON_KINDS, RAW_TYPES, SHAPE, SILVER_TYPES
from siftgate.sources.datasets import create_local_dataframe


def check_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return one check per column: missing (FAIL), extra (WARN), matching type (PASS) or mismatched type (FAIL).

    Bronze rows from JSON files are checked against their source fields and types, which requires a scan of their
    shapes. For any other table, no rows are read.
    """
    is_json_source = SHAPE in df.columns
    actual_types = dict.fromkeys(expected_types) | (
        {} if is_json_source else dict(df.dtypes)
    )
    columns_df = create_local_dataframe(
        df.sparkSession,
        sorted(actual_types.items()),
        "column_name string, actual_type string",
    )
    if is_json_source:
        inferred_df = infer_field_types(df).drop("value_lines")
        columns_df = (
            columns_df.union(inferred_df)
            .groupBy("column_name")
            .agg(*aliased(actual_type="max(actual_type)"))
        )
    return _build_schema_check_results(columns_df, expected_types)


def check_layer_schemas(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Check the schemas of a run's source data (layer `raw`) and Silver output (layer `silver`)."""
    return (
        check_schema(bronze_df, RAW_TYPES)
        .selectExpr("'raw' AS layer", "*")
        .union(check_schema(silver_df, SILVER_TYPES).selectExpr("'silver'", "*"))
        .selectExpr("*", "current_timestamp() AS checked_at")
    )


def detect_schema_drift_by_file(
    lines_df: DataFrame, expected_types: Mapping[str, str] = RAW_TYPES
) -> DataFrame:
    """Return per-file schema failures and warnings, which a schema merged across all files would hide."""
    expected_columns_df = (
        lines_df.select("file_name")
        .distinct()
        .selectExpr(
            "file_name",
            f"explode({array_of(map(literal, expected_types))})",
            "NULL",
            "0",
        )
    )
    columns_df = (
        infer_field_types(lines_df, "file_name")
        .union(expected_columns_df)
        .groupBy("file_name", "column_name")
        .agg(*aliased(actual_type="max(actual_type)", value_lines="sum(value_lines)"))
    )
    return (
        _build_schema_check_results(
            columns_df, expected_types, "file_name", "value_lines"
        )
        .filter("status <> 'PASS'")
        .selectExpr("file_name", "* EXCEPT (file_name)")
    )


def count_schema_violations(
    lines_df: DataFrame, *group_cols: str, expected_types: Mapping[str, str] = RAW_TYPES
) -> DataFrame:
    """Return partial counts of the `lines` that violate the expected schema, by `field_name` and `alert_type`."""
    expected_field_checks = []
    for name, type_name in expected_types.items():
        is_compatible = is_in(
            json_kind_expr(f"fields[{literal(name)}]"), ("null", *JSON_KINDS[type_name])
        )
        alert_type = f"""CASE WHEN NOT map_contains_key(fields, {literal(name)}) THEN 'MISSING_FIELD'
                              WHEN NOT {is_compatible} THEN 'WRONG_TYPE' END"""
        expected_field_checks.append(
            struct_of(field_name=literal(name), alert_type=alert_type)
        )
    extra_fields = (
        f"array_except(map_keys(fields), {array_of(map(literal, expected_types))})"
    )
    extra_field_check = struct_of(
        field_name="name", alert_type="if(startswith(name, '_'), NULL, 'EXTRA_FIELD')"
    )
    checks = f"concat({array_of(expected_field_checks)}, transform({extra_fields}, name -> {extra_field_check}))"
    return (
        count_shapes(lines_df, *group_cols)
        .selectExpr(*group_cols, f"inline({checks})", "lines")
        .filter("alert_type IS NOT NULL")
    )


def detect_renamed_fields(
    lines_df: DataFrame,
    expected_types: Mapping[str, str] = RAW_TYPES,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Find extra fields that are likely renames of expected fields.

    An extra field matches an expected field in a line if the expected field is missing and the value has a compatible
    JSON kind. `confidence` is the fraction of the extra field's non-null values that match.
    """
    candidate_structs = (
        struct_of(
            declared_field=literal(name),
            stands_in=f"NOT map_contains_key(fields, {literal(name)}) AND {is_in('kind', JSON_KINDS[type_name])}",
        )
        for name, type_name in expected_types.items()
    )
    return (
        count_shapes(lines_df, "file_name")
        .selectExpr("*", "explode(fields) AS (sent_field, shape)")
        .filter(f"NOT {is_in('sent_field', expected_types)} AND shape <> 'null'")
        .select("*", *aliased(kind=json_kind_expr("shape")))
        .select("file_name", "lines", "sent_field", explode_structs(candidate_structs))
        .groupBy("declared_field", "sent_field")
        .agg(
            *aliased(
                value_lines="sum(lines)",
                stand_in_lines="sum(if(stands_in, lines, 0))",
                file_count="count(DISTINCT if(stands_in, file_name, NULL))",
            )
        )
        .selectExpr("*", "stand_in_lines / value_lines AS confidence")
        .filter(f"confidence >= {literal(min_confidence)}")
    )


def _build_schema_check_results(
    columns_df: DataFrame, expected_types: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Build check results from rows of `column_name` and `actual_type`, which is null for a missing column.

    Columns that start with an underscore, and the duplicate flag, are metadata and are never reported as extra.
    """
    map_entries = ", ".join(
        f"{literal(name)}, {literal(type_name)}"
        for name, type_name in expected_types.items()
    )
    return (
        columns_df.selectExpr(
            "*",
            f"cast(map({map_entries}) AS map<string, string>)[column_name] AS expected_type",
        )
        .filter(
            f"expected_type IS NOT NULL OR NOT (startswith(column_name, '_') OR column_name = '{DUPLICATE_FLAG}')"
        )
        .selectExpr(
            "column_name",
            """CASE WHEN actual_type IS NULL THEN 'schema_missing_column'
                    WHEN expected_type IS NULL THEN 'schema_extra_column'
                    ELSE 'schema_type_match' END AS check_type""",
            """CASE WHEN expected_type IS NULL THEN 'WARN'
                    WHEN actual_type = expected_type THEN 'PASS'
                    ELSE 'FAIL' END AS status""",
            "actual_type",
            "expected_type",
            *passthrough_cols,
        )
    )
