"""Bronze layer: lossless ingestion of JSON Lines order files into rows with lineage.

Bronze stores each field as its raw string. Inferring types here would let one file affect how another is
read: a single quantity of 2.5 would turn every 2 into 2.0. Type casting is left to Silver.

All files share one schema regardless of their fields: declared fields get columns, the rest go into OTHER_FIELDS,
and SHAPE records each value's JSON type. `operators.undeclared` resolves the merged types of the undeclared fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftgate.functions.casts import cast_string
from siftgate.functions.json_records import parse_json_fields
from siftgate.functions.sql import is_in, aliased, quoted
from siftgate.operators.json_lines import IS_BLANK_LINE, LINE_WITHOUT_BOM
from siftgate.schemas import (
    LINE_POSITION,
    MALFORMED_LINE,
    ORDER_COLUMNS,
    OTHER_FIELDS,
    RAW_TYPES,
    SHAPE,
    SOURCE_PATH,
)
from siftgate.sources.landing import build_lineage_columns, read_lines

SOURCE_SYSTEM = "retail_orders"

# Some writers emit these unquoted, but they are not valid JSON numbers.
_NON_FINITE_VALUES = ("NaN", "Infinity", "-Infinity")


def read_order_files(
    spark: SparkSession, folder: str, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Read the `*.json` deliveries in a folder as Bronze rows."""
    return parse_order_lines(read_lines(spark, folder), source_system)


def parse_order_lines(
    lines: DataFrame, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Parse each non-blank line into a Bronze row in a single pass, keeping its path and position if present."""
    return _build_bronze_rows(
        lines,
        parse_json_fields("line_text", ORDER_COLUMNS, OTHER_FIELDS, SHAPE),
        source_system,
    )


def parse_declared_order_fields(lines: DataFrame) -> DataFrame:
    """Like `parse_order_lines`, but parse only the declared fields, for analyses that don't write a Bronze table."""
    return _build_bronze_rows(
        lines, parse_json_fields("line_text", ORDER_COLUMNS), SOURCE_SYSTEM
    )


def parse_with_declared_schema(
    lines: DataFrame, declared_types: Mapping[str, str] = RAW_TYPES
) -> DataFrame:
    """Parse lines strictly against `declared_types`, except that string columns accept any value.

    A value with a mismatched type becomes null. Its line is kept in `rescued_line`, as is any line that isn't a
    JSON object, so that it can be reparsed with a corrected schema.
    """
    raw_exprs = {name: f"fields.{quoted(name)}" for name in declared_types}
    # These fields are parsed as raw JSON, so strings keep their quotes and cannot be mistaken for numbers.
    numeric_exprs = {
        name: f"if({is_in(raw_exprs[name], _NON_FINITE_VALUES)}, NULL, {cast_string(raw_exprs[name], data_type)})"
        for name, data_type in declared_types.items()
        if data_type != "string"
    }
    rescue_conditions = [
        "fields IS NULL",
        *(
            f"({quoted(name)} IS NULL AND {raw_exprs[name]} IS NOT NULL)"
            for name in numeric_exprs
        ),
    ]
    rescue_columns = aliased(
        rescued_line=f"if({' OR '.join(rescue_conditions)}, line_text, NULL)",
        _source_file="file_name",
    )
    return (
        _drop_blank_lines(lines)
        .withColumn(
            "fields",
            parse_json_fields(
                "line_text", list(declared_types), as_json=list(numeric_exprs)
            ),
        )
        .select("*", *aliased(**raw_exprs | numeric_exprs))
        .select(*map(quoted, declared_types), *rescue_columns)
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {IS_BLANK_LINE}").withColumn(
        "line_text", expr(LINE_WITHOUT_BOM)
    )


def _build_bronze_rows(
    lines: DataFrame, fields: Column, source_system: str
) -> DataFrame:
    malformed = aliased(**{MALFORMED_LINE: "if(fields IS NULL, line_text, NULL)"})
    optional_lineage = [
        column for column in (SOURCE_PATH, LINE_POSITION) if column in lines.columns
    ]
    records = _drop_blank_lines(lines).withColumn("fields", fields)
    return records.select(
        "fields.*",
        *malformed,
        *build_lineage_columns("file_name", source_system),
        *optional_lineage,
    )
