"""The order schema: the fields that producers are expected to send and their Silver types."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A business field definition. Types are Spark type names; `default` replaces null in Silver."""

    name: str
    raw_type: str
    silver_type: str
    upper_case: bool = False
    default: float | str | None = None

    @property
    def required(self) -> bool:
        return self.default is None


ORDER_FIELDS = (
    Field("order_id", "string", "string"),
    Field("customer_id", "string", "string"),
    Field("order_ts", "string", "timestamp"),
    Field("region", "string", "string", upper_case=True),
    Field("product_id", "string", "string"),
    Field("quantity", "bigint", "int"),
    Field("unit_price", "double", "double"),
    Field("discount_amount", "double", "double", default=0.0),
    Field("status", "string", "string", upper_case=True),
)

ORDER_COLUMNS = tuple(field.name for field in ORDER_FIELDS)
REQUIRED_COLUMNS = tuple(field.name for field in ORDER_FIELDS if field.required)
RAW_TYPES = {field.name: field.raw_type for field in ORDER_FIELDS}
SILVER_TYPES = {field.name: field.silver_type for field in ORDER_FIELDS}

# JSON value types compatible with each declared type.
JSON_KINDS = {
    "string": ("string",),
    "bigint": ("integer",),
    "double": ("integer", "float"),
}

BRONZE_LINEAGE = ("_source_file", "_ingestion_ts", "_source_system")
SILVER_LINEAGE = ("_source_file", "_ingestion_ts")
DUPLICATE_FLAG = "is_duplicate_order_id"

# Optional lineage columns, propagated through all layers when present: the full source file path, the line position
# in that file, and the declared fields that were backfilled from renamed fields.
SOURCE_PATH = "_source_path"
LINE_POSITION = "_line_position"
FILLED_FIELDS = "_filled_fields"
OPTIONAL_LINEAGE = (SOURCE_PATH, LINE_POSITION, FILLED_FIELDS)

# Processing-time columns, which differ between runs on the same input.
CLOCK_COLUMNS = (
    "_ingestion_ts",
    "checked_at",
    "quarantined_at",
    "metric_date",
    "created_at",
)

# Bronze columns for data outside the declared schema: the raw text of an unparseable line, and a JSON
# object of undeclared fields.
MALFORMED_LINE = "_malformed_line"
OTHER_FIELDS = "_other_fields"

# Bronze stores values as strings. This column records each value's original JSON type, e.g. {"quantity":0}.
SHAPE = "_shape"
