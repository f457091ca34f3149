"""Safe casts that return null for invalid input instead of failing the job.

Strings are validated against a regex first, because Spark's built-in casts accept formats that producers are not
allowed to send: `10:30` as a time on the current date, `123456` as a year, `7d` as a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DECIMAL = (
    r"^\s*(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*\z"
)

_YEAR = r"(?!0000)\d{4}"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
# Fast path: nearly all timestamps match one of these two formats, which need no regex extraction.
_TIMESTAMP_WITH_ZONE = rf"^{_YEAR}-\d\d-\d\d{_TIME}(?:{_ZONE})\z"
_TIMESTAMP_WITHOUT_ZONE = rf"^{_YEAR}-\d\d-\d\d(?:{_TIME})?\z"
# Group 1 is the local date-time, possibly truncated; group 2 is the UTC offset, which is only valid after a time.
_PARTIAL_TIMESTAMP = rf"^\s*({_YEAR}(?:-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?|(?:-\d\d){{0,2}}(?=\s*\z)))({_ZONE})?\s*\z"
_START_OF_YEAR = "0000-01-01T00:00:00"

_SLASHED_TIMESTAMP = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?):(\d\d)\z"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 date or date-time. Missing components default to the start of the period, the zone to UTC."""

    def pad_timestamp(local: str, zone: str = "'Z'") -> str:
        return (
            f"concat({local}, substr('{_START_OF_YEAR}', length({local}) + 1), {zone})"
        )

    local, zone = (
        f"regexp_extract({text}, r'{_PARTIAL_TIMESTAMP}', {group})" for group in (1, 2)
    )
    zone_or_utc = f"if({zone} = '', 'Z', {zone})"
    return f"""try_cast(CASE WHEN {text} RLIKE r'{_TIMESTAMP_WITH_ZONE}' THEN {text}
                             WHEN {text} RLIKE r'{_TIMESTAMP_WITHOUT_ZONE}' THEN {pad_timestamp(text)}
                             WHEN {text} RLIKE r'{_PARTIAL_TIMESTAMP}' THEN {pad_timestamp(local, zone_or_utc)}
                        END AS timestamp)"""


def parse_slashed_timestamp(text: str, day_first: bool = False) -> str:
    """Parse a UTC timestamp formatted like `3/14/2025 9:05`, or like `14/3/2025 9:05` if `day_first` is set."""
    month_and_day = "$2-$1" if day_first else "$1-$2"
    iso_text = f"regexp_replace({text}, r'{_SLASHED_TIMESTAMP}', '$3-{month_and_day}T$4:$5:00Z')"
    return f"try_cast(if({text} RLIKE r'{_SLASHED_TIMESTAMP}', {iso_text}, NULL) AS timestamp)"


def cast_string(text: str, target_type: str) -> str:
    """Cast a string to the Spark type `target_type`, ignoring surrounding whitespace."""
    if target_type == "timestamp":
        return parse_timestamp(text)
    pattern = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}.get(target_type)
    validated = f"if({text} RLIKE r'{pattern}', {text}, NULL)" if pattern else text
    return f"try_cast({validated} AS {target_type})"


def lenient_cast(value: str, source_type: DataType, target_type: str) -> str:
    """Cast a value from `source_type` to the Spark type `target_type`, returning null if it cannot be converted."""
    if source_type.simpleString() == target_type:
        return value
    if isinstance(source_type, StringType):
        return cast_string(value, target_type)
    if target_type == "timestamp" and isinstance(
        source_type, (DateType, TimestampNTZType)
    ):
        since_epoch = (
            f"cast({value} AS timestamp_ntz) - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
        )
        return f"timestamp_seconds(cast({since_epoch} AS decimal(18, 6)))"
    castable = (
        target_type == "string"
        or isinstance(source_type, (NumericType, TimestampType))
        or (isinstance(source_type, BooleanType) and target_type != "timestamp")
    )
    return f"try_cast({value if castable else 'NULL'} AS {target_type})"
