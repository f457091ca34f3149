"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from siftgate.functions.sql import any_of, floor_div, literal

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the epoch-aligned bucket of width `seconds` that contains `timestamp`."""
    return floor_div(f"unix_seconds({timestamp})", seconds)


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({time_bucket(timestamp, SECONDS_PER_DAY)}))"


def utc_week(timestamp: str) -> str:
    """Truncate `timestamp` to the Monday of its UTC week."""
    return f"trunc({utc_date(timestamp)}, 'WEEK')"


def utc_month(timestamp: str) -> str:
    """Truncate `timestamp` to the first day of its UTC month."""
    return f"trunc({utc_date(timestamp)}, 'MONTH')"


def in_period(timestamp: str, start: datetime | None, end: datetime | None) -> str:
    """Check whether `timestamp` is in the half-open interval [`start`, `end`). None leaves that side unbounded."""
    bounds = [
        f"{timestamp} {operator} {literal(bound)}"
        for operator, bound in ((">=", start), ("<", end))
        if bound
    ]
    return " AND ".join(bounds) or "true"


def in_dates(day: str, iso_dates: Iterable[str]) -> str:
    date_literals = ", ".join(f"DATE{literal(iso_date)}" for iso_date in iso_dates)
    return f"({day} IN ({date_literals}))" if date_literals else "false"


def in_months_of(timestamp: str, iso_dates: Iterable[str]) -> str:
    """Check whether `timestamp` is in the month of any given date. Uses range predicates to allow row group pruning."""

    def utc_midnight(day: str) -> str:
        return f"timestamp_seconds(bigint(unix_date({day})) * {SECONDS_PER_DAY})"

    month_starts = sorted({f"DATE'{day[:-2]}01'" for day in iso_dates})
    return any_of(
        [
            f"{timestamp} >= {utc_midnight(day)} AND {timestamp} < {utc_midnight(f'add_months({day}, 1)')}"
            for day in month_starts
        ]
    )


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"
