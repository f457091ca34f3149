"""Gold aggregates for taxi trips, a source with a different schema that uses the same kind of quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date
from siftgate.functions.sql import aliased
from siftgate.operators.rules import IS_PASSED


def aggregate_daily_trips(validated: DataFrame) -> DataFrame:
    """Compute checked and approved trip counts, revenue and pass rate per UTC day and pickup zone."""
    return validated.groupBy(
        *aliased(trip_date=utc_date("pickup_ts")), "pickup_zone"
    ).agg(
        *aliased(
            records_checked="count(*)",
            trip_count=f"count_if({IS_PASSED})",
            warned_trips=f"count_if({IS_PASSED} AND size(warning_codes) > 0)",
            pass_rate=f"count_if({IS_PASSED}) / count(*)",
            gross_revenue=f"coalesce(round(sum(if({IS_PASSED}, total_amount, NULL)), 2), 0)",
        )
    )
