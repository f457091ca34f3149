"""Daily row count forecasts per producer, used to detect unusually small or large deliveries."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date
from siftgate.functions.sql import floor_div, literal, aliased

LEVEL_WEEKS = 5
MEAN_WEIGHT = 0.05


def forecast_daily_rows(
    orders_df: DataFrame, train_from: date, train_to: date, horizon_days: int = 28
) -> DataFrame:
    """Return actual and expected row counts per producer and order date for the `horizon_days` after `train_to`.

    Weekly totals follow a linear trend and are split by day-of-week seasonality. The slope is a median over all weeks
    and the level a median over the last `LEVEL_WEEKS`, so the trend is robust to sales or outages in the training data.
    Weeks are counted back from `train_to`; a partial first week is scaled up using its weekdays' shares.
    The forecast is shrunk slightly toward the weekday's training mean, so a paused producer is not forecast at zero.
    After the first aggregation, each producer has one row per calendar day.
    """
    n_days = (train_to - train_from).days + 1
    if n_days < 7:
        raise ValueError("The forecast needs at least seven training dates.")
    forecast_end = train_to + timedelta(horizon_days)
    # As a filter, this predicate would be pushed below the aggregation and parse every timestamp a second time.
    in_range = f"order_date BETWEEN {literal(train_from)} AND {literal(forecast_end)}"
    daily_df = (
        orders_df.groupBy("_source_system", *aliased(order_date=utc_date("order_ts")))
        .agg(*aliased(actual_rows="count(*)"))
        .groupBy("_source_system")
        .agg(
            *aliased(
                counts=f"map_from_entries(collect_list(if({in_range}, struct(order_date, actual_rows), NULL)))"
            )
        )
        .filter(f"array_min(map_keys(counts)) <= {literal(train_to)}")
        .selectExpr(
            "*",
            f"explode(sequence({literal(train_from)}, {literal(forecast_end)})) AS order_date",
        )
        .selectExpr(
            "_source_system",
            "order_date",
            "coalesce(counts[order_date], 0) AS actual_rows",
            f"{floor_div(f'datediff({literal(train_to)}, order_date)', 7)} AS weeks_ago",
        )
    )
    by_producer = "PARTITION BY _source_system"
    lag_weeks = max(math.ceil(n_days / 7) // 2, 1)
    trend = "greatest((level - slope * weeks_ago) * weekday_share, 0)"
    derived_columns = {
        "known_rows": "if(weeks_ago >= 0, actual_rows, NULL)",
        "weekday_mean": f"avg(known_rows) OVER ({by_producer}, weekday(order_date))",
        "weekday_share": f"weekday_mean / sum(if(weeks_ago = 0, weekday_mean, 0)) OVER ({by_producer})",
        "week_share": f"sum(weekday_share) OVER ({by_producer}, weeks_ago)",
        "week_rows": f"try_divide(sum(known_rows) OVER ({by_producer}, weeks_ago), week_share)",
        "growth": f"(week_rows - lag(week_rows, {7 * lag_weeks}) OVER ({by_producer} ORDER BY order_date)) / {lag_weeks}",
        "slope": f"coalesce(median(growth) OVER ({by_producer}), 0)",
        "level": f"median(if(weeks_ago < {LEVEL_WEEKS}, week_rows + slope * weeks_ago, NULL)) OVER ({by_producer})",
        "expected_rows": f"(1 - {MEAN_WEIGHT}D) * {trend} + {MEAN_WEIGHT}D * weekday_mean",
    }
    for name, expression in derived_columns.items():
        daily_df = daily_df.selectExpr("*", f"{expression} AS {name}")
    return daily_df.filter("weeks_ago < 0").selectExpr(
        "_source_system",
        "order_date",
        "actual_rows",
        "expected_rows",
        "actual_rows - expected_rows AS deviation",
    )
