"""Streaming data quality monitors.

These aggregations intentionally have no watermark. Orders dated 2099 do arrive, and they would advance the watermark
so far that all subsequent rows are dropped as late. State stays small: a few counters per producer and day, or per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from siftgate import tables
from siftgate.functions.dates import utc_date
from siftgate.functions.sql import aliased
from siftgate.operators.gate import ROW_RULES, apply_row_level_gate
from siftgate.operators.rules import IS_FAILED, count_per_code_expr
from siftgate.operators.schema_checks import count_schema_violations
from siftgate.schemas import BRONZE_LINEAGE
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher


def start_quality_windows(
    events: DataFrame,
    warehouse: CatalogWarehouse,
    launcher: StreamLauncher,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert each producer's pass rate over sliding windows of order time, falling back to ingestion time if null."""
    window_metrics_df = (
        apply_row_level_gate(events, keep=BRONZE_LINEAGE)
        .select(
            "_source_system",
            *aliased(event_time="coalesce(order_ts, _ingestion_ts)", failed=IS_FAILED),
        )
        .groupBy("_source_system", window("event_time", length, slide))
        .agg(*aliased(records_checked="count(*)", failure_count="count_if(failed)"))
        .selectExpr(
            "_source_system",
            "window.start AS window_start",
            "records_checked",
            "failure_count",
            "(records_checked - failure_count) / records_checked AS pass_rate",
            f"year({utc_date('window.start')}) AS window_year",
        )
    )

    def upsert_windows(batch_df: DataFrame) -> None:
        warehouse.upsert(
            tables.QUALITY_WINDOWS,
            batch_df,
            ["_source_system", "window_start"],
            ["window_year"],
        )

    return launcher.for_each_result(
        "quality_windows", window_metrics_df, "update", upsert_windows
    )


def start_incidents(
    events: DataFrame,
    warehouse: CatalogWarehouse,
    launcher: StreamLauncher,
    min_failures: int = 2,
    rate_denominator: int = 5,
) -> StreamingQuery:
    """Track incidents: consecutive days on which a reason code affected at least 1/`rate_denominator` of a producer's rows.

    A late row can extend, merge, split or cancel incidents, so they are recomputed from the daily counts on each batch.
    """
    daily_counts_df = (
        apply_row_level_gate(events, keep=BRONZE_LINEAGE)
        .groupBy("_source_system", *aliased(day=utc_date("_ingestion_ts")))
        .agg(
            *aliased(
                checked="count(*)",
                reasons=count_per_code_expr(
                    [rule.code for rule in ROW_RULES], weight="1"
                ),
            )
        )
    )

    def overwrite_incidents(batch_df: DataFrame) -> None:
        # Gaps and islands: the day minus its row number is constant across consecutive days.
        island_key_expr = "day - row_number() OVER (PARTITION BY _source_system, reason_code ORDER BY day)"
        incidents_df = (
            batch_df.selectExpr("*", "inline(reasons)")
            .filter(
                f"failure_count >= {min_failures} AND failure_count * {rate_denominator} >= checked"
            )
            .select("*", *aliased(run=island_key_expr))
            .groupBy("_source_system", "reason_code", "run")
            .agg(
                *aliased(
                    first_date="min(day)",
                    last_date="max(day)",
                    records_checked="sum(checked)",
                    failure_count="sum(failure_count)",
                )
            )
        )
        warehouse.overwrite(tables.QUALITY_INCIDENTS, incidents_df.drop("run"))

    return launcher.for_each_result(
        "incidents", daily_counts_df, "complete", overwrite_incidents
    )


def start_drift_alerts(
    lines: DataFrame, warehouse: CatalogWarehouse, launcher: StreamLauncher
) -> StreamingQuery:
    """Upsert one schema drift alert per field and violation type, recording its first occurrence.

    `lines` is a streaming DataFrame with the columns `file_name`, `landed_at` and `line_text`.
    """
    alerts_df = (
        count_schema_violations(lines, "file_name", "landed_at")
        .groupBy("field_name", "alert_type")
        .agg(
            *aliased(
                line_count="sum(lines)", earliest="min(struct(landed_at, file_name))"
            )
        )
        .selectExpr(
            "* EXCEPT (earliest)",
            "earliest.landed_at AS first_landed_at",
            "earliest.file_name AS first_file",
        )
    )

    def upsert_alerts(batch_df: DataFrame) -> None:
        warehouse.upsert(
            tables.DRIFT_ALERTS, batch_df, ["field_name", "alert_type"], ["alert_type"]
        )

    return launcher.for_each_result("drift_alerts", alerts_df, "update", upsert_alerts)
