"""Streaming quality gates and deduplication for raw order events.

An order ID can reappear after any delay, so no watermark could safely evict it. Previously seen events are therefore
looked up in the output tables, on cheap storage, instead of being copied into a state store. The outputs are versioned
tables: each micro-batch shuffles and writes only its own rows, and a retried batch replaces them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siftgate import tables
from siftgate.functions.sql import is_missing, aliased, struct_of
from siftgate.operators.gate import apply_row_level_gate
from siftgate.operators.rules import filter_approved, build_quarantine_rows
from siftgate.operators.silver import cast_to_silver_schema
from siftgate.plans.gold_refresh import refresh_daily
from siftgate.schemas import SILVER_TYPES
from siftgate.session import run_concurrently
from siftgate.sources.revisions import KEY_COLUMN, TableLayout, VersionedTable
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher, kept

# Equal values must serialize identically: make timestamps independent of the session time zone and normalize -0.0.
_CANONICAL_VALUE_TEMPLATES = {"timestamp": "unix_micros({})", "double": "{} + 0"}
_CANONICAL_EVENT_STRUCT = struct_of(
    **{
        name: _CANONICAL_VALUE_TEMPLATES.get(dtype, "{}").format(name)
        for name, dtype in SILVER_TYPES.items()
    }
)
_CONTENT_HASH_LAYOUT = TableLayout(
    key=f"sha2(to_json({_CANONICAL_EVENT_STRUCT}), 256)", settled=is_missing("order_id")
)


def start_row_gate(
    events: DataFrame,
    warehouse: CatalogWarehouse,
    launcher: StreamLauncher,
    run_id: str,
) -> StreamingQuery:
    """Route each event on arrival to the accepted or quarantine table, using only row-level rules."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df) as validated_df:
            run_concurrently(
                warehouse.spark,
                lambda: append_batch(
                    warehouse,
                    tables.ACCEPTED_EVENTS,
                    filter_approved(validated_df),
                    batch_id,
                ),
                lambda: append_batch(
                    warehouse,
                    tables.QUARANTINE_EVENTS,
                    build_quarantine_rows(validated_df, run_id),
                    batch_id,
                ),
            )

    return launcher.for_each_batch(
        "row_gate", apply_row_level_gate(events), route_batch
    )


def start_daily_gold(
    events: DataFrame, warehouse: CatalogWarehouse, launcher: StreamLauncher
) -> StreamingQuery:
    """Incrementally update the approved orders, quarantine and daily Gold tables, applying all twelve rules."""
    return launcher.for_each_batch(
        "daily_gold", events, partial(refresh_daily, warehouse)
    )


def start_replay_filter(
    events: DataFrame, warehouse: CatalogWarehouse, launcher: StreamLauncher
) -> StreamingQuery:
    """Deduplicate typed events, storing the first occurrence of each. Events without an order ID are always stored."""
    return launcher.for_each_batch(
        "replay_filter", events, partial(store_unseen, warehouse)
    )


def store_unseen(
    warehouse: CatalogWarehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Deduplicate a micro-batch by content hash and append the events that are not already stored."""
    with kept(cast_to_silver_schema(batch_df, keep=[])) as typed_df:
        seen_events = VersionedTable(
            warehouse,
            tables.DISTINCT_EVENTS,
            _CONTENT_HASH_LAYOUT,
            typed_df.schema,
            f"batch {batch_id}",
        )
        distinct_df = (
            typed_df.filter(f"NOT {is_missing('order_id')}")
            .distinct()
            .select("*", *aliased(_key=_CONTENT_HASH_LAYOUT.key))
        )
        new_df = distinct_df.join(
            seen_events.look_up(distinct_df), KEY_COLUMN, "left_anti"
        ).drop(KEY_COLUMN)
        seen_events.revise(new_df.unionByName(typed_df.filter(is_missing("order_id"))))


def append_batch(
    warehouse: CatalogWarehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to a table idempotently, so retries do not create duplicates."""
    VersionedTable(
        warehouse, table, TableLayout(), df.schema, f"batch {batch_id}"
    ).revise(df)
