"""Tests that jobs updating stored tables are idempotent and safe to retry after a partial failure."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pytest

from siftgate import tables
from siftgate.operators.gate import apply_quality_gate
from siftgate.operators.metrics import compute_daily_run_metrics
from siftgate.operators.rules import IS_FAILED, filter_approved
from siftgate.operators.silver import standardize
from siftgate.plans.corrections import (
    merge_fixes,
    reprocess_quarantine,
    write_versioned_orders,
)
from siftgate.plans.gold_refresh import (
    backfill_daily_gold,
    read_daily_gold,
    refresh_daily,
)
from siftgate.plans.incremental_gate import apply_batch, build_batch_ledger
from siftgate.plans.metrics_history import upsert_run_metrics
from siftgate.plans.stages import write_silver_and_validate
from siftgate.sources.warehouse import CatalogWarehouse
from tests.building import FIXES_SCHEMA, event, make_fix, table
from tests.comparing import assert_same_rows, collect_as_dicts

BATCHES = [
    [
        event("A"),
        event("B", order_ts="2024-12-31"),
        event("C", quantity=0),
        event(None),
        event("D"),
        event("D"),
    ],
    [
        event("B"),
        event("C"),
        event(None),
        event("D"),
        event("E"),
        event("F", order_ts="2025-03-09"),
    ],
    [event("E", status="lost"), event("G")],
]


@dataclass(frozen=True)
class FailingApprovedWarehouse(CatalogWarehouse):
    def replace_partitions(self, table, df, partition_by, also=()):
        if table == f"{tables.APPROVED}_log":
            raise OSError("storage is unavailable")
        super().replace_partitions(table, df, partition_by, also)


def assert_matches_single_batch(warehouse, batches) -> None:
    validated_df = apply_quality_gate(
        table(warehouse.spark, [row for batch in batches for row in batch])
    )
    assert_same_rows(
        warehouse.read(tables.APPROVED).select(*validated_df.columns),
        filter_approved(validated_df),
    )
    assert_same_rows(
        warehouse.read(tables.QUARANTINE).select(*validated_df.columns),
        validated_df.filter(IS_FAILED),
    )


def test_incremental_batches_match_single_batch_even_when_replayed(spark, warehouse):
    max_batch_id = 0
    for batch_id in (0, 1, 1, 2, 0, 1):
        apply_batch(warehouse, table(spark, BATCHES[batch_id]), batch_id)
        max_batch_id = max(max_batch_id, batch_id)
        assert_matches_single_batch(warehouse, BATCHES[: max_batch_id + 1])
    assert_same_rows(
        build_batch_ledger(warehouse),
        [(0, 6, 2, 0, 2, 4), (1, 6, 2, 1, 3, 9), (2, 2, 1, 1, 3, 11)],
    )


def test_batch_after_full_load_detects_previously_quarantined_duplicates(
    spark, warehouse
):
    write_silver_and_validate(warehouse, standardize(table(spark, BATCHES[0])), "run-1")
    apply_batch(warehouse, table(spark, BATCHES[1]), 1)
    assert_matches_single_batch(warehouse, BATCHES[:2])
    assert_same_rows(
        warehouse.read(tables.SILVER).drop("batch_id"),
        standardize(table(spark, BATCHES[0] + BATCHES[1])),
    )


def test_retry_completes_batch_that_failed_between_table_writes(spark, warehouse):
    apply_batch(warehouse, table(spark, BATCHES[0]), 0)
    with pytest.raises(OSError):
        apply_batch(
            FailingApprovedWarehouse(spark, warehouse.namespace),
            table(spark, BATCHES[1]),
            1,
        )
    apply_batch(warehouse, table(spark, BATCHES[1]), 1)
    assert_matches_single_batch(warehouse, BATCHES[:2])


def test_refresh_inserts_updates_and_deletes_dates(spark, warehouse):
    refresh_daily(warehouse, table(spark, BATCHES[0]), 0)
    for _ in range(2):
        refreshed_dates = refresh_daily(warehouse, table(spark, BATCHES[1]), 1)
        assert sorted(refreshed_dates) == ["2024-12-31", "2025-03-09", "2025-03-10"]
        assert_same_rows(
            read_daily_gold(warehouse),
            [(date(2025, 3, 9), 1, 19.0, 1), (date(2025, 3, 10), 2, 38.0, 1)],
        )


def test_backfill_overwrites_only_its_date_range(spark, warehouse):
    def make_orders(days, quantity):
        return apply_quality_gate(
            table(
                spark,
                [event(day, order_ts=f"2025-{day}", quantity=quantity) for day in days],
            )
        )

    backfill_daily_gold(
        warehouse,
        make_orders(["02-28", "03-01", "03-15", "04-01"], 1),
        date(2025, 1, 1),
        date(2025, 12, 31),
    )
    for _ in range(2):
        backfill_daily_gold(
            warehouse,
            make_orders(["02-28", "03-01", "03-31"], 2),
            date(2025, 3, 1),
            date(2025, 3, 31),
        )
        assert_same_rows(
            read_daily_gold(warehouse).select("order_date", "gross_revenue"),
            [
                (date(2025, 2, 28), 9.0),
                (date(2025, 3, 1), 19.0),
                (date(2025, 3, 31), 19.0),
                (date(2025, 4, 1), 9.0),
            ],
        )


def test_rerun_replaces_only_its_own_metrics(spark, warehouse):
    initial_events = [
        event("A", "2025-03-10", region=None),
        event("A", "2025-03-11", region=None),
    ]
    for events in (initial_events, [event("A", "2025-03-11")]):
        upsert_run_metrics(warehouse, compute_daily_run_metrics(table(spark, events)))
    history_df = warehouse.read(tables.METRICS_HISTORY)
    assert_same_rows(
        history_df.filter("check_type NOT LIKE 'schema%'").select(
            "run_id", "check_type", "status"
        ),
        [
            ("20250310000000", "row_quality", "FAIL"),
            ("20250310000000", "NULL_REGION", "FAIL"),
            ("20250311000000", "row_quality", "PASS"),
        ],
    )


def test_merge_fixes_is_idempotent(spark, warehouse):
    write_versioned_orders(
        warehouse,
        apply_quality_gate(
            table(spark, map(event, ["kept", "moved", "deleted", "botched"]))
        ),
    )
    fixes = [
        make_fix(1, "moved", order_ts="2025-05-01", quantity=3),
        make_fix(2, "deleted", kind="DELETE"),
        make_fix(3, "botched", "2025-03-13", quantity=0),
        make_fix(4, "botched", quantity=5),
        make_fix(5, "new"),
    ]
    for _ in range(2):
        merge_fixes(warehouse, table(spark, fixes, FIXES_SCHEMA), "run-1")
        assert_same_rows(
            warehouse.read(tables.APPROVED).select(
                "order_id", "quantity", "change_kind", "fix_id"
            ),
            [
                ("kept", 2, None, None),
                ("botched", 2, None, None),
                ("moved", 3, "UPDATED", 1),
                ("new", 2, "INSERTED", 5),
            ],
        )
        rejected_df = warehouse.read(tables.REJECTED_FIXES).select(
            "fix_id", "reason_codes"
        )
        assert_same_rows(rejected_df, [(3, ["INVALID_QUANTITY"])])


def test_reprocessing_approves_order_once_and_preserves_quarantine_rows(
    spark, warehouse
):
    events = [
        event("fine"),
        event("twice"),
        event("twice"),
        event("waiting", quantity=0),
    ]
    write_silver_and_validate(warehouse, standardize(table(spark, events)), "run-1")
    quarantine_rows = collect_as_dicts(warehouse.read(tables.QUARANTINE))
    for _ in range(2):
        reprocess_quarantine(
            warehouse,
            table(
                spark,
                [make_fix(1, "twice", quantity=3), make_fix(2, "fine", quantity=9)],
                FIXES_SCHEMA,
            ),
        )
        assert_same_rows(
            warehouse.read(tables.APPROVED).select("order_id", "quantity"),
            [("fine", 2), ("twice", 3)],
        )
    assert_same_rows(warehouse.read(tables.QUARANTINE), quarantine_rows)
    assert_same_rows(
        warehouse.read(tables.QUARANTINE_OUTCOMES).select(
            "order_id", "quantity", "outcome"
        ),
        [("twice", 2, "RELEASED"), ("twice", 2, "RELEASED"), ("waiting", 0, "NO_FIX")],
    )
