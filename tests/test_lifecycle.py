"""Tests that jobs modifying stored tables can run in sequence in the same namespace."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

import pytest

from siftgate import tables
from siftgate.operators.configured_rules import RuleSpec
from siftgate.operators.gate import get_approved_orders
from siftgate.operators.repairs import build_order_repairs, repair_orders
from siftgate.plans.corrections import (
    merge_fixes,
    release_repaired_orders,
    write_versioned_orders,
)
from siftgate.plans.incremental_gate import apply_batch, get_changed_dates
from siftgate.plans.lifecycle import (
    VersionedWarehouse,
    add_corrections,
    add_delivery,
    load_in_full,
)
from siftgate.plans.rule_changes import enforce_rules
from siftgate.plans.stages import run_quality_stage, run_silver_stage
from siftgate.sources.warehouse import CatalogWarehouse
from tests.building import FIXES_SCHEMA, write_text_files, event, make_fix, line, table
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.test_revisions import (
    orders,
    count_rows_shuffled_and_written,
    count_rows_read,
)


@dataclass(frozen=True)
class FailingWarehouse(CatalogWarehouse):
    broken: str = ""

    def replace_partitions(self, table, df, partition_by, also=()):
        if table == f"{self.broken}_log":
            raise OSError("storage is unavailable")
        super().replace_partitions(table, df, partition_by, also)


def assert_approved(warehouse, quantities: dict[str, int]) -> None:
    """Assert that the approved orders have the given quantities and that both Gold tables reconcile with them."""
    assert_same_rows(
        warehouse.read(tables.APPROVED).select("order_id", "quantity"),
        quantities.items(),
    )
    order_count = len(quantities)
    total_units = sum(quantities.values())
    assert_same_rows(
        warehouse.read(tables.GOLD_DAILY),
        [(date(2025, 3, 10), order_count, 10.0 * total_units - order_count, 1)],
    )
    assert_same_rows(
        warehouse.read(tables.GOLD_REGION),
        [("FENLAND", order_count, total_units, 10.0 * total_units - order_count)],
    )


def test_full_load_then_delivery_then_out_of_order_fixes_then_reload(
    spark, warehouse, tmp_path
):
    write_text_files(
        tmp_path / "first/orders",
        {"a.json": [*map(line, "ABCD"), line("E", quantity=0)]},
    )
    write_text_files(
        tmp_path / "second/orders", {"b.json": [line("D"), line("E"), line("F")]}
    )
    load_in_full(warehouse, "run-1", tmp_path / "first")
    for _ in range(2):
        add_delivery(warehouse, "run-2", tmp_path / "second", batch_id=1)
    assert_approved(warehouse, dict.fromkeys("ABCF", 2))
    assert_same_rows(
        warehouse.read(tables.QUARANTINE).select(
            "order_id", "_source_file", "reason_codes", "run_id"
        ),
        [
            ("D", "a.json", ["DUPLICATE_ORDER_ID"], "run-2"),
            ("D", "b.json", ["DUPLICATE_ORDER_ID"], "run-2"),
            ("E", "a.json", ["INVALID_QUANTITY", "DUPLICATE_ORDER_ID"], "run-1"),
            ("E", "b.json", ["DUPLICATE_ORDER_ID"], "run-2"),
        ],
    )
    assert warehouse.read(tables.BRONZE).count() == 8
    assert_same_rows(
        warehouse.read(tables.SILVER).groupBy("is_duplicate_order_id").count(),
        [(False, 4), (True, 4)],
    )

    valid_fixes = [
        make_fix(1, "A", "2025-03-20", quantity=5),
        make_fix(2, "B", quantity=6),
        make_fix(3, "C", kind="DELETE"),
        make_fix(4, "G"),
    ]
    add_corrections(warehouse, "run-3", table(spark, valid_fixes, FIXES_SCHEMA))
    assert_approved(warehouse, {"A": 5, "B": 6, "F": 2, "G": 2})
    invalid_fixes = [
        make_fix(fix_id, order_id, "2025-03-13", quantity=0)
        for fix_id, order_id in enumerate("BCG", 6)
    ]
    for _ in range(2):
        add_corrections(
            warehouse,
            "run-4",
            table(
                spark,
                [make_fix(5, "A", "2025-03-12", quantity=9), *invalid_fixes],
                FIXES_SCHEMA,
            ),
        )
    assert_approved(warehouse, {"A": 5, "B": 2, "C": 2, "F": 2})
    assert_same_rows(
        warehouse.read(tables.REJECTED_FIXES).select("fix_id"), zip([6, 7, 8])
    )

    load_in_full(warehouse, "run-5", tmp_path / "first")
    run_metrics_df = warehouse.read(tables.METRICS_HISTORY).filter(
        "check_type = 'row_quality'"
    )
    assert_same_rows(
        run_metrics_df.select("run_id", "records_checked", "failure_count"),
        [("run-1", 5, 1), ("run-2", 3, 2), ("run-5", 5, 1)],
    )
    add_corrections(warehouse, "run-6", table(spark, valid_fixes, FIXES_SCHEMA))
    assert_approved(warehouse, {"A": 5, "B": 6, "D": 2, "G": 2})


def test_first_delivery_after_full_load_does_not_rewrite_tables(
    spark, warehouse, tmp_path
):
    warehouse.overwrite(tables.BRONZE, orders(spark.range(10_000, numPartitions=2)))
    load_in_full(warehouse, "run-1")
    write_text_files(
        tmp_path / "new/orders", {"b.json": [line("1"), line("A", quantity="two")]}
    )
    rows_shuffled, rows_written = count_rows_shuffled_and_written(
        spark, tmp_path, lambda: add_delivery(warehouse, "run-2", tmp_path / "new", 1)
    )
    assert rows_shuffled < 1_000 and rows_written < 1_000
    bronze_df = warehouse.read(tables.BRONZE)
    assert (bronze_df.count(), warehouse.read(tables.APPROVED).count()) == (
        10_002,
        7_999,
    )
    assert_same_rows(
        bronze_df.filter("order_id IN ('1', 'A')").select(
            "order_id", "quantity", "_batch_id"
        ),
        [("1", "1", None), ("1", "2", 1), ("A", "two", 1)],
    )


def test_approved_and_quarantine_inherit_silver_buckets_without_reading_bronze(
    spark, warehouse, tmp_path
):
    ids_df = spark.range(10_000, numPartitions=2).selectExpr(
        "CASE WHEN id > 3 THEN id WHEN id > 1 THEN 2 END AS id"
    )
    warehouse.overwrite(tables.BRONZE, orders(ids_df))
    run_silver_stage(VersionedWarehouse(replace(warehouse, buckets=3)))
    rows_read = count_rows_read(
        spark,
        tmp_path,
        lambda: run_quality_stage(VersionedWarehouse(warehouse), "run-1"),
    )
    # Silver is scanned once per output table, metrics scan both outputs, and quarantine is scanned for duplicate IDs.
    assert rows_read < 3 * 10_000 + 2_500
    for table_name, n_rows in ((tables.APPROVED, 7_997), (tables.QUARANTINE, 2_003)):
        assert (
            warehouse.properties(f"{table_name}_log")["buckets"],
            warehouse.read(table_name).count(),
        ) == ("3", n_rows)


def test_delivery_computes_changed_dates_and_metrics_without_scanning_history(
    spark, warehouse, tmp_path
):
    warehouse.overwrite(tables.BRONZE, orders(spark.range(10_000, numPartitions=2)))
    load_in_full(warehouse, "run-1")
    order_days = [("1", 1), ("A", 2), (None, 3), (None, 4), ("B", 5), ("B", 6)]
    write_text_files(
        tmp_path / "new/orders",
        {
            "b.json": [
                line(order_id, order_ts=f"2025-04-0{day}")
                for order_id, day in order_days
            ]
        },
    )
    rows_read = count_rows_read(
        spark, tmp_path, lambda: add_delivery(warehouse, "run-2", tmp_path / "new", 1)
    )
    # ID lookups scan Silver and the approved and quarantine tables. Each Gold table scans the 8,000 approved orders.
    assert rows_read < 2 * 10_000 + 2 * 8_000 + 1_000
    run_metrics_df = warehouse.read(tables.METRICS).filter("check_type = 'row_quality'")
    assert_same_rows(
        run_metrics_df.select("records_checked", "failure_count"), [(6, 5)]
    )
    assert sorted(get_changed_dates(warehouse, 1)) == ["2025-03-10", "2025-04-02"]

    apply_batch(warehouse, table(spark, []), 2)
    assert get_changed_dates(warehouse, 2) == []
    assert sorted(get_changed_dates(warehouse, 1)) == ["2025-03-10", "2025-04-02"]


def test_merge_failure_before_writing_winning_fixes_preserves_original_rows(
    spark, warehouse
):
    write_versioned_orders(warehouse, get_approved_orders(table(spark, [event("A")])))
    fixes_df = table(spark, [make_fix(1, "A", quantity=5)], FIXES_SCHEMA)
    with pytest.raises(OSError):
        merge_fixes(
            FailingWarehouse(spark, warehouse.namespace, broken=tables.WINNING_FIXES),
            fixes_df,
            "run",
        )
    merge_fixes(warehouse, fixes_df, "run")
    merge_fixes(
        warehouse, table(spark, [make_fix(2, "A", quantity=0)], FIXES_SCHEMA), "run"
    )
    assert_same_rows(
        warehouse.read(tables.APPROVED).select("quantity", "fix_id"), [(2, None)]
    )


def test_demotion_only_batch_is_not_reapplied_after_merge(spark, warehouse):
    for batch_id in (0, 1):
        apply_batch(warehouse, table(spark, [event("A")]), batch_id)
    merge_fixes(
        warehouse, table(spark, [make_fix(1, "A", quantity=5)], FIXES_SCHEMA), "run"
    )
    apply_batch(warehouse, table(spark, [event("A")]), 1)
    assert_same_rows(warehouse.read(tables.APPROVED).select("quantity"), [(5,)])
    assert_same_rows(
        warehouse.read(tables.QUARANTINE).select("batch_id", "demoted_by"),
        [(0, 1), (1, None)],
    )


def test_new_rules_apply_to_all_stored_rows_exactly_once_after_retry(spark, warehouse):
    events = [
        event("small"),
        event("big", quantity=9),
        event("odd", quantity=9, region=None),
    ]
    warehouse.overwrite(
        tables.BRONZE,
        table(spark, [*events, *[event("twice", quantity=9)] * 2, event("twice")]),
    )
    load_in_full(warehouse, "run-1")
    specs = [RuleSpec(1, "TOO_MANY", "quantity", "MAX", bound=5.0)]
    enforce_rules(warehouse, [], "run-2")
    with pytest.raises(OSError):
        enforce_rules(
            FailingWarehouse(spark, warehouse.namespace, broken=tables.APPROVED),
            specs,
            "run-2",
        )
    enforce_rules(warehouse, specs, "run-2")
    quarantine_rows = collect_as_dicts(warehouse.read(tables.QUARANTINE))
    assert enforce_rules(warehouse, specs, "run-3").isEmpty()
    assert_same_rows(warehouse.read(tables.QUARANTINE), quarantine_rows)
    assert_same_rows(
        [
            (row["order_id"], row["reason_codes"], row["run_id"])
            for row in quarantine_rows
        ],
        [
            ("big", ["TOO_MANY"], "run-2"),
            ("odd", ["NULL_REGION", "TOO_MANY"], "run-1"),
            *[("twice", ["DUPLICATE_ORDER_ID", "TOO_MANY"], "run-1")] * 2,
            ("twice", ["DUPLICATE_ORDER_ID"], "run-1"),
        ],
    )
    assert_approved(warehouse, {"small": 2})
    assert (
        warehouse.read(tables.METRICS)
        .filter("check_type = 'TOO_MANY'")
        .first()
        .failure_count
        == 4
    )

    apply_batch(warehouse, table(spark, [event("big", quantity=9)]), 1)
    enforce_rules(warehouse, specs, "run-4")
    duplicates_df = (
        warehouse.read(tables.QUARANTINE)
        .filter("order_id = 'big'")
        .select("reason_codes")
    )
    assert_same_rows(duplicates_df, [(["DUPLICATE_ORDER_ID", "TOO_MANY"],)] * 2)


def test_release_repaired_orders_is_idempotent(spark, warehouse):
    bronze_df = table(
        spark,
        [
            event("A"),
            event("B", status=" paid"),
            event("C", status=" paid", quantity=0),
        ],
    )
    write_versioned_orders(warehouse, get_approved_orders(bronze_df))
    for _ in range(2):
        release_repaired_orders(
            warehouse, repair_orders(bronze_df, build_order_repairs())
        )
    assert_same_rows(
        warehouse.read(tables.APPROVED).select("order_id", "status"),
        [("A", "PAID"), ("B", "PAID")],
    )
