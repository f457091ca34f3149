"""Enforcing new rules on a freshly loaded warehouse copies no tables and validates orders in a single scan."""

from __future__ import annotations

from siftgate import tables
from siftgate.operators.configured_rules import RuleSpec
from siftgate.plans.corrections import merge_fixes
from siftgate.plans.lifecycle import load_in_full
from siftgate.plans.rule_changes import enforce_rules
from siftgate.queries.runs import rule_change_restatement
from tests.building import FIXES_SCHEMA, event, make_fix, table
from tests.comparing import assert_same_rows
from tests.test_revisions import (
    orders,
    count_rows_shuffled_and_written,
    count_rows_read,
)

REUSED = RuleSpec(1, "REUSED", "order_id", "UNIQUE")


def get_quarantined_order_ids(warehouse, reason_code):
    return (
        warehouse.read(tables.QUARANTINE)
        .filter(f"array_contains(reason_codes, '{reason_code}')")
        .select("order_id")
    )


def test_orders_are_shuffled_once_and_written_once_per_layer(shuffling_spark, tmp_path):
    ids_df = shuffling_spark.range(10_000, numPartitions=2).selectExpr(
        "if(id = 0, 1, id) AS id"
    )
    orders(ids_df).write.parquet(f"{tmp_path}/raw_orders.parquet")
    shuffling_spark.sql(
        """VALUES (1, 'raw_orders', 'REUSED', 'order_id', 'UNIQUE', 'FAIL')
           AS rules (rule_id, dataset, reason_code, column_name, rule_kind, severity)"""
    ).write.parquet(f"{tmp_path}/quality_rules.parquet")
    results = []

    def run_restatement():
        results.extend(
            rule_change_restatement(shuffling_spark, str(tmp_path)).collect()
        )

    rows_shuffled, rows_written = count_rows_shuffled_and_written(
        shuffling_spark, tmp_path, run_restatement
    )
    assert [
        (row.old_order_count, row.demoted_orders, row.order_count) for row in results
    ] == [(7_999, 0, 7_999)]
    # In addition to the full rows, order IDs are shuffled for the quality gate and for the new rule.
    assert rows_shuffled < 3 * 10_000 + 500 and rows_written < 2 * 10_000 + 500


def test_unique_order_id_rule_reuses_duplicate_flags_from_gate(
    spark, warehouse, tmp_path
):
    edge_case_events = [
        event(order_id) for order_id in (None, None, " ", "twice", "twice")
    ]
    warehouse.overwrite(
        tables.BRONZE,
        table(spark, [*edge_case_events, *(event(str(i)) for i in range(10_000))]),
    )
    load_in_full(warehouse, "run-1")
    rows_read = count_rows_read(
        spark, tmp_path, lambda: enforce_rules(warehouse, [REUSED], "run-2")
    )
    # The rules, the metrics and the two Gold tables each scan the orders once.
    assert rows_read < 4 * 10_000 + 500
    assert_same_rows(
        get_quarantined_order_ids(warehouse, "REUSED"),
        zip([None, None, "twice", "twice"]),
    )


def test_uniqueness_is_still_checked_for_other_columns_and_corrected_ids(
    spark, warehouse
):
    events = [event("A", quantity=0, product_id="PR-2"), event("B"), event("C")]
    warehouse.overwrite(tables.BRONZE, table(spark, events))
    load_in_full(warehouse, "run-1")
    failed_df = enforce_rules(
        warehouse, [REUSED, RuleSpec(2, "RESOLD", "product_id", "UNIQUE")], "run-2"
    )
    assert_same_rows(
        failed_df.select("order_id", "failure_codes"),
        [("B", ["RESOLD"]), ("C", ["RESOLD"])],
    )

    load_in_full(warehouse, "run-3")
    merge_fixes(warehouse, table(spark, [make_fix(1, "A")], FIXES_SCHEMA), "run-4")
    enforce_rules(warehouse, [REUSED], "run-5")
    assert_same_rows(get_quarantined_order_ids(warehouse, "REUSED"), zip("AA"))
