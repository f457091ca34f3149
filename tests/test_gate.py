from __future__ import annotations

from datetime import date, timedelta
from math import nan

import pytest

from siftgate.operators.gate import (
    REASON_CODES,
    validate_orders,
    apply_quality_gate,
    apply_row_level_gate,
)
from siftgate.operators.gold import daily_volume, region_revenue
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.repairs import build_order_repairs, repair_orders
from siftgate.operators.rules import filter_approved, build_quarantine_rows
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import cast_to_silver_schema, standardize
from siftgate.schemas import ORDER_COLUMNS, REQUIRED_COLUMNS
from tests.building import parse_utc, event, table
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.odd_tables import make_edge_case_events


def test_each_rule_reports_its_reason_code(spark):
    invalid_events = {
        "NULL_ORDER_ID": event("  "),
        "NULL_CUSTOMER_ID": event("B", customer_id=None),
        "NULL_OR_INVALID_ORDER_TS": event("C", order_ts="soon"),
        "NULL_REGION": event("D", region=None),
        "NULL_PRODUCT_ID": event("E", product_id=None),
        "NULL_QUANTITY": event("F", quantity=2**31),
        "NULL_UNIT_PRICE": event("G", unit_price=None),
        "INVALID_QUANTITY": event("H", quantity=0),
        "INVALID_UNIT_PRICE": event("I", unit_price=-0.01),
        "INVALID_DISCOUNT": event("J", discount_amount=-0.01),
        "INVALID_STATUS": event("K", status=" paid"),
        "DUPLICATE_ORDER_ID": event("L"),
    }
    assert tuple(invalid_events) == REASON_CODES
    validated_df = apply_quality_gate(
        table(spark, [*invalid_events.values(), event("L")])
    ).select("order_id", "reason_codes", "quality_status")
    assert_same_rows(
        validated_df.distinct(),
        [(row["order_id"], [code], "FAIL") for code, row in invalid_events.items()],
    )


def test_edge_case_values_not_covered_by_rules_pass(spark):
    events = [
        event("A", status=None, discount_amount=None),
        event("a", customer_id="", region=" ", product_id=""),
        event("A ", unit_price=0.0),
        event("\t", unit_price=nan),
    ]
    approved_df = filter_approved(apply_quality_gate(table(spark, events))).select(
        "order_id", "reason_codes", "order_amount"
    )
    assert_same_rows(
        approved_df,
        [("A", [], 20.0), ("a", [], 19.0), ("A ", [], -1.0), ("\t", [], nan)],
    )


def test_all_duplicates_are_quarantined_with_reason_codes_in_rule_order(spark):
    null_event = event(**dict.fromkeys(ORDER_COLUMNS))
    quarantine_df = build_quarantine_rows(
        apply_quality_gate(
            table(spark, [event("A"), event("A", quantity=-1), null_event, null_event])
        ),
        "run-7",
    )
    expected_null_row = (None, [*REASON_CODES[:7], "DUPLICATE_ORDER_ID"], None, "run-7")
    assert_same_rows(
        quarantine_df.filter("quarantined_at IS NOT NULL").select(
            "order_id", "reason_codes", "order_amount", "run_id"
        ),
        [
            ("A", ["DUPLICATE_ORDER_ID"], 19.0, "run-7"),
            ("A", ["INVALID_QUANTITY", "DUPLICATE_ORDER_ID"], -11.0, "run-7"),
            expected_null_row,
            expected_null_row,
        ],
    )


def test_quality_gate_on_bronze_matches_validation_on_silver(spark):
    bronze_df = table(spark, make_edge_case_events())
    direct_df = apply_quality_gate(bronze_df)
    staged_df = validate_orders(standardize(bronze_df))
    assert direct_df.dtypes == staged_df.dtypes
    assert_same_rows(direct_df, staged_df)


def test_discount_is_the_only_optional_column():
    assert set(ORDER_COLUMNS) - set(REQUIRED_COLUMNS) == {"discount_amount"}


def test_missing_column_is_treated_as_null(spark):
    bronze_df = table(spark, [event("A")])
    expected = {
        "discount_amount": ([], 20.0),
        "status": ([], 19.0),
        "quantity": (["NULL_QUANTITY"], None),
    }
    for column, expected_row in expected.items():
        assert_same_rows(
            apply_quality_gate(bronze_df.drop(column)).select(
                "reason_codes", "order_amount"
            ),
            [expected_row],
        )


def test_gold_counts_distinct_ids_when_duplicate_rule_is_skipped(spark):
    orders_df = apply_row_level_gate(
        table(
            spark,
            [event("A"), event("A"), event("B", order_ts="2025-03-11T00:30:00+01:00")],
        )
    )
    assert_same_rows(
        daily_volume(orders_df, unique_ids=False), [(date(2025, 3, 10), 2, 57.0, 1)]
    )
    assert_same_rows(
        region_revenue(orders_df, unique_ids=False), [("FENLAND", 2, 6, 57.0)]
    )


def test_run_metrics_include_row_quality_reason_codes_and_schema_checks(spark):
    bronze_df = table(
        spark, [event("A"), event("B"), event("C"), event("D", region=None, quantity=0)]
    ).drop("status")
    metrics_df = compute_run_metrics(
        apply_quality_gate(bronze_df),
        check_layer_schemas(bronze_df, cast_to_silver_schema(bronze_df)),
        "run-7",
    )
    assert_same_rows(
        metrics_df.select(
            "check_type", "status", "records_checked", "failure_count", "pass_rate"
        ),
        [
            ("row_quality", "FAIL", 4, 1, 0.75),
            ("NULL_REGION", "FAIL", 4, 1, 0.75),
            ("INVALID_QUANTITY", "FAIL", 4, 1, 0.75),
            ("schema_missing_column", "FAIL", 4, 1, 0.0),
            ("schema_extra_column", "WARN", 4, 1, 0.0),
            ("schema_type_match", "PASS", 4, 17, 1.0),
        ],
    )
    assert all(
        row["metric_date"] == row["created_at"].date()
        for row in collect_as_dicts(metrics_df)
    )


def test_repairs_only_unambiguous_errors(shuffling_spark):
    events = [
        event("epoch", order_ts="1741597200", status=" paid "),
        event("day first", "2025-03-20", order_ts="13/03/2025 09:00"),
        event(
            "month first", "2025-03-20", order_ts="3/13/2025 9:00", status="Canceled"
        ),
        event("still faulty", status="PAID ", quantity=0),
        event("repeated", status="PAID "),
        event("repeated"),
        event("ambiguous", order_ts="02/03/2025 09:00"),
        event("implausible", order_ts="1000000000"),
        event("unknown", status=" lost "),
    ]
    repaired_df = repair_orders(table(shuffling_spark, events), build_order_repairs())
    expected_ts = parse_utc("2025-03-10T09:00")
    assert_same_rows(
        repaired_df.select("order_id", "order_ts", "status", "repairs", "reason_codes"),
        [
            ("epoch", expected_ts, "PAID", ["EPOCH_ORDER_TS", "PADDED_STATUS"], []),
            (
                "day first",
                parse_utc("2025-03-13T09:00"),
                "PAID",
                ["SLASHED_ORDER_TS"],
                [],
            ),
            (
                "month first",
                parse_utc("2025-03-13T09:00"),
                "CANCELLED",
                ["SLASHED_ORDER_TS", "STATUS_SPELLING"],
                [],
            ),
            (
                "still faulty",
                expected_ts,
                "PAID",
                ["PADDED_STATUS"],
                ["INVALID_QUANTITY"],
            ),
            (
                "repeated",
                expected_ts,
                "PAID",
                ["PADDED_STATUS"],
                ["DUPLICATE_ORDER_ID"],
            ),
        ],
    )


@pytest.mark.parametrize(
    ("day_first", "max_days", "repaired"),
    [
        (None, 45, []),
        (True, 45, []),
        (True, 90, [parse_utc("2025-03-05T09:00")]),
        (False, 45, [parse_utc("2025-05-03T09:00")]),
    ],
)
def test_max_delay_is_not_used_to_resolve_ambiguous_dates(
    spark, day_first, max_days, repaired
):
    bronze_df = table(spark, [event("A", "2025-05-10", order_ts="05/03/2025 09:00")])
    result_df = repair_orders(
        bronze_df, build_order_repairs(day_first, timedelta(max_days))
    )
    assert_same_rows(result_df.select("order_ts"), zip(repaired))
