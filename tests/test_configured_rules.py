from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from siftgate import tables
from siftgate.operators.configured_rules import RuleSpec, apply_rules
from siftgate.plans.other_sources import validate_trips
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("spec", "problem"),
    [
        (RuleSpec(1, "X", "fare", "MIN", bound=0.0), None),
        (RuleSpec(1, "X", "fare", "MIN"), "missing parameter bound"),
        (RuleSpec(1, "X", "zone", "MIN", bound=0.0), "column zone has type string"),
        (RuleSpec(1, "X", "zone", "MATCHES", pattern=r"\p{L}+"), None),
        (RuleSpec(1, "X", "zone", "MATCHES", pattern="[a"), "invalid pattern [a"),
        (RuleSpec(1, "X", "Fare", "NOT_NULL"), "unknown column Fare"),
        (RuleSpec(1, "X", "fare", "POSITIVE"), "unknown kind POSITIVE"),
        (
            RuleSpec(1, "X", "fare", "NOT_NULL", severity="INFO"),
            "unknown severity INFO",
        ),
    ],
)
def test_invalid_rule_reports_validation_error(spark, spec, problem):
    assert spec.problem(StructType.fromDDL("fare double, zone string")) == problem


def test_patterns_require_full_match_and_functional_dependencies_use_majority_value(
    shuffling_spark,
):
    trips_df = shuffling_spark.sql("""
        VALUES ('A1', 'Quay', 'East'), ('B', 'Quay', 'East'), ('A1 ', 'Quay', 'West'), (NULL, NULL, 'West')
        AS trips (`meter.id`, zone, district)""")
    specs = [
        RuleSpec(1, "ODD_METER", "meter.id", "MATCHES", pattern=r"A\d|B"),
        RuleSpec(
            2,
            "ODD_DISTRICT",
            "district",
            "DETERMINED_BY",
            other_column="zone",
            severity="WARN",
        ),
    ]
    assert_same_rows(
        apply_rules(trips_df, specs).drop("zone", "district"),
        [
            ("A1 ", ["ODD_METER"], ["ODD_DISTRICT"], "FAIL"),
            *((meter_id, [], [], "PASS") for meter_id in ("A1", "B", None)),
        ],
    )


def test_invalid_rules_are_recorded_and_valid_rules_are_applied(spark, warehouse):
    rules_df = spark.sql("""
        VALUES (1, 'taxi_trips', 'NO_FARE', 'fare', 'NOT_NULL'), (2, 'taxi_trips', 'NO_TOLL', 'toll', 'NOT_NULL'),
               (3, 'buses', 'NO_LINE', 'line', 'NOT_NULL')
        AS rules (rule_id, dataset, reason_code, column_name, rule_kind)""")
    validate_trips(
        warehouse,
        spark.sql("VALUES (1, 5), (2, NULL) AS trips (trip_id, fare)"),
        rules_df,
        "run-1",
    )
    quarantined_df = warehouse.read(tables.QUARANTINE_TRIPS).select(
        "trip_id", "reason_codes", "run_id"
    )
    assert_same_rows(quarantined_df, [(2, ["NO_FARE"], "run-1")])
    assert_same_rows(
        warehouse.read(tables.UNUSABLE_RULES), [(2, "NO_TOLL", "unknown column toll")]
    )
