"""Test queries on small inputs against hand-calculated results, with a boundary value for every comparison.

By default, an event has an amount of 19.00, an order date of 10 March 2025 and an ingestion date one day later.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from math import inf, log, nan

import pytest

from siftgate.queries.index import QUERIES
from siftgate.sources.invoices import INVOICE_HEADER
from tests.building import make_archive_rows, parse_utc, event, make_fix, line
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables

ORDERED = parse_utc("2025-03-10T09:00")
INGESTED = parse_utc("2025-03-11")
FILE = "2025-03-11.json"
JULY_1 = parse_utc("2025-07-01")
JULY_2 = parse_utc("2025-07-02")


@dataclass(frozen=True)
class Example:
    """A query test case: input `tables` and the `rows` expected after filtering the result by `where`."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_order_tables(*events: dict) -> dict[str, list[dict]]:
    return {"raw_orders": list(events)}


def make_events(
    count: int, prefix: str, ingested_at: str = "2025-03-11", **overrides
) -> list[dict]:
    return [event(f"{prefix}-{i}", ingested_at, **overrides) for i in range(count)]


def make_typed_order(
    order_id: str | None,
    price: float = 10.0,
    status: str | None = "PAID",
    customer: str = "CU-1",
) -> tuple:
    return order_id, customer, ORDERED, "FENLAND", "PR-1", 2, price, 1.0, status


def make_rule(
    rule_id: int,
    column: str,
    kind: str,
    severity: str = "FAIL",
    dataset: str = "raw_orders",
    **bound,
) -> dict:
    rule_fields = {
        "dataset": dataset,
        "column_name": column,
        "rule_kind": kind,
        "severity": severity,
    }
    return {"rule_id": rule_id, "reason_code": f"R{rule_id}", **rule_fields, **bound}


def make_trip(
    trip_id: int,
    total: float | None,
    pickup: str | None = "2025-03-10T23:59:59",
    passengers: int = 1,
) -> dict:
    pickup_fields = {
        "pickup_ts": pickup and parse_utc(pickup),
        "pickup_zone": pickup and "Quay",
    }
    return {
        "trip_id": trip_id,
        "total_amount": total,
        "passenger_count": passengers,
        **pickup_fields,
    }


def item(order_key: int, line_number: int, quantity: float = 2.9) -> dict:
    sale_fields = {
        "l_partkey": 1,
        "l_quantity": quantity,
        "l_extendedprice": 10.0,
        "l_discount": 0.1,
    }
    return {"l_orderkey": order_key, "l_linenumber": line_number, **sale_fields}


EXAMPLES = {
    "column_profile": Example(
        make_order_tables(
            event("A"),
            event("B", customer_id=" ", unit_price=nan),
            event("C", unit_price=-0.0, status=None),
            event("D", unit_price=0.0, quantity=5),
            event("E", quantity=None, unit_price=inf),
        ),
        [
            ("PASS", "order_id", True, 4, 0, 0, 4, None, None),
            ("PASS", "customer_id", True, 4, 0, 1, 2, None, None),
            *(
                ("PASS", name, True, 4, 0, 0, 1, None, None)
                for name in ("order_ts", "region", "product_id")
            ),
            ("PASS", "quantity", True, 4, 0, 0, 2, 2.0, 5.0),
            ("PASS", "unit_price", True, 4, 0, 0, 3, 0.0, 10.0),
            ("PASS", "discount_amount", False, 4, 0, 0, 1, 1.0, 1.0),
            ("PASS", "status", True, 4, 1, 0, 1, None, None),
            ("FAIL", "quantity", True, 1, 1, 0, 0, None, None),
            ("FAIL", "unit_price", True, 1, 0, 0, 1, None, None),
        ],
        "quality_status = 'PASS' OR column_name IN ('quantity', 'unit_price')",
    ),
    "gate_escape_audit": Example(
        make_order_tables(
            event("hollow", status=None, customer_id=" ", region="", product_id=" "),
            event("rounds to zero", discount_amount=20.004),
            event("a cent below", discount_amount=20.01),
            event("endless", unit_price=inf),
            event("just now", order_ts="2025-03-11T00:00:00Z"),
            event("not yet", order_ts="2025-03-11T00:00:00.000001Z"),
            event("twin"),
            event(" TWIN ", quantity=0),
        ),
        [
            (
                "hollow",
                FILE,
                19.0,
                [
                    "MISSING_STATUS",
                    "BLANK_CUSTOMER_ID",
                    "BLANK_REGION",
                    "BLANK_PRODUCT_ID",
                ],
            ),
            ("a cent below", FILE, -0.01, ["NEGATIVE_AMOUNT"]),
            ("endless", FILE, inf, ["NON_FINITE_AMOUNT"]),
            ("not yet", FILE, 19.0, ["FUTURE_ORDER_TS"]),
            ("twin", FILE, 19.0, ["LOOKALIKE_ORDER_ID"]),
        ],
    ),
    "unknown_product_check": Example(
        {
            "product_catalog": [
                {
                    "product_id": "PR-1",
                    "category": "cups",
                    "retired_on": march_date(10),
                },
                {"product_id": "X"},
            ],
            **make_order_tables(
                event("A", order_ts="2025-03-09T23:59:59Z"),
                event("B", order_ts="2025-03-10T00:00:00Z"),
                event("C"),
                event("D", product_id="X"),
                event("E", product_id="x"),
                event("F", product_id="x", quantity=0),
            ),
        },
        [
            ("PR-1", "RETIRED", "cups", 2, 38.0, parse_utc("2025-03-10")),
            ("x", "UNKNOWN", None, 1, 19.0, ORDERED),
        ],
    ),
    "value_distribution_drift": Example(
        make_order_tables(
            *make_events(2, "A", "2025-02-01"),
            event("B", "2025-02-28T23:59:59", region="Moor"),
            event("C", "2025-03-01"),
            event("D", region=None),
            event("after a gap", "2025-05-01"),
        ),
        [
            # The smoothed proportions change from 5/9, 3/9 and 1/9 to 3/7, 1/7 and 3/7.
            (
                "region",
                march_date(1),
                3,
                1,
                1,
                (8 * log(35 / 27) + 12 * log(7 / 3) + 20 * log(27 / 7)) / 63,
            ),
            ("status", march_date(1), 1, 0, 0, 0.0),
            ("product_id", march_date(1), 1, 0, 0, 0.0),
        ],
    ),
    "failure_slices": Example(
        # Source "till" has 1/3 of the rows but all 5 null regions, all 4 null customers and 5 of 6 invalid quantities.
        make_order_tables(
            *make_events(
                4, "A", _source_system="till", region=None, quantity=0, customer_id=None
            ),
            event("B", _source_system="till", region=None, quantity=0),
            *make_events(5, "C", _source_system="till"),
            event("D", quantity=0),
            *make_events(19, "E"),
        ),
        [
            ("NULL_REGION", "till", None, None, 10, 5, 3.0),
            ("NULL_REGION", "till", "PR-1", None, 10, 5, 3.0),
            ("NULL_REGION", "till", None, march_date(11), 10, 5, 3.0),
        ],
    ),
    "duplicate_order_groups": Example(
        make_order_tables(
            event("A", unit_price=nan),
            event("A", "2025-03-12", unit_price=nan, region="FENLAND"),
            *[event("B")] * 2,
            event("B", status=None),
            *[event(None)] * 2,
            event("a"),
        ),
        [
            ("A", 2, 1, 2, INGESTED, parse_utc("2025-03-12"), "REPLAY"),
            ("B", 3, 2, 1, INGESTED, INGESTED, "CONFLICT"),
            (None, 2, 1, 1, INGESTED, INGESTED, "MISSING_ID"),
        ],
    ),
    "duplicate_survivors": Example(
        make_order_tables(
            event("by order time"),
            event("by order time", "2025-03-20", order_ts="2025-03-09"),
            event("by ingestion", customer_id="CU-9"),
            event("by ingestion", "2025-03-12"),
            event("by value", unit_price=inf),
            event("by value", unit_price=nan, status=None),
            event("by value", unit_price=nan),
            event("only sound copy"),
            event("only sound copy", "2025-03-12", quantity=0),
            *[event("no sound copy", quantity=0)] * 2,
        ),
        [
            (*make_typed_order("by order time"), INGESTED, 19.0, 2),
            (*make_typed_order("by ingestion"), parse_utc("2025-03-12"), 19.0, 2),
            (*make_typed_order("by value", nan), INGESTED, nan, 3),
            (*make_typed_order("only sound copy"), INGESTED, 19.0, 1),
        ],
    ),
    "quarantine_reason_overlap": Example(
        make_order_tables(
            *make_events(2, "A", region=None),
            event("B", region=None, quantity=0),
            event("C", quantity=0, status="lost"),
        ),
        [
            ("INVALID_QUANTITY", "INVALID_QUANTITY", 2, 0),
            ("INVALID_QUANTITY", "INVALID_STATUS", 1, 1),
            ("INVALID_QUANTITY", "NULL_REGION", 1, 3),
            ("INVALID_STATUS", "INVALID_STATUS", 1, 0),
            ("NULL_REGION", "NULL_REGION", 3, 2),
        ],
    ),
    "quarantine_revenue_at_risk": Example(
        make_order_tables(
            event("A"),
            event("B", quantity=-1, status="lost"),
            event("C", quantity=None),
            event("D", unit_price=inf, customer_id=None),
            event("E", order_ts="2025-03-31T23:00:00-01:00"),
            *[event("F", region=None, order_ts=None)] * 2,
        ),
        [
            ("FENLAND", march_date(1), 1, 3, 2, 19.0, -11.0),
            ("FENLAND", date(2025, 4, 1), 1, 0, 0, 19.0, 0.0),
            (None, None, 0, 2, 0, 0.0, 38.0),
        ],
    ),
    "top_offending_values": Example(
        make_order_tables(
            *(event(f"S-{i}", status=status) for i, status in enumerate("zzabcdB")),
            event("A", order_ts=None),
            event("B", order_ts=""),
            event("C", quantity=2**31, _source_system="till"),
            event("D", region=None),
        ),
        [
            ("shop", "INVALID_STATUS", 1, "z", 2),
            *(
                ("shop", "INVALID_STATUS", rank, status, 1)
                for rank, status in enumerate("Babc", 2)
            ),
            ("shop", "NULL_OR_INVALID_ORDER_TS", 1, None, 1),
            ("shop", "NULL_OR_INVALID_ORDER_TS", 2, "", 1),
            ("till", "NULL_QUANTITY", 1, "2147483648", 1),
        ],
    ),
    "quarantine_backlog": Example(
        {
            **make_order_tables(
                *make_events(3, "A", quantity=0),
                event("A-1", "2025-03-20"),
                event(" "),
                event("sound"),
            ),
            "order_fixes": [
                make_fix(1, "A-0", "2025-03-11"),
                make_fix(2, "A-1", "2025-03-10T23:59:59"),
                make_fix(3, "A-1", "2025-03-12T01:30", quantity=0),
                make_fix(4, "A-1", "2025-03-13"),
                make_fix(5, "A-2", kind="replace"),
                make_fix(6, "sound"),
            ],
        },
        [(march_date(11), 3, 1, 2, 0.0), (march_date(12), 0, 1, 1, 25.5)],
    ),
    "producer_scorecard": Example(
        make_order_tables(
            event("A", "2025-03-10"),
            event("B", "2025-03-16T23:59:59", region=None, quantity=0),
            event("C", _source_system="till"),
            event("D", _source_system="web"),
            event("E", "2025-03-17"),
        ),
        [
            ("till", march_date(10), 1, 0, 1, 1.0, None, 1),
            ("web", march_date(10), 1, 0, 1, 1.0, None, 1),
            ("shop", march_date(10), 2, 1, 2, 0.5, "INVALID_QUANTITY", 3),
            ("shop", march_date(17), 1, 0, 1, 1.0, None, 1),
        ],
    ),
    "quality_alerts": Example(
        # The null region rate on March 8 is exactly twice that of March 1. March 16 has no run in the preceding week.
        make_order_tables(
            event("A", "2025-03-01", region=None),
            *make_events(3, "B", "2025-03-01"),
            *make_events(
                4, "C", "2025-03-08", region=None, quantity=0, customer_id=None
            ),
            event("D", "2025-03-08", region=None, quantity=0),
            event("E", "2025-03-08", status="lost"),
            *make_events(4, "F", "2025-03-08"),
            *make_events(5, "G", "2025-03-16", product_id=None),
        ),
        [
            (march_date(8), "INVALID_QUANTITY", 10, 5, 0.5, 0.0),
            (march_date(8), "row_quality", 10, 6, 0.6, 0.25),
        ],
    ),
    "late_arrival_profile": Example(
        make_order_tables(
            event("A", order_ts=None),
            event("A", order_ts="2025-03-11T00:00:00.001Z"),
            event("A", order_ts="2025-03-11"),
            event("A"),
            event("A", order_ts="2025-03-08T23:59:59.001Z"),
            event("A", order_ts="2025-03-08T23:59:59Z"),
            event("A", order_ts="soon", _source_system="till"),
        ),
        [
            ("shop", 1, 1, 3, 1, 15 * 3600, 172_801, 172_801),
            ("till", 1, 0, 0, 0, None, None, None),
        ],
    ),
    "delivery_gaps": Example(
        make_order_tables(
            *(
                event("A", f"2025-03-{day}")
                for day in ("01", "02T23:59:59", "04", "04", "08")
            ),
            event("B", "2025-03-06", _source_system="till"),
        ),
        [
            ("shop", march_date(3), march_date(3), 1, 2),
            ("shop", march_date(5), march_date(7), 3, 1),
            ("till", march_date(7), march_date(8), 2, None),
        ],
    ),
    "gold_revenue_subtotals": Example(
        make_order_tables(
            event("A"), event("B", status=None, quantity=3), event("C", quantity=0)
        ),
        [
            row
            for prefix, month, region in (
                ("MR", march_date(1), "FENLAND"),
                ("M", march_date(1), None),
                ("R", None, "FENLAND"),
                ("", None, None),
            )
            for row in (
                (f"{prefix}S", month, region, "PAID", 1, 2, 1, 19.0),
                (f"{prefix}S", month, region, None, 1, 3, 1, 29.0),
                (prefix or "ALL", month, region, None, 2, 5, 1, 48.0),
            )
        ],
    ),
    "typing_loss_audit": Example(
        {
            "order_feed": make_archive_rows(
                {
                    "a.json": [
                        line("A", discount_amount="10%", quantity=" 2147483647"),
                        line(
                            "B",
                            discount_amount="",
                            quantity=2147483648,
                            without=["order_ts"],
                        ),
                        line(
                            "C",
                            discount_amount=None,
                            unit_price="12,40",
                            order_ts="soon",
                        ),
                        "no JSON",
                    ],
                    "b.json": ["no JSON"],
                }
            )
        },
        [
            ("a.json", "order_ts", 1, 1, 1, 0),
            ("a.json", "quantity", 0, 1, 2, 0),
            ("a.json", "unit_price", 0, 1, 2, 0),
            ("a.json", "discount_amount", 1, 2, 0, 1),
        ],
    ),
    "schema_field_history": Example(
        {
            "order_feed": [
                *make_archive_rows(
                    {
                        "a.json": [
                            '{"quantity":1,"_x":[]}',
                            '{"quantity":"1","quantity":2}',
                            '{"cut":',
                        ]
                    }
                ),
                *make_archive_rows(
                    {"b.json": ['{"quantity":3,"Quantity":1e0}', '{"quantity":null}']},
                    "2025-07-02",
                ),
            ]
        },
        [
            ("quantity", "integer", 3, 2, JULY_1, JULY_2, True),
            ("quantity", "null", 1, 1, JULY_2, JULY_2, True),
            ("Quantity", "float", 1, 1, JULY_2, JULY_2, False),
            ("_x", "array", 1, 1, JULY_1, JULY_1, False),
        ],
    ),
    "bronze_file_audit": Example(
        {
            "order_feed": [
                *make_archive_rows(
                    dict.fromkeys(["b.json", "c.json"], ["{}", "{}", " \t", "[]"])
                    | {"d.json": [""]}
                ),
                *make_archive_rows(
                    {
                        "a.json": ["{}", "{}", " \t", "[]"],
                        "e.json": ["{}", "{}", " ", "[]"],
                    },
                    "2025-07-02",
                ),
            ]
        },
        [
            ("a.json", JULY_2, 2, 1, 1, "b.json"),
            ("b.json", JULY_1, 2, 1, 1, None),
            ("c.json", JULY_1, 2, 1, 1, "b.json"),
            ("d.json", JULY_1, 0, 0, 1, None),
            ("e.json", JULY_2, 2, 1, 1, None),
        ],
    ),
    "relational_orders_gate": Example(
        {
            "lineitem": [
                item(1, 1),
                item(1, 2, 0.9),
                item(1, 3),
                item(1, 3),
                item(2, 1),
                item(3, 1),
            ],
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": key,
                    "o_orderdate": ORDERED.replace(tzinfo=None),
                }
                for key in (1, 2)
            ],
            "customer": [
                {"c_custkey": 1, "c_nationkey": 1},
                {"c_custkey": 2, "c_nationkey": None},
            ],
            "nation": [
                {"n_nationkey": 1, "n_regionkey": 1},
                {"n_nationkey": None, "n_regionkey": 1},
            ],
            "region": [{"r_regionkey": 1, "r_name": "Europe"}],
        },
        [("EUROPE", 4, 3, 2, 9.0), (None, 2, 2, 0, 0.0)],
    ),
    "multi_source_gold": Example(
        {
            **make_order_tables(event("A"), event("B"), event("I1/S")),
            "order_feed": make_archive_rows(
                {"a.json": [line("B"), line("C", quantity="3"), "no JSON"]}
            ),
            "invoice_csv": make_archive_rows(
                {
                    "a.csv": [
                        INVOICE_HEADER,
                        *(f"I{i},S,cup,4,3/14/2025 9:05,1.25,C,Norway" for i in (1, 2)),
                    ]
                }
            ),
        },
        [
            ("raw_orders", "FENLAND", 3, 2, 1, 2, 19.0),
            ("order_feed", "FENLAND", 2, 1, 1, 3, 29.0),
            ("order_feed", None, 1, 0, 0, 0, 0.0),
            ("invoice_csv", "NORWAY", 2, 1, 1, 4, 5.0),
        ],
    ),
    "invoice_orders_gate": Example(
        {
            "invoice_csv": make_archive_rows(
                {
                    "a.csv": [
                        INVOICE_HEADER,
                        'I1,S,"cup, red", 4 ,12/1/2025 23:59,1.25,C, Norway',
                        "CN1,S,credit,-4,3/14/2025 24:00,1.25,C,Norway",
                    ]
                }
            )
        },
        [
            (
                "I1/S",
                "C",
                parse_utc("2025-12-01T23:59"),
                " NORWAY",
                "S",
                4,
                1.25,
                0.0,
                None,
                "a.csv",
                [],
                "PASS",
                5.0,
            ),
            ("CN1/S", "C", None, "NORWAY", "S", -4, 1.25, 0.0, None, "a.csv")
            + (["NULL_OR_INVALID_ORDER_TS", "INVALID_QUANTITY"], "FAIL", -5.0),
        ],
    ),
    "trip_daily_volume": Example(
        {
            "taxi_trips": [
                make_trip(1, 0.0),
                make_trip(2, -0.01, passengers=9),
                make_trip(3, 12.5, passengers=7),
                make_trip(4, None, passengers=6),
                make_trip(5, None, "2025-03-11"),
                make_trip(6, 3.0, None),
            ],
            "quality_rules": [
                make_rule(1, "total_amount", "MIN", dataset="taxi_trips", bound=0.0),
                make_rule(2, "passenger_count", "MAX", "WARN", "taxi_trips", bound=6.0),
            ],
        },
        [
            (march_date(10), "Quay", 4, 3, 1, 0.75, 12.5),
            (march_date(11), "Quay", 1, 1, 0, 1.0, 0.0),
            (None, None, 1, 1, 0, 1.0, 3.0),
        ],
    ),
    "candidate_rule_impact": Example(
        {
            **make_order_tables(
                event("A"),
                event("B", quantity=3),
                event("C", unit_price=nan),
                event(None, quantity=3),
            ),
            "quality_rules": [
                make_rule(1, "order_amount", "MAX", bound=19.0),
                make_rule(2, "quantity", "MIN", "WARN", bound=2.0),
                make_rule(3, "weight", "NOT_NULL"),
                make_rule(4, "quantity", "NOT_NULL", dataset="taxi_trips"),
            ],
        },
        [
            (1, "R1", True, 3, 2, 29.0),
            (2, "R2", True, 0, 0, 0.0),
            (3, "R3", False, 0, 0, 0.0),
        ],
    ),
    "rule_change_restatement": Example(
        {
            **make_order_tables(
                event("A"),
                event("B", status=None),
                event("C", quantity=3, status=None),
                event("D", quantity=3, region="Moor"),
                event("E", quantity=0, region="Heath"),
            ),
            "quality_rules": [
                make_rule(1, "quantity", "MAX", bound=2.0),
                make_rule(2, "order_amount", "MAX", bound=19.0),
                make_rule(3, "status", "NOT_NULL", "WARN"),
            ],
        },
        [("FENLAND", 3, 67.0, 1, 1, 2, 4, 38.0), ("MOOR", 1, 29.0, 1, 0, 0, 0, 0.0)],
    ),
    "report_daily_trend": Example(
        make_order_tables(
            *make_events(2, "A"),
            event("B", order_ts="2099-01-01"),
            event("C", order_ts="1970-01-01"),
            event(None),
        ),
        [
            (date(1970, 1, 1), 1, 1, 19.0, 1),
            (march_date(10), 2, 1, 38.0, 2),
            (date(2099, 1, 1), 1, 1, 19.0, 3),
        ],
    ),
    "report_quality_trend": Example(
        make_order_tables(
            event("A", "2025-03-10"), event("A"), event("B", region=None)
        ),
        [
            (march_date(11), "NULL_REGION", "FAIL", 1, 0.5, 1),
            (march_date(11), "row_quality", "FAIL", 1, 0.5, 2),
            (march_date(11), "schema_extra_column", "WARN", 1, 0.0, 3),
            (march_date(11), "schema_type_match", "PASS", 18, 1.0, 4),
            (march_date(10), "row_quality", "PASS", 0, 1.0, 5),
            (march_date(10), "schema_extra_column", "WARN", 1, 0.0, 6),
            (march_date(10), "schema_type_match", "PASS", 18, 1.0, 7),
        ],
    ),
    "gold_source_lineage": Example(
        make_order_tables(
            event("A"),
            event("B", "2025-03-11T08:00"),
            event("C", "2025-03-12"),
            *[event("D")] * 2,
        ),
        [
            (march_date(10), "shop", FILE, 2, 38.0, parse_utc("2025-03-11T08:00")),
            (
                march_date(10),
                "shop",
                "2025-03-12.json",
                1,
                19.0,
                parse_utc("2025-03-12"),
            ),
        ],
    ),
    "schema_rename_candidates": Example(
        {
            "order_feed": make_archive_rows(
                {
                    "a.json": [line("A", without=["quantity"], qty=1)] * 9
                    + [line("A", qty=1)],
                    "b.json": [line("A", without=["region"], area="x")] * 8
                    + [line("A", area="x")],
                }
            )
        },
        [("quantity", "qty", 10, 9, 1, 0.9)],
    ),
    "rule_scorecard": Example(
        make_order_tables(
            *make_events(2, "A"),
            event("B", region=None),
            event("C", "2025-03-12", region=None, quantity=0),
        ),
        [
            (1, "NULL_ORDER_ID", 4, 0, 0, 0.0, None, 1.0),
            (4, "NULL_REGION", 4, 2, 1, 19.0, parse_utc("2025-03-12"), 0.5),
            (8, "INVALID_QUANTITY", 4, 1, 0, 0.0, parse_utc("2025-03-12"), 0.75),
        ],
        "rule_no = 1 OR failure_count > 0",
    ),
    "stream_replay_dedup": Example(
        make_order_tables(
            event("A", "2025-01-01", unit_price=nan, status=None),
            event(
                "A",
                "2025-06-30",
                unit_price=nan,
                status=None,
                region="FENLAND",
                order_ts="2025-03-10T10:00+01:00",
            ),
            event("A", "2025-01-01", unit_price=0.0),
            event("A", "2025-06-30", unit_price=-0.0),
            event("A", "2025-06-30", customer_id="cu-1"),
            event(" ", "2025-01-01"),
            *[event(" ")] * 2,
        ),
        [
            make_typed_order("A", nan, None),
            make_typed_order("A", 0.0),
            make_typed_order("A", customer="cu-1"),
            *[make_typed_order(" ")] * 3,
        ],
    ),
    "stream_quality_windows": Example(
        make_order_tables(
            event("A", "2025-06-01", order_ts="2025-03-10T23:59:59Z"),
            event("A", order_ts=None),
        ),
        [
            ("shop", parse_utc("2025-03-10"), 1, 0, 1.0),
            *(
                ("shop", parse_utc(f"2025-03-10T{hour}:00"), 2, 1, 0.5)
                for hour in ("06", "12", "18")
            ),
            ("shop", parse_utc("2025-03-11"), 1, 1, 0.0),
        ],
    ),
    "stream_schema_drift_alerts": Example(
        {
            "order_feed": [
                *make_archive_rows(
                    {"a.json": [line("A", quantity="2", without=["status"])]},
                    "2025-07-02",
                ),
                *make_archive_rows(
                    dict.fromkeys(
                        ["c.json", "b.json"],
                        [line("A", quantity=2.0, unit_price=1, region=None)],
                    )
                ),
                *make_archive_rows(
                    {"d.json": [line("A", note=None, _trace=1), "no JSON"]}
                ),
            ]
        },
        [
            ("quantity", "WRONG_TYPE", 3, JULY_1, "b.json"),
            ("status", "MISSING_FIELD", 1, JULY_2, "a.json"),
            ("note", "EXTRA_FIELD", 1, JULY_1, "d.json"),
        ],
    ),
    "stream_fix_match": Example(
        {
            **make_order_tables(
                *[event("A", region=None)] * 2,
                event("B", "2025-06-01", region=None),
                event(" "),
                event("sound"),
            ),
            "order_fixes": [
                make_fix(1, "A", "2025-03-10T23:59:59.999999"),
                *[make_fix(2, "A", "2025-03-11")] * 2,
                make_fix(3, "A", "2025-03-18", "DELETE"),
                make_fix(4, "A", "2025-03-18T00:00:00.000001"),
                make_fix(5, " "),
                make_fix(6, "sound"),
            ],
        },
        [
            *[("A", INGESTED, ["NULL_REGION"], 2, "REPLACE", INGESTED)] * 2,
            *[("A", INGESTED, ["NULL_REGION"], 3, "DELETE", parse_utc("2025-03-18"))]
            * 2,
            ("B", parse_utc("2025-06-01"), ["NULL_REGION"], None, None, None),
            (" ", INGESTED, ["NULL_ORDER_ID"], None, None, None),
        ],
    ),
    "bronze_undeclared_values": Example(
        {
            "order_feed": make_archive_rows(
                {
                    "a.json": [
                        '{"order_id":"A","n":1,"_t":" x ","m":1.50,"z":null,"b":1,"b":true}',
                        '{"order_id":"B","n":2.5,"m":{"k":[1.0]},"a/b":{"~":[null,7],"K":"q\\""}}',
                        '{"order_id":"C","a/b":{"k":false}}',
                        '{"n":',
                    ]
                }
            )
        },
        [
            ("a.json", "A", "n", "double", "/n", None, 1.0, None, None),
            ("a.json", "B", "n", "double", "/n", None, 2.5, None, None),
            ("a.json", "A", "_t", "string", "/_t", None, None, None, " x "),
            ("a.json", "A", "m", "string", "/m", None, None, None, "1.50"),
            ("a.json", "B", "m", "string", "/m", None, None, None, '{"k":[1.0]}'),
            ("a.json", "A", "b", "boolean", "/b", None, None, True, None),
            *(
                (
                    "a.json",
                    order_id,
                    "a/b",
                    "struct<K:string,k:boolean,~:array<bigint>>",
                    *leaf,
                )
                for order_id, *leaf in (
                    ("B", "/a~1b/~0/1", 7, None, None, None),
                    ("B", "/a~1b/K", None, None, None, 'q"'),
                    ("C", "/a~1b/k", None, None, False, None),
                )
            ),
        ],
    ),
    "bronze_mapping_replay": Example(
        {
            "order_feed": make_archive_rows(
                {
                    "a.json": [
                        line(
                            "A",
                            without=["quantity"],
                            region=None,
                            qty="3",
                            sales_area="moor",
                        ),
                        line("B", without=["quantity"], qty="two"),
                        line("C", quantity="", qty=3),
                        line("D", without=["quantity"], qty=None, QTY=3),
                    ]
                }
            )
        },
        [
            (
                "a.json",
                "A",
                "MOOR",
                3,
                29.0,
                ["NULL_REGION", "NULL_QUANTITY"],
                [],
                "PASS",
            ),
            (
                "a.json",
                "B",
                "FENLAND",
                None,
                None,
                ["NULL_QUANTITY"],
                ["NULL_QUANTITY"],
                "FAIL",
            ),
        ],
    ),
    "quarantine_source_trace": Example(
        {
            "order_feed": [
                *make_archive_rows(
                    {"50% a.json": ["", line("A"), f" {line('B')} "]},
                    "2025-07-03T23:59:59",
                    step=5,
                ),
                *make_archive_rows({"b.json": [line("B")]}, "2025-07-04"),
            ]
        },
        [
            (
                "2025-07-03/orders/50% a.json",
                3,
                f" {line('B')} ",
                "B",
                ["DUPLICATE_ORDER_ID"],
            ),
            ("2025-07-04/orders/b.json", 1, line("B"), "B", ["DUPLICATE_ORDER_ID"]),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, data_root, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name, tmp_dir):
        tables_dir = write_tables(
            EXAMPLES[name].tables, tmp_dir, like=f"{data_root}/sf0.001"
        )
        return (
            QUERIES[name](spark, tables_dir)
            .filter(EXAMPLES[name].where)
            .toArrow()
            .to_pylist()
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
