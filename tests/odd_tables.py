"""A complete set of synthetic input tables in which nearly every row is an edge case."""

from __future__ import annotations

import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siftgate.sources.invoices import INVOICE_HEADER
from tests.building import make_archive_rows, parse_utc, event, make_fix, line

EDGE_CASE_VALUES = {
    "customer_id": [None, "", "  ", "cu-1", "CU-2"],
    "order_ts": [
        None,
        "",
        "soon",
        "2025",
        "2025-03",
        "2025-02-30",
        "10/03/2025 09:00",
        "1741597200",
        " 2025-03-31T23:30-02:00 ",
        "2025-03-01 00:10:00+05:30",
        "2025-03-10T09:04:59.999Z",
        "1969-12-31T23:59:59Z",
        "2099-12-31",
    ],
    "region": [None, "", "fenland ", "Côte", "\U0001f30d", "Ａ"],
    "product_id": [None, "", "pr-1", "PR-2", "PR-9"],
    "quantity": [None, 0, -1, 1, 2**31 - 1, 2**31, -(2**63)],
    "unit_price": [None, 0.0, -0.0, -0.01, 1.0025, 9.995, nan, inf, -inf],
    "discount_amount": [None, 0.0, -1.0, 20.001, 500.0, nan],
    "status": [None, "", " paid", "Returned", "CREATED", "lost"],
    "_source_system": ["", "Shop", "till's"],
}
SAMPLE_DATES = [
    "2025-01-31T23:59:59.999999",
    "2025-03-10",
    "2025-03-11",
    "2025-03-12",
    "2025-04-01",
    "2025-06-01",
]


def make_edge_case_events(count: int = 400, seed: int = 1) -> list[dict]:
    """Generate order events with every type of data quality issue and unique, duplicate, padded, placeholder or missing IDs."""
    rng = random.Random(seed)
    events = []
    for i in range(count):
        random_ids = [f"SO-{rng.randrange(count)}" for _ in range(6)]
        edge_case_ids = [None, "", " ", "UNASSIGNED", f"so-{i - 1} ", *random_ids]
        order_id = f"SO-{i}" if rng.random() < 0.7 else rng.choice(edge_case_ids)
        overrides = {
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.2
        }
        events.append(event(order_id, rng.choice(SAMPLE_DATES), **overrides))
    return events + events[: count // 20]


def make_edge_case_fixes(count: int = 150, seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    fixes = []
    for fix_id in range(count):
        order_id = rng.choice(
            [
                None,
                " ",
                "UNASSIGNED",
                *(f"SO-{rng.randrange(200) * 3}" for _ in range(12)),
            ]
        )
        fix_type = rng.choice(
            ["REPLACE", "REPLACE", "REPLACE", "DELETE", "replace", None]
        )
        overrides = {
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.1
        }
        sent_at = rng.choice(
            [*SAMPLE_DATES, "2025-03-18", "2025-03-18T00:00:00.000001"]
        )
        fixes.append(make_fix(fix_id, order_id, sent_at, fix_type, **overrides))
    return fixes + fixes[:20]


def make_edge_case_feed() -> list[dict]:
    # The malformed lines are intentional.
    valid_lines = [line("F-1"), line("F-2", unit_price=2.5), "", line("SO-5")]
    schema_drift_lines = [
        line("F-3", quantity="3", unit_price=" 1e1 ", discount_amount="10%"),
        line("F-4", quantity="2.5", unit_price="12,40", order_ts=""),
        line("F-5", without=["quantity"], qty=2, customer_id=77),
        line("F-6", quantity=2**31, unit_price=True, region=["a", "b"]),
        line("F-7", ship={"days": 1, "by": None}, tags=[], _trace="x", coupon=None),
        line(
            "F-8",
            ship={"days": 1.5, "by": "van"},
            tags=["a"],
            **{"Order_ID": "x", "gift note": 'é\n"', "": 1},
        ),
        line(
            "F-9",
            unit_price="NaN",
            _source_file="forged.json",
            is_duplicate_order_id=True,
        ),
        line("F-10")[:-1] + ',"status":"lost"}',
        f"  {line('F-11', status=None, discount_amount=None)}\t",
        "{}",
    ]
    malformed_lines = [
        line("F-12")[:40],
        line("F-13") + " and more",
        f"[{line('F-14')}]",
        "null",
        "7",
        "no JSON",
        " \t ",
    ]
    return [
        *make_archive_rows(
            {"first.json": valid_lines, "50% off = a+b #1.json": schema_drift_lines},
            "2025-07-02",
        ),
        *make_archive_rows(
            {
                "again.json": valid_lines,
                "reversed.json": valid_lines[::-1],
                "_empty.json": ["", " "],
            },
            "2025-07-15",
        ),
        *make_archive_rows(
            {
                "gaps.json": valid_lines,
                ".broken.json": malformed_lines,
                "größe.json": [line("F-15")],
            },
            "2025-07-20",
            step=3,
        ),
        *make_archive_rows({"größe (1).json": [line("F-15")]}, "2025-07-21"),
    ]


def make_edge_case_invoices() -> list[dict]:
    # The malformed lines are intentional.
    lines = [
        INVOICE_HEADER,
        "I1,S1,plain,2,3/14/2025 9:05,1.25,C1,Norway",
        'I1,S2,"a ""big"", red cup", 3 ,12/1/2025 23:59,1e1,C1, norway',
        "I1,S2,same stock code again,1,3/14/2025 9:05,1,C1,Norway",
        "CN2,S1,credit note,-2,3/14/2025 9:05,1.25,C1,Norway",
        'I3,,"",1,2/30/2025 9:05,"1,5",,',
        "#4,S1,back\\slash,1,3/14/2025 24:00,0,C2,Éire",
        "I5,S1,too few",
        "I6,S1,too,many,1,3/14/2025 9:05,1,C1,Norway",
        INVOICE_HEADER,
        ",,,,,,,",
        "",
        "   ",
    ]
    return make_archive_rows({"a.csv": lines, "only header.csv": [INVOICE_HEADER]})


def make_edge_case_trips() -> list[dict]:
    pickup_ts = parse_utc("2025-03-10T23:50")
    defaults = {
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=20),
        "pickup_zone": "Quay",
        "payment_type": "CARD",
        "passenger_count": 1,
        "total_amount": 12.5,
    }
    row_overrides = [
        {},
        {"trip_id": 0},
        {"pickup_ts": None, "pickup_zone": None},
        {"dropoff_ts": pickup_ts - timedelta(seconds=1)},
        {"payment_type": "card"},
        {"payment_type": None, "total_amount": None},
        {"passenger_count": 0},
        {"total_amount": nan, "pickup_zone": "Hill"},
    ]
    return [
        {"trip_id": trip_id, **defaults, **overrides}
        for trip_id, overrides in enumerate(row_overrides)
    ]


def make_edge_case_rules() -> list[dict]:
    rules = [
        ("taxi_trips", "trip_id", "UNIQUE", "FAIL", {}),
        ("taxi_trips", "pickup_ts", "NOT_NULL", "FAIL", {}),
        (
            "taxi_trips",
            "dropoff_ts",
            "NOT_BEFORE",
            "FAIL",
            {"other_column": "pickup_ts"},
        ),
        ("taxi_trips", "payment_type", "ONE_OF", "WARN", {"allowed": ["CARD", None]}),
        ("taxi_trips", "passenger_count", "MIN", "WARN", {"bound": 0.5}),
        ("taxi_trips", "total_amount", "MAX", "WARN", {"bound": 1e9}),
        ("taxi_trips", "pickup_zone", "MIN", "FAIL", {"bound": 1.0}),
        ("taxi_trips", "TRIP_ID", "UNIQUE", "FAIL", {}),
        ("taxi_trips", "dropoff_zone", "NOT_NULL", "fail", {}),
        ("raw_orders", "order_amount", "MAX", "FAIL", {"bound": 100.0}),
        ("raw_orders", "unit_price", "MIN", "FAIL", {"bound": nan}),
        ("raw_orders", "status", "ONE_OF", "WARN", {"allowed": []}),
        ("raw_orders", "customer_id", "UNIQUE", "WARN", {}),
        (
            "raw_orders",
            "_ingestion_ts",
            "NOT_BEFORE",
            "FAIL",
            {"other_column": "order_ts"},
        ),
        ("raw_orders", "order_ts", "NOT_BEFORE", "FAIL", {"other_column": "region"}),
        ("raw_orders", "promo_code", "NOT_NULL", "FAIL", {}),
        ("raw_orders", "quantity", "MAX", "FAIL", {}),
    ]
    columns = ("dataset", "column_name", "rule_kind", "severity")
    return [
        {
            "rule_id": -i,
            "reason_code": f"it's ${{{rule[2]}}}",
            **dict(zip(columns, rule)),
            **parameters,
        }
        for i, (*rule, parameters) in enumerate(rules)
    ]


def make_edge_case_tpch_tables() -> dict[str, list[dict]]:
    defaults = {
        "l_partkey": 1,
        "l_quantity": 3.0,
        "l_extendedprice": 10.0,
        "l_discount": 0.1,
        "l_returnflag": "R",
    }
    row_overrides = [
        *({"l_orderkey": key} for key in range(1, 7)),
        *({"l_quantity": quantity} for quantity in (None, 0.5, 2.9, -1.0, nan, 3e9)),
        {"l_linenumber": None},
        {"l_linenumber": 0},
        {"l_discount": None, "l_returnflag": None},
    ]
    order_date = parse_utc("2025-03-10").replace(tzinfo=None)
    return {
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": i, **defaults, **overrides}
            for i, overrides in enumerate(row_overrides)
        ],
        "orders": [
            {"o_orderkey": key, "o_custkey": customer_key, "o_orderdate": order_date}
            for key, customer_key in enumerate([1, 2, 3, 99, None], start=1)
        ],
        "customer": [
            {"c_custkey": key, "c_nationkey": nation_key}
            for key, nation_key in enumerate([1, 2, None], start=1)
        ],
        "nation": [
            {"n_nationkey": 1, "n_regionkey": 1},
            {"n_nationkey": 2, "n_regionkey": 9},
        ],
        "region": [{"r_regionkey": 1, "r_name": "Europe"}],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "raw_orders": make_edge_case_events(),
        "order_fixes": make_edge_case_fixes(),
        "order_feed": make_edge_case_feed(),
        "invoice_csv": make_edge_case_invoices(),
        "taxi_trips": make_edge_case_trips(),
        "quality_rules": make_edge_case_rules(),
        "product_catalog": [
            {"product_id": "PR-1", "retired_on": date(2025, 4, 1)},
            {"product_id": "PR-2"},
        ],
        **make_edge_case_tpch_tables(),
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path, like: str) -> str:
    """Write each table as Parquet using its schema from the `like` directory. Missing columns are written as null."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
