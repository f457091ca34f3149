from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import copysign, inf, nan

import pyarrow as pa
import pytest

from siftgate.functions.casts import parse_slashed_timestamp, cast_string
from siftgate.functions.dates import utc_date, utc_month, utc_week
from siftgate.functions.money import round_cents, sum_money
from siftgate.functions.sql import literal, quoted
from siftgate.operators.silver import cast_to_silver_schema
from tests.building import parse_utc
from tests.comparing import assert_same_rows, collect_as_dicts

TIMESTAMP_CASES = {
    "2025-03-10T09:00:05Z": parse_utc("2025-03-10T09:00:05"),
    "2025-03-10 09:00:05": parse_utc("2025-03-10T09:00:05"),
    "2025-03-10T09:00:05.1234567+01:30": parse_utc("2025-03-10T07:30:05.123456"),
    "2025-03-10T09:00:05.5": parse_utc("2025-03-10T09:00:05.5"),
    "2025-03-10T09:00-0200": parse_utc("2025-03-10T11:00"),
    "2025-03-10T09:00Z": parse_utc("2025-03-10T09:00"),
    "2025-03-10T09:00:00+02": parse_utc("2025-03-10T07:00"),
    "\t2025-03-10T09:00 \n": parse_utc("2025-03-10T09:00"),
    " 2025-03-10T09:00:00.25Z ": parse_utc("2025-03-10T09:00:00.25"),
    f" 2025-03-10T09:00:00.{'0' * 500}+01:00": parse_utc("2025-03-10T08:00"),
    "2024-02-29": parse_utc("2024-02-29"),
    "2025-03": parse_utc("2025-03-01"),
    "2025": parse_utc("2025-01-01"),
    **dict.fromkeys(
        [
            "2025-02-29",
            "2025-13-01",
            "2025-03-10T24:00:00Z",
            "2025-03-10T09:00:00+19:00",
            "2025-03-10Z",
        ]
    ),
    **dict.fromkeys(
        [
            "10/03/2025",
            "1741597200",
            "123456",
            "10:30",
            "0000-01-01",
            "now",
            "epoch",
            "",
            None,
        ]
    ),
}
INTEGER_CASES = {
    " +2 ": 2,
    "007": 7,
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", "2.5", "2.0", "1e1", "two", "٢", "- 2", "", None]),
}
DOUBLE_CASES = {
    "\t1.5 ": 1.5,
    ".5": 0.5,
    "5.": 5.0,
    "-1E+2": -100.0,
    "NaN": nan,
    "-Infinity": -inf,
    **dict.fromkeys(["12,40", "$7", "10%", "7d", "1f", "0x1p3", ".", "", None]),
}


def evaluate(spark, expression: str, values) -> list[dict]:
    return collect_as_dicts(
        spark.createDataFrame(pa.table({"x": list(values)}))
        .coalesce(1)
        .selectExpr("x", f"{expression} y")
    )


@pytest.mark.parametrize(
    ("target", "cases"),
    [("timestamp", TIMESTAMP_CASES), ("int", INTEGER_CASES), ("double", DOUBLE_CASES)],
)
def test_cast_string_parses_valid_values_and_returns_null_otherwise(
    shuffling_spark, target, cases
):
    assert_same_rows(
        evaluate(shuffling_spark, cast_string("x", target), cases), cases.items()
    )


def test_slashed_timestamps_are_parsed_month_first_in_utc(shuffling_spark):
    cases = {
        "3/14/2025 9:05": parse_utc("2025-03-14T09:05"),
        "12/01/2025 23:59": parse_utc("2025-12-01T23:59"),
        **dict.fromkeys(
            [
                "14/3/2025 9:05",
                "2/30/2025 9:05",
                "3/14/25 9:05",
                "3/14/2025 9:5",
                "3/14/2025 24:00",
            ]
        ),
    }
    assert_same_rows(
        evaluate(shuffling_spark, parse_slashed_timestamp("x"), cases), cases.items()
    )


def test_cast_to_silver_schema_accepts_any_source_type(shuffling_spark):
    raw_df = shuffling_spark.sql("""
        SELECT 7 AS order_id, TIMESTAMP_NTZ'2025-03-10 09:00:00' AS order_ts, 'straße' AS region,
               3000000000 AS quantity, array(1.5) AS unit_price, named_struct('a', 1) AS discount_amount,
               'ignored' AS Status""")
    expected = (
        "7",
        None,
        parse_utc("2025-03-10T09:00"),
        "STRASSE",
        None,
        None,
        None,
        0.0,
        None,
    )
    assert_same_rows(cast_to_silver_schema(raw_df, keep=[]), [expected])


def test_date_truncation_uses_utc_before_and_after_epoch(shuffling_spark):
    dates_expr = f"array({utc_date('x')}, {utc_week('x')}, {utc_month('x')})"
    cases = {
        parse_utc("2025-04-01T00:00"): [
            date(2025, 4, 1),
            date(2025, 3, 31),
            date(2025, 4, 1),
        ],
        parse_utc("1969-12-31T23:59:59.5"): [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }
    assert_same_rows(evaluate(shuffling_spark, dates_expr, cases), cases.items())


def test_round_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    rng = random.Random(0)
    amounts = [1.005, -1.005, 2.675, 0.005, -0.001, 1e15 + 0.125]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(1, 19)
        for _ in range(500)
    ]
    for row in evaluate(spark, round_cents("x"), amounts):
        expected = (
            float(Decimal(repr(row["x"])).quantize(Decimal("0.01"), ROUND_HALF_UP))
            + 0.0
        )
        assert (row["y"], copysign(1, row["y"])) == (expected, copysign(1, expected))
    passthrough_values = [nan, inf, -inf, None]
    assert_same_rows(
        evaluate(spark, round_cents("x"), passthrough_values),
        zip(passthrough_values, passthrough_values),
    )


def test_sum_money_is_exact_to_the_cent(spark):
    assert spark.range(1_000_003).selectExpr(sum_money("0.1d")).first()[0] == 100_000.3


def test_sql_literals_and_identifiers_round_trip_special_characters(shuffling_spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a\nb",
        "%_\\%",
        0.1,
        -inf,
        7,
        True,
        date(2025, 3, 1),
        None,
    ]
    values.append(datetime.fromisoformat("2025-03-01T10:00+02:00"))
    columns = [f"a`b.{i}" for i in range(len(values))]
    df = shuffling_spark.range(1).selectExpr(
        *(
            f"{literal(value)} AS {quoted(column)}"
            for column, value in zip(columns, values)
        )
    )
    assert collect_as_dicts(df) == [dict(zip(columns, values))]
