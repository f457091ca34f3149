"""Tests for ingesting order files into Bronze. The malformed input lines are intentional."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import AnalysisException

from siftgate.functions import json_records
from siftgate.schemas import (
    MALFORMED_LINE,
    ORDER_COLUMNS,
    OTHER_FIELDS,
    SHAPE,
    SOURCE_PATH,
)
from siftgate.sources.invoices import INVOICE_HEADER, read_invoice_files
from siftgate.sources.landing import (
    filter_files_by_landing_time,
    read_lines,
    read_numbered_lines,
    restore_by_date,
    restore_files,
)
from siftgate.sources.order_files import (
    parse_with_declared_schema,
    parse_order_lines,
    read_order_files,
)
from tests.building import (
    ARCHIVE_SCHEMA,
    make_archive_rows,
    parse_utc,
    write_text_files,
    line,
    table,
)
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.odd_tables import make_edge_case_feed


def create_archive_df(spark, lines):
    return table(spark, make_archive_rows({"a.json": lines}), ARCHIVE_SCHEMA)


def test_values_preserve_their_raw_text(spark):
    cases = {
        "12345678.50": "12345678.50",
        "1E+2": "1E+2",
        "-0": "-0",
        "9" * 5000: "9" * 5000,
        "NaN": "NaN",
        "false": "false",
        "null": None,
        r'" \u00e9\"\n"': ' é"\n',
        r'"\ud83c\udf0d \ud83c \\ud83c"': "\U0001f30d \N{REPLACEMENT CHARACTER} \\ud83c",
        '{"a": [1.50, "x", null]}': '{"a":[1.50,"x",null]}',
    }
    bronze_df = parse_order_lines(
        create_archive_df(
            spark,
            [
                f'{{"quantity": "first", "quantity": {raw_value}}}'
                for raw_value in cases
            ],
        )
    )
    assert_same_rows(
        bronze_df.select("quantity", MALFORMED_LINE),
        [(text, None) for text in cases.values()],
    )


def test_random_records_round_trip_through_bronze(spark):
    rng = random.Random(0)
    field_names = [
        *ORDER_COLUMNS,
        "Status",
        "",
        "a.b",
        'say "hi"',
        SHAPE,
        OTHER_FIELDS,
        "_source_file",
    ]

    def make_record(depth):
        return {
            name: make_value(depth)
            for name in rng.sample(field_names, rng.randrange(6))
        }

    def make_value(depth):
        if depth and rng.random() < 0.3:
            return rng.choice(
                [
                    make_record(depth - 1),
                    [make_value(depth - 1) for _ in range(rng.randrange(3))],
                ]
            )
        text = "".join(
            rng.choices(
                'a1 "\\\n{}[]:,\N{EARTH GLOBE EUROPE-AFRICA}', k=rng.randrange(5)
            )
        )
        return rng.choice(
            [
                None,
                True,
                False,
                "true",
                "1",
                text,
                rng.getrandbits(70),
                rng.gauss(0, 1e-5),
            ]
        )

    def rebuild_record(row):
        field_types = json.loads(row[SHAPE])
        declared_fields = {
            name: (
                row[name] if field_types[name] in ("", None) else json.loads(row[name])
            )
            for name in field_types.keys() & ORDER_COLUMNS
        }
        return declared_fields | json.loads(row[OTHER_FIELDS] or "{}")

    input_lines = [json.dumps(make_record(2), sort_keys=True) for _ in range(2000)]
    bronze_rows = collect_as_dicts(
        parse_order_lines(create_archive_df(spark, input_lines))
    )
    assert sorted(
        json.dumps(rebuild_record(row), sort_keys=True) for row in bronze_rows
    ) == sorted(input_lines)


def test_line_that_is_not_a_single_json_object_is_preserved_as_malformed(spark):
    malformed_lines = [
        '{"order_id": "A"',
        '{"order_id": "A"} x',
        '{"order_id": "A"}{"order_id": "B"}',
        '[{"order_id": "A"}]',
        "{'order_id': 'A'}",
        '{"quantity": 007}',
        '{"order_id": "A",}',
        '{"order_id": "raw\ttab"}',
        "null",
        "\N{NO-BREAK SPACE}",
        '{"a":' + "[" * 100_000,
        *(
            '{"a":' + "[" * 20_000 + inner + "]" * 20_000 + "}"
            for inner in ("1,", "1 2", '{"b"}', "{1:2}", '"', "01")
        ),
        '{"a":' + "[" * 20_000 + "]" * 20_000 + "} x",
    ]
    bronze_df = parse_order_lines(
        create_archive_df(spark, [*malformed_lines, "", " \t"])
    )
    assert_same_rows(
        bronze_df.select("order_id", MALFORMED_LINE),
        [(None, text) for text in malformed_lines],
    )


@pytest.mark.parametrize("depth", [5_000, 30_000])
def test_order_fields_are_parsed_alongside_deeply_nested_field(spark, depth):
    nested_json = '[1.50,{"a\\n":' * depth + "null" + "}]" * depth
    (row,) = parse_order_lines(
        create_archive_df(spark, [f'{line("A")[:-1]}, "deep" : {nested_json}}}'])
    ).collect()
    assert row[:9] == (
        "A",
        "CU-1",
        "2025-03-10T09:00:00Z",
        "Fenland",
        "PR-1",
        "2",
        "10.0",
        "1.0",
        "paid",
    )
    assert (
        row[OTHER_FIELDS] == f'{{"deep":{nested_json}}}' and row[MALFORMED_LINE] is None
    )


def test_flat_lines_bypass_the_decoder(spark, monkeypatch):
    def fail_on_decode(text):
        raise RuntimeError("reached the decoder")

    monkeypatch.setattr(json_records, "new_decoder", lambda: fail_on_decode)
    flat_lines = [
        line("A"),
        line("B", without=["status"], promo="a, b", gift=True),
        json.dumps({"quantity": -1e-7}),
    ]
    assert [
        row.quantity
        for row in parse_order_lines(create_archive_df(spark, flat_lines)).collect()
    ] == ["2", "2", "-1e-07"]
    with pytest.raises(Exception, match="reached the decoder"):
        parse_order_lines(create_archive_df(spark, [line("C", tags=[])])).collect()


def test_fast_path_matches_decoder_on_flat_lines(spark):
    rng = random.Random(1)
    field_names = [*ORDER_COLUMNS[:3], "x", "", "a order_id", ",", "}"]
    strings = ["", "é", "a,", ",", "}", "{", ":", "a:", "null", "order_id", " 1e3 "]
    values = [
        *map(json.dumps, strings),
        "0",
        "-12",
        "1.50",
        "1E+2",
        "0e0",
        "true",
        "false",
        "null",
    ]

    def make_flat_line():
        colon, comma = rng.choice([(":", ","), (": ", ", ")])
        members = (
            f'"{rng.choice(field_names)}"{colon}{rng.choice(values)}'
            for _ in range(rng.randrange(6))
        )
        return "{" + comma.join(members) + "}"

    def parse_lines(lines):
        rows = parse_order_lines(create_archive_df(spark, lines)).collect()
        decode_lossless = json.JSONDecoder(parse_float=str).decode
        return [
            (
                row[:9],
                decode_lossless(row[OTHER_FIELDS] or "null"),
                decode_lossless(row[SHAPE]),
            )
            for row in rows
        ]

    lines = [make_flat_line() for _ in range(3000)]
    # A leading space skips the fast path and forces the line through the decoder.
    assert parse_lines(lines) == parse_lines([f" {text}" for text in lines])


def test_files_are_read_with_fixed_schema_and_lineage_columns(spark, tmp_path):
    files = {
        "mon day.json": [line("A", quantity=2.5)],
        "100%+.json": [line("B", promo="X", **{"ORDER_ID": 1, "gift note": "hi"})],
        "notes.txt": [line("C")],
    }
    write_text_files(tmp_path, files)
    bronze_df = read_order_files(spark, str(tmp_path), source_system="shop")
    assert_same_rows(
        bronze_df.select(
            "order_id", "quantity", OTHER_FIELDS, "_source_file", "_source_system"
        ),
        [
            ("A", "2.5", None, "mon day.json", "shop"),
            (
                "B",
                "2",
                '{"promo":"X","ORDER_ID":1,"gift note":"hi"}',
                "100%+.json",
                "shop",
            ),
        ],
    )
    assert all(
        row[SOURCE_PATH] == f"file:{tmp_path}/{row['_source_file']}"
        for row in bronze_df.collect()
    )
    assert bronze_df.filter("_ingestion_ts IS NULL").isEmpty()


def test_bom_is_handled_consistently_in_files_and_archive(spark, tmp_path):
    bom_lines = [
        "\N{BYTE ORDER MARK}" + text for text in (line("A"), line("B"), "", "{")
    ]
    restore_files(create_archive_df(spark, bom_lines), str(tmp_path))
    for bronze_df in (
        read_order_files(spark, str(tmp_path)),
        parse_order_lines(create_archive_df(spark, bom_lines)),
    ):
        assert_same_rows(
            bronze_df.select("order_id", MALFORMED_LINE),
            [("A", None), ("B", None), (None, "{")],
        )


def test_reader_tolerates_bom_crlf_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(
        b'\xef\xbb\xbf{"region":"Moor"}\r\n{"region":"C\xf4te"}\r\n\xff\x00\r\n'
    )
    bronze_df = read_order_files(spark, str(tmp_path)).select("region", MALFORMED_LINE)
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert_same_rows(
        bronze_df,
        [
            ("Moor", None),
            (f"C{replacement_char}te", None),
            (None, f"{replacement_char}\0"),
        ],
    )


def test_undeclared_fields_are_stored_as_json_regardless_of_count(spark, tmp_path):
    extra_fields = {str(n): {"common": n, f"rare_{n}": n} for n in range(600)} | {
        "wide": {f"f{n}": n for n in range(600)}
    }
    write_text_files(
        tmp_path,
        {
            "a.json": [
                line(order_id, **fields) for order_id, fields in extra_fields.items()
            ]
        },
    )
    rows = collect_as_dicts(read_order_files(spark, str(tmp_path)))
    assert {
        row["order_id"]: json.loads(row[OTHER_FIELDS]) for row in rows
    } == extra_fields


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_order_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_order_files(spark, str(tmp_path / "absent"))


def test_lines_not_matching_declared_schema_are_rescued(spark):
    valid_line = line(
        "A", customer_id=77, unit_price=3, discount_amount=None, extra=[1]
    )
    mismatched_lines = [
        line("B", quantity="2"),
        line("C", quantity=2.0),
        line("D", quantity=2**63),
        line("E", unit_price=""),
    ]
    mismatched_lines.append(line("F", unit_price=float("nan")))
    parsed_df = parse_with_declared_schema(
        create_archive_df(spark, [valid_line, *mismatched_lines, "{"])
    )
    assert_same_rows(
        parsed_df.select(
            "order_id", "customer_id", "quantity", "unit_price", "rescued_line"
        ),
        [
            ("A", "77", 2, 3.0, None),
            *(
                (order_id, "CU-1", None, 10.0, text)
                for order_id, text in zip("BCD", mismatched_lines)
            ),
            ("E", "CU-1", 2, None, mismatched_lines[3]),
            ("F", "CU-1", 2, None, mismatched_lines[4]),
            (None, None, None, None, "{"),
        ],
    )


def test_restored_files_match_archive(spark, tmp_path):
    archive_df = table(spark, make_edge_case_feed(), ARCHIVE_SCHEMA)
    restore_files(archive_df, str(tmp_path), lines_per_part=2)
    assert_same_rows(
        read_lines(spark, str(tmp_path)).drop(SOURCE_PATH),
        archive_df.select("file_name", "line_text"),
    )


def test_reading_csv_restored_in_parts_skips_only_the_header(spark, tmp_path):
    lines = [
        INVOICE_HEADER,
        *(f"I{n},S,cup,1,3/14/2025 9:05,1,C,Norway" for n in range(9)),
    ]
    restore_files(
        table(spark, make_archive_rows({"a.csv": lines}), ARCHIVE_SCHEMA),
        str(tmp_path),
        INVOICE_HEADER,
        lines_per_part=3,
    )
    invoices_df = read_invoice_files(spark, str(tmp_path)).select(
        "invoice_no", "_source_file"
    )
    assert_same_rows(invoices_df, [(f"I{n}", "a.csv") for n in range(9)])


def test_landing_time_filter_selects_whole_files_by_earliest_line(spark):
    rows = [
        *make_archive_rows({"a.json": ["1"]}, "2025-07-01"),
        *make_archive_rows({"a.json": ["2"], "b.json": ["3"]}, "2025-07-09", 2),
    ]
    filtered_df = filter_files_by_landing_time(
        table(spark, rows, ARCHIVE_SCHEMA), end=parse_utc("2025-07-09")
    )
    assert_same_rows(filtered_df.select("line_text"), [("1",), ("2",)])


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session that splits small files across many tasks and uses small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_csv_reader_skips_only_first_line_and_blank_lines(splitting_spark, tmp_path):
    invoice_lines = [f"I{i},S,cup,1,3/14/2025 9:05,1,C,Norway" for i in range(500)]
    malformed_lines = [
        "\t",
        "x," * 21_000,
        '"x",' * 21_000,
        'I,S,"seven, not eight",1,1,C,Norway',
    ]
    files = {
        "a.csv": [INVOICE_HEADER, *invoice_lines[2:], "", "  ", *malformed_lines],
        "b.csv": ["", invoice_lines[0]],
    }
    write_text_files(tmp_path, files | {"c.csv": [INVOICE_HEADER, invoice_lines[1]]})
    assert_same_rows(
        read_invoice_files(splitting_spark, str(tmp_path)).select(
            "invoice_no", MALFORMED_LINE
        ),
        [
            *((f"I{i}", None) for i in range(500)),
            *((None, text) for text in malformed_lines),
        ],
    )


def test_line_positions_are_correct_across_splits_and_part_files(
    splitting_spark, tmp_path
):
    lines = [str(i) if i % 9 else "" for i in range(1, 3000)]
    write_text_files(tmp_path, {"a.json": lines, "b.json": lines[:5]})
    archive_df = table(
        splitting_spark,
        make_archive_rows({"a.json": lines, "b.json": lines[:5]}, step=3),
        ARCHIVE_SCHEMA,
    )
    for input_dir in (
        str(tmp_path),
        f"{restore_by_date(archive_df, 'orders', lines_per_part=700)}/*/orders",
    ):
        numbered_df = read_numbered_lines(splitting_spark, input_dir).select(
            "_line_position", "line_text"
        )
        assert_same_rows(numbered_df, [*enumerate(lines, 1), *enumerate(lines[:5], 1)])
