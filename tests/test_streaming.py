"""Streaming queries produce the same tables regardless of arrival order or micro-batch replay."""

from __future__ import annotations

import random
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from siftgate import tables
from siftgate.plans.gold_refresh import read_daily_gold
from siftgate.plans.stages import read_validation_results
from siftgate.queries.sql import load_sql
from siftgate.streaming.control import StreamLauncher, await_all
from siftgate.streaming.fix_matching import start_fix_matching, write_unmatched_failures
from siftgate.streaming.gates import (
    start_daily_gold,
    start_replay_filter,
    start_row_gate,
)
from siftgate.streaming.ingest import start_bronze_ingest
from siftgate.streaming.monitors import start_incidents
from tests.building import (
    FIXES_SCHEMA,
    RAW_ORDERS_SCHEMA,
    write_text_files,
    event,
    line,
)
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import (
    make_edge_case_events,
    make_edge_case_fixes,
    make_edge_case_tables,
    write_tables,
)


class FileStreamSource:
    """A Parquet input directory that tests write rows to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema=RAW_ORDERS_SCHEMA):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(from_arrow_schema(schema)).parquet(
            str(folder)
        )

    def receive(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, self.schema),
            self.folder / f"{file_index}.parquet",
        )


def split_alternating_rows(rows: list) -> tuple[list, list]:
    rows = random.Random(0).sample(rows, len(rows))
    return rows[::2], rows[1::2]


def run_with_crash_recovery(start_queries, batches, folder) -> None:
    """Run each micro-batch, then replay the last one by restarting from a checkpoint that lacks its commit."""
    for batch in batches:
        for source, rows in batch.items():
            source.receive(rows)
        await_all(*start_queries(StreamLauncher(str(folder / "progress"))))
    last_batch_id = str(len(batches) - 1)
    shutil.copytree(
        folder / "progress",
        folder / "crashed",
        ignore=lambda parent, _: (
            [last_batch_id, f".{last_batch_id}.crc"]
            if parent.endswith("commits")
            else []
        ),
    )
    restarted_queries = start_queries(StreamLauncher(str(folder / "crashed")))
    await_all(*restarted_queries)
    assert all(
        query.recentProgress[0].batchId == int(last_batch_id)
        for query in restarted_queries
    )


@pytest.fixture(scope="module")
def assert_as_stated(data_root, tmp_path_factory):
    tables_dir = write_tables(
        make_edge_case_tables(),
        tmp_path_factory.mktemp("odd"),
        like=f"{data_root}/sf0.001",
    )

    def assert_matches_reference_sql(actual_df, query_name):
        expected = run_sql(load_sql(query_name), tables_dir)
        assert expected.num_rows
        assert_same_rows(actual_df.select(*expected.column_names), expected.to_pylist())

    return assert_matches_reference_sql


def test_row_gate_writes_each_event_exactly_once(
    spark, warehouse, tmp_path, assert_as_stated
):
    source = FileStreamSource(spark, tmp_path / "inbox")
    batches = [
        {source: events} for events in split_alternating_rows(make_edge_case_events())
    ]
    run_with_crash_recovery(
        lambda launcher: [start_row_gate(source.stream, warehouse, launcher, "run")],
        batches,
        tmp_path,
    )
    assert_as_stated(
        read_validation_results(
            warehouse, tables.ACCEPTED_EVENTS, tables.QUARANTINE_EVENTS
        ),
        "stream_row_gate",
    )


def test_fixes_are_matched_regardless_of_arrival_order(
    spark, warehouse, tmp_path, assert_as_stated
):
    order_source = FileStreamSource(spark, tmp_path / "orders")
    fix_source = FileStreamSource(spark, tmp_path / "fixes", FIXES_SCHEMA)
    (early_fixes, late_fixes), (early_orders, late_orders) = split_alternating_rows(
        make_edge_case_fixes()
    ), split_alternating_rows(make_edge_case_events())
    run_with_crash_recovery(
        lambda launcher: [
            start_fix_matching(
                order_source.stream, fix_source.stream, warehouse, launcher
            )
        ],
        [
            {fix_source: early_fixes},
            {order_source: early_orders},
            {order_source: late_orders, fix_source: late_fixes},
        ],
        tmp_path,
    )
    write_unmatched_failures(warehouse)
    matched_df = warehouse.read(tables.FIX_MATCHES)
    unmatched_df = warehouse.read(tables.UNANSWERED_FAILURES)
    assert not matched_df.isEmpty()
    assert_as_stated(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True),
        "stream_fix_match",
    )


def test_late_rows_merge_and_split_incidents(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox")
    launcher = StreamLauncher(str(tmp_path / "progress"))

    def ingest_and_get_incidents(events):
        source.receive(events)
        await_all(start_incidents(source.stream, warehouse, launcher))
        incidents = warehouse.read(tables.QUALITY_INCIDENTS).collect()
        return sorted((row.first_date.day, row.last_date.day) for row in incidents)

    def make_invalid_events(day):
        return [event("A", f"2025-03-0{day}", region=None)] * 2

    assert ingest_and_get_incidents(
        make_invalid_events(1) + make_invalid_events(3)
    ) == [(1, 1), (3, 3)]
    assert ingest_and_get_incidents(make_invalid_events(2)) == [(1, 3)]
    assert ingest_and_get_incidents(
        [event("A", "2025-03-02"), event("A", "2025-03-03")] * 9
    ) == [(1, 1)]
    assert ingest_and_get_incidents([event("A", "2025-03-01")] * 9) == []


def test_running_stream_retracts_order_when_duplicate_id_arrives(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "inbox")
    source.receive([event("A")])
    query = start_daily_gold(
        source.stream,
        warehouse,
        StreamLauncher(str(tmp_path / "progress"), interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert_same_rows(read_daily_gold(warehouse), [(date(2025, 3, 10), 1, 19.0, 1)])
        spark.read.parquet(str(source.folder)).write.mode("append").parquet(
            str(source.folder)
        )
        query.processAllAvailable()
        assert read_daily_gold(warehouse).isEmpty()
    finally:
        query.stop()


def test_each_file_is_ingested_once_despite_schema_drift(warehouse, tmp_path):
    loads = [
        {"a.json": [line("A")]},
        {"b.json": [line("A", quantity="two", coupon=[1])]},
        {},
    ]
    for load_no, files in enumerate(loads, start=1):
        write_text_files(tmp_path / "orders", files)
        await_all(
            start_bronze_ingest(
                str(tmp_path),
                warehouse,
                StreamLauncher(str(tmp_path / "progress")),
                load_no,
            )
        )
    assert_same_rows(
        warehouse.read(tables.BRONZE).select(
            "_source_file", "_load_no", "quantity", "_other_fields"
        ),
        [("a.json", 1, "2", None), ("b.json", 2, "two", '{"coupon":[1]}')],
    )


def test_gold_can_be_streamed_from_a_streamed_bronze_table(spark, warehouse, tmp_path):
    launcher = StreamLauncher(str(tmp_path / "progress"))
    # The last line is intentionally truncated.
    write_text_files(
        tmp_path / "orders",
        {"a.json": [line("A"), line("B", quantity="3"), '{"order_id": "C']},
    )
    await_all(start_bronze_ingest(str(tmp_path), warehouse, launcher))
    await_all(
        start_daily_gold(
            spark.readStream.table(warehouse.name(tables.BRONZE)), warehouse, launcher
        )
    )
    assert_same_rows(read_daily_gold(warehouse), [(date(2025, 3, 10), 2, 48.0, 1)])


def test_dates_outside_python_datetime_range_do_not_block_stream(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "inbox")
    launcher = StreamLauncher(str(tmp_path / "progress"))
    underflow_event = event("A", order_ts="0001-01-01T00:00:00+01:00")
    overflow_event = event("B", order_ts="9999-12-31T23:59:59-05:00")
    for events, expected_dates in (
        ([underflow_event, overflow_event], ["0000-12-31", "+10000-01-01"]),
        ([overflow_event], ["0000-12-31"]),
    ):
        source.receive(events)
        await_all(
            *(
                start_query(source.stream, warehouse, launcher)
                for start_query in (start_daily_gold, start_replay_filter)
            )
        )
        assert_same_rows(
            read_daily_gold(warehouse).selectExpr("string(order_date)"),
            zip(expected_dates),
        )
        assert warehouse.read(tables.DISTINCT_EVENTS).count() == 2
