from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from siftgate import tables
from siftgate.__main__ import main
from siftgate.operators.gate import ORDER_RULES
from siftgate.operators.reconciliation import reconcile_gold, reconcile_row_counts
from siftgate.operators.rules import Rule
from siftgate.plans.catalog import get_layer_schemas
from siftgate.plans.recall import recall_files
from siftgate.plans.stages import (
    STAGES,
    StageFailedError,
    run_quality_stage,
    resume_run,
    run_batch,
    run_staged,
    run_stages,
    read_validation_results,
)
from siftgate.schemas import CLOCK_COLUMNS, SOURCE_PATH
from siftgate.sources.warehouse import CatalogWarehouse, FolderWarehouse
from tests.building import write_text_files, line
from tests.comparing import assert_same_rows

MONDAY_FILES = {
    "monday.json": [
        line("A"),
        line("B", region="moor", customer_id="CU-2"),
        line("C", quantity=0),
        line("D"),
    ]
}
# The last line is intentionally truncated.
TUESDAY_FILES = {
    "tuesday.json": [
        line("D"),
        line("E", order_ts="2025-03-11", quantity="3", coupon="X"),
        '{"order_id": "F',
    ]
}


@dataclass(frozen=True)
class FailingQuarantineWarehouse(CatalogWarehouse):
    writes: Counter = field(default_factory=Counter)

    def overwrite(self, table, df, partition_by=()):
        self.writes[table] += 1
        if table == tables.QUARANTINE:
            raise OSError("storage is unavailable")
        super().overwrite(table, df, partition_by)


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_text_files(landing_dir / "orders", MONDAY_FILES | TUESDAY_FILES)
    return landing_dir


@pytest.fixture(scope="module")
def finished(spark, raw_folder) -> CatalogWarehouse:
    warehouse = CatalogWarehouse.in_scratch(spark)
    run_staged(spark, "all", raw_folder, warehouse.namespace, "run-1")
    return warehouse


def assert_same_layers(actual, expected, *ignored_columns: str) -> None:
    for table in tables.LAYER_FOLDERS:
        actual_df, expected_df = (
            warehouse.read(table).drop(*CLOCK_COLUMNS, *ignored_columns)
            for warehouse in (actual, expected)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_gold_contains_only_approved_orders(finished):
    assert_same_rows(
        finished.read(tables.QUARANTINE).select("order_id"), zip(["C", "D", "D", None])
    )
    expected_daily = [(date(2025, 3, 10), 2, 38.0, 2), (date(2025, 3, 11), 1, 29.0, 1)]
    assert_same_rows(finished.read(tables.GOLD_DAILY), expected_daily)
    assert_same_rows(
        finished.read(tables.GOLD_REGION),
        [("FENLAND", 2, 5, 48.0), ("MOOR", 1, 2, 19.0)],
    )


def test_failed_schema_checks_are_recorded_without_failing_the_run(finished):
    assert_same_rows(
        finished.read(tables.SCHEMA_CHECKS)
        .filter("status <> 'PASS'")
        .select("layer", "column_name", "status"),
        [("raw", "quantity", "FAIL"), ("raw", "coupon", "WARN")],
    )


def test_running_stages_individually_matches_full_run(spark, raw_folder, finished):
    for stage in STAGES:
        run_staged(
            spark,
            stage,
            raw_folder if stage == "bronze" else None,
            "stage_by_stage",
            "run-1",
        )
    assert_same_layers(CatalogWarehouse(spark, "stage_by_stage"), finished)


def test_orc_folder_warehouse_matches_catalog_warehouse(
    spark, raw_folder, finished, tmp_path
):
    assert re.fullmatch(r"\d{14}", run_batch(spark, raw_folder, tmp_path, "orc"))
    assert list((tmp_path / "silver/orders_valid").glob("*.orc"))
    assert_same_layers(FolderWarehouse(spark, str(tmp_path), "orc"), finished, "run_id")


def test_second_run_fully_overwrites_first_run(warehouse, finished, tmp_path):
    for run_id, files in (("run-0", MONDAY_FILES), ("run-1", TUESDAY_FILES)):
        write_text_files(tmp_path / "orders", files)
        run_stages(warehouse, tmp_path, run_id=run_id)
    assert_same_layers(warehouse, finished, SOURCE_PATH)


def test_failed_stage_is_attempted_three_times_and_can_be_resumed(
    warehouse, raw_folder, finished
):
    failing_warehouse = FailingQuarantineWarehouse(warehouse.spark, warehouse.namespace)
    with pytest.raises(StageFailedError) as exc_info:
        run_stages(failing_warehouse, raw_folder, run_id="run-1")
    assert [
        failing_warehouse.writes[table]
        for table in (tables.SILVER, tables.QUARANTINE, tables.GOLD_DAILY)
    ] == [1, 3, 0]
    resume_run(warehouse, exc_info.value.stage, exc_info.value.run_id)
    assert_same_layers(warehouse, finished)


@pytest.mark.parametrize(
    ("stages", "complaint"),
    [(["platinum"], "must be among"), (["bronze"], "needs the folder")],
)
def test_invalid_arguments_fail_fast(warehouse, stages, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_stages(warehouse, None, stages)


def test_custom_rules_appear_in_quarantine_and_metrics(warehouse, raw_folder):
    run_stages(warehouse, raw_folder, ["bronze", "silver"])
    run_quality_stage(
        warehouse, "run-1", [*ORDER_RULES, Rule("CLOSED_REGION", "region = 'MOOR'")]
    )
    assert warehouse.read(tables.QUARANTINE).filter(
        "order_id = 'B'"
    ).first().reason_codes == ["CLOSED_REGION"]
    assert (
        warehouse.read(tables.METRICS)
        .filter("check_type = 'CLOSED_REGION'")
        .first()
        .failure_count
        == 1
    )


def test_file_recalls_accumulate_and_release_orders_no_longer_duplicated(
    spark, warehouse, raw_folder
):
    run_stages(warehouse, raw_folder, ["bronze"])
    for file_name in ("tuesday.json", "never sent.json"):
        recall_files(
            warehouse, spark.sql(f"SELECT '{file_name}' AS _source_file"), "run-2"
        )
    assert_same_rows(
        warehouse.read(tables.GOLD_DAILY), [(date(2025, 3, 10), 3, 57.0, 2)]
    )
    assert warehouse.read(tables.BRONZE).count() == 7


def test_reconciliation_detects_missing_and_failed_rows_in_approved_orders(finished):
    layers = (tables.BRONZE, tables.SILVER, tables.APPROVED, tables.QUARANTINE)
    bronze_df, silver_df, approved_df, quarantine_df = map(finished.read, layers)
    incomplete_df = approved_df.filter("order_id <> 'E'")
    reconciliation_df = reconcile_row_counts(
        bronze_df, silver_df, incomplete_df, quarantine_df
    ).select("_source_file", "balanced")
    assert_same_rows(
        reconciliation_df, [("monday.json", True), ("tuesday.json", False)]
    )

    gold_dfs = finished.read(tables.GOLD_DAILY), finished.read(tables.GOLD_REGION)
    assert_same_rows(
        reconcile_gold(incomplete_df, *gold_dfs).select("order_gap"), zip([0, 1, 1])
    )
    with pytest.raises(Exception, match="A failed order is among the approved"):
        reconcile_gold(read_validation_results(finished), *gold_dfs).collect()


def test_catalog_schemas_match_written_tables(spark, finished):
    for table, schema in get_layer_schemas(spark).items():
        assert schema.simpleString() == finished.read(table).schema.simpleString()


def test_cli_runs_job_and_prints_report(spark, raw_folder, tmp_path, capsys):
    main(
        [
            "run",
            "--input",
            str(raw_folder),
            "--folder",
            str(tmp_path),
            "--only",
            "bronze",
            "--retries",
            "0",
        ]
    )
    main(
        [
            "run",
            "--folder",
            str(tmp_path),
            "--start-at",
            "silver",
            "--run-id",
            "nightly",
            "--retries",
            "0",
        ]
    )
    main(["report", "regions", "--folder", str(tmp_path)])
    assert re.search(
        r"nightly.*FENLAND.*48\.0.*MOOR", capsys.readouterr().out, re.DOTALL
    )


def test_cli_writes_query_output_and_fails_if_path_exists(spark, data_root, tmp_path):
    args = [
        "query",
        "rule_scorecard",
        "--tables",
        f"{data_root}/sf0.001",
        "--output",
        str(tmp_path / "rules"),
    ]
    main(args)
    assert spark.read.parquet(str(tmp_path / "rules")).count() == len(ORDER_RULES)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_row_level_tables_preserve_full_source_path(finished, raw_folder):
    for table in (tables.BRONZE, tables.SILVER, tables.APPROVED, tables.QUARANTINE):
        paths = {path for (path,) in finished.read(table).select(SOURCE_PATH).collect()}
        assert paths == {
            f"file:{raw_folder}/orders/{name}" for name in MONDAY_FILES | TUESDAY_FILES
        }


def test_cli_lists_and_shows_tables(finished, tmp_path, capsys):
    main(["tables", "--namespace", finished.namespace])
    assert capsys.readouterr().out.split() == sorted(tables.LAYER_FOLDERS)
    main(["show", tables.QUARANTINE, "--namespace", finished.namespace])
    assert "[INVALID_QUANTITY]" in capsys.readouterr().out
    for table in (tables.GOLD_REGION, tables.REJECTED_LINES):
        FolderWarehouse(finished.spark, str(tmp_path)).overwrite(
            table, finished.read(tables.GOLD_REGION)
        )
    with pytest.raises(
        ValueError, match="has: gold_revenue_by_region, rejected_order_lines"
    ):
        main(["show", tables.QUARANTINE, "--folder", str(tmp_path)])
