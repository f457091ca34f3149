"""End-to-end runs of the batch pipeline, from order files to Gold."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.functions.sql import aliased
from siftgate.operators.configured_rules import load_rules
from siftgate.operators.feed_audit import verify_duplicate_files
from siftgate.operators.gold import summarize_gate_results
from siftgate.operators.reconciliation import compute_table_totals
from siftgate.plans.catalog import set_up_catalog
from siftgate.plans.gold_refresh import read_daily_gold
from siftgate.plans.lifecycle import (
    VersionedWarehouse,
    add_corrections,
    add_delivery,
    load_in_full,
)
from siftgate.plans.mapping_replay import get_backfilled_orders, replay_with_mapping
from siftgate.plans.recall import recall_files
from siftgate.plans.review import read_stored_table
from siftgate.plans.rule_changes import enforce_rules
from siftgate.plans.source_trace import run_with_source_lineage
from siftgate.plans.stages import (
    resume_run,
    run_batch,
    run_staged,
    read_validation_results,
)
from siftgate.queries.inputs import (
    RUN_ID,
    order_feed,
    restore_order_files,
    order_fixes,
    raw_orders,
)
from siftgate.schemas import CLOCK_COLUMNS, DUPLICATE_FLAG, LINE_POSITION, SOURCE_PATH
from siftgate.sources.datasets import get_dataset_path, read_dataset
from siftgate.sources.landing import restore_by_date, restore_files
from siftgate.sources.order_files import parse_order_lines
from siftgate.sources.scratch import materialize, create_scratch_folder
from siftgate.sources.warehouse import CatalogWarehouse, FolderWarehouse

# Maps the new field names that some producers send to the declared field names.
RENAMED_FIELDS = {"qty": "quantity", "sales_area": "region"}


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline into a warehouse folder and return the row count and total amount of each published dataset."""
    warehouse = FolderWarehouse(spark, create_scratch_folder(spark))
    run_batch(spark, restore_order_files(spark, data_dir), warehouse.root)
    published_datasets = {
        folder: warehouse.read(table)
        for table, folder in tables.LAYER_FOLDERS.items()
        if table != tables.SCHEMA_CHECKS
    }
    return compute_table_totals(published_datasets, label="dataset")


def staged_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four stages into catalog tables and return the stored run metrics."""
    return (
        _build_staged_warehouse(spark, data_dir)
        .read(tables.METRICS)
        .drop(*CLOCK_COLUMNS)
    )


def rerun_overwrite(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 7, 15, tzinfo=UTC),
) -> DataFrame:
    """Run the pipeline, rerun it on the same tables after more files land, and count quarantined rows per file."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    raw_folder = create_scratch_folder(spark)
    feed = order_feed(spark, data_dir)
    before_first_run = feed.landed_at < first_run_at
    for run_id, landing_filter in (
        ("run-1", before_first_run),
        ("run-2", ~before_first_run),
    ):
        restore_files(feed.filter(landing_filter), f"{raw_folder}/orders")
        run_staged(spark, "all", raw_folder, warehouse.namespace, run_id)
    return (
        warehouse.read(tables.QUARANTINE)
        .groupBy("run_id", "_source_file")
        .agg(
            *aliased(
                failed_rows="count(*)", duplicate_rows=f"count_if({DUPLICATE_FLAG})"
            )
        )
    )


def redelivered_file_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall files redelivered under another name and summarize the released orders per original file.

    Before the recall, every order in such a file is a duplicate, so any order approved afterwards counts as released.
    """
    warehouse = CatalogWarehouse.in_scratch(spark)
    feed = order_feed(spark, data_dir)
    warehouse.overwrite(tables.BRONZE, parse_order_lines(feed))
    recall_files(
        warehouse,
        verify_duplicate_files(feed).withColumnRenamed("file_name", "_source_file"),
        RUN_ID,
    )
    return (
        warehouse.read(tables.RECALLED_FILES)
        .groupBy(*aliased(_source_file="copy_of"))
        .agg(*aliased(recalled_copies="count(*)"))
        .join(
            summarize_gate_results(read_validation_results(warehouse), "_source_file"),
            "_source_file",
        )
        .select(
            "_source_file",
            "recalled_copies",
            "records_checked",
            *aliased(released_orders="order_count", released_revenue="gross_revenue"),
        )
    )


def warehouse_lifecycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, an incremental load and two correction batches, and return a daily Gold snapshot after each.

    Fixes with even ids are applied first, so many of the rest arrive out of order, after a newer fix has been merged.
    """
    warehouse = CatalogWarehouse.in_scratch(spark)
    fixes = order_fixes(spark, data_dir)
    warehouse.overwrite(tables.BRONZE, raw_orders(spark, data_dir))
    runs = {
        "run-1": load_in_full,
        "run-2": partial(
            add_delivery, raw_folder=restore_order_files(spark, data_dir), batch_id=1
        ),
        "run-3": partial(add_corrections, fixes=fixes.filter("fix_id % 2 = 0")),
        "run-4": partial(add_corrections, fixes=fixes.filter("fix_id % 2 <> 0")),
    }
    snapshots = []
    for run_id, run in runs.items():
        run(warehouse, run_id)
        snapshots.append(
            materialize(
                read_daily_gold(warehouse).selectExpr(f"'{run_id}' AS run_id", "*")
            )
        )
    return reduce(DataFrame.union, snapshots)


def bronze_mapping_replay(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = RENAMED_FIELDS
) -> DataFrame:
    """Run the pipeline, replay Bronze with a field mapping, and return backfilled orders with old and new reasons."""
    warehouse = _build_staged_warehouse(spark, data_dir)
    replay_with_mapping(warehouse, mapping, "run-2")
    validation_columns = ["old_reason_codes", "reason_codes", "quality_status"]
    return get_backfilled_orders(warehouse).select(
        "_source_file",
        "order_id",
        "region",
        "quantity",
        "order_amount",
        *validation_columns,
    )


def rule_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Gold per region before and after enforcing the configured rules on top of the twelve built-in rules."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    warehouse.link(tables.BRONZE, get_dataset_path(data_dir, "raw_orders"))
    resume_run(VersionedWarehouse(warehouse), "silver", RUN_ID)
    baseline_columns = aliased(
        old_order_count="order_count", old_gross_revenue="gross_revenue"
    )
    gold_before = materialize(
        warehouse.read(tables.GOLD_REGION).select("region", *baseline_columns)
    )
    violations = enforce_rules(
        warehouse,
        load_rules(read_dataset(spark, data_dir, "quality_rules"), "raw_orders"),
        "run-2",
    )
    violation_counts = violations.groupBy("region").agg(
        *aliased(
            demoted_orders="count_if(size(failure_codes) > 0)",
            warned_orders="count_if(size(failure_codes) = 0)",
        )
    )
    gold_after = warehouse.read(tables.GOLD_REGION)
    measures = {
        column: f"coalesce({column}, 0)"
        for column in [*violation_counts.columns[1:], *gold_after.columns[1:]]
    }
    comparison = gold_before.join(violation_counts, "region", "left").join(
        gold_after, "region", "left"
    )
    return comparison.select(*gold_before.columns, *aliased(**measures))


def quarantine_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on daily landing folders and return each quarantined line with its path, position and reasons."""
    warehouse = CatalogWarehouse.in_scratch(spark)
    landing_root = restore_by_date(order_feed(spark, data_dir), "orders")
    run_with_source_lineage(warehouse, f"{landing_root}/*", RUN_ID)
    lineage_columns = aliased(
        source_path=f"substring_index({SOURCE_PATH}, '/', -3)",
        line_position=LINE_POSITION,
    )
    return warehouse.read(tables.REJECTED_LINES).select(
        *lineage_columns, "line_text", "order_id", "reason_codes"
    )


def stored_run_review(
    spark: SparkSession, data_dir: str, table: str = tables.QUARANTINE
) -> DataFrame:
    """Run the pipeline, then read one of its tables using only the namespace, as a downstream job would."""
    namespace = _build_staged_warehouse(spark, data_dir).namespace
    return read_stored_table(CatalogWarehouse(spark, namespace), table).drop(
        *CLOCK_COLUMNS, SOURCE_PATH
    )


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new namespace, load Bronze, rerun the setup, and return the row count of every table."""
    location = create_scratch_folder(spark)
    warehouse = CatalogWarehouse(spark, namespace=location.rpartition("/")[2])
    set_up_catalog(warehouse, location)
    warehouse.overwrite(tables.BRONZE, raw_orders(spark, data_dir))
    set_up_catalog(warehouse, location)
    return compute_table_totals(
        {table: warehouse.read(table) for table in warehouse.list_tables()}
    ).drop("amount")


def _build_staged_warehouse(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    warehouse = CatalogWarehouse.in_scratch(spark)
    run_staged(
        spark, "all", restore_order_files(spark, data_dir), warehouse.namespace, RUN_ID
    )
    return warehouse
