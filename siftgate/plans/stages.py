"""The batch job in four stages: bronze, silver, quality and gold.

Each stage reads only the stored output of earlier stages and overwrites all of its own tables. It can therefore run
on its own, on another cluster, or as a retry, and every layer is built from the same snapshot of the input.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from siftgate import tables
from siftgate.operators.gate import ORDER_RULES, validate_orders
from siftgate.operators.gold import daily_volume, region_revenue
from siftgate.operators.joins import salted_join
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.rules import Rule, filter_approved, build_quarantine_rows
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import get_lineage_columns, standardize
from siftgate.operators.undeclared import fill_from_renamed
from siftgate.session import run_concurrently
from siftgate.sources.order_files import read_order_files
from siftgate.sources.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "quality", "gold")
GOLD_AGGREGATIONS = {
    tables.GOLD_DAILY: daily_volume,
    tables.GOLD_REGION: region_revenue,
}


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage, and the delay before each retry."""

    limit: int = 2
    pause_seconds: float = 0


class StageFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. Pass its `stage` and `run_id` to `resume_run` to finish the run."""

    def __init__(self, stage: str, run_id: str):
        super().__init__(
            f"Stage {stage} of run {run_id} failed; later stages were not started."
        )
        self.stage = stage
        self.run_id = run_id


def generate_run_id() -> str:
    """Return the current UTC time as a 14-digit run id."""
    return f"{datetime.now(UTC):%Y%m%d%H%M%S}"


def run_bronze_stage(warehouse: Warehouse, raw_folder: str | PathLike) -> None:
    """Ingest every line of `<raw_folder>/orders/*.json` into Bronze, with lineage columns."""
    warehouse.overwrite(
        tables.BRONZE, read_order_files(warehouse.spark, f"{raw_folder}/orders")
    )


def run_silver_stage(warehouse: Warehouse) -> None:
    """Build Silver from Bronze, excluding recalled files and mapping renamed fields back, and check both schemas."""
    bronze = warehouse.read(tables.BRONZE)
    if warehouse.exists(tables.RECALLED_FILES):
        bronze = salted_join(
            bronze, warehouse.read(tables.RECALLED_FILES), ["_source_file"], "left_anti"
        )
    if warehouse.exists(tables.FIELD_MAPPING):
        field_mappings = sorted(warehouse.read(tables.FIELD_MAPPING).collect())
        bronze = fill_from_renamed(
            bronze,
            {mapping.sent_field: mapping.declared_field for mapping in field_mappings},
        )
    silver = standardize(bronze, get_lineage_columns(bronze))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.SILVER, silver),
        lambda: warehouse.overwrite(
            tables.SCHEMA_CHECKS, check_layer_schemas(bronze, silver).hint("rebalance")
        ),
    )


def run_quality_stage(
    warehouse: Warehouse, run_id: str, rules: Sequence[Rule] = ORDER_RULES
) -> None:
    """Validate Silver and compute metrics from the stored results. Failed checks never fail the stage."""
    write_validation_results(
        warehouse, validate_orders(warehouse.read(tables.SILVER), rules), run_id
    )
    reason_codes = list(dict.fromkeys(rule.code for rule in rules))
    metrics = compute_run_metrics(
        read_validation_results(warehouse),
        warehouse.read(tables.SCHEMA_CHECKS),
        run_id,
        reason_codes,
    )
    warehouse.overwrite(tables.METRICS, metrics)


def run_gold_stage(
    warehouse: Warehouse, gold_tables: Sequence[str] = tuple(GOLD_AGGREGATIONS)
) -> None:
    """Aggregate the approved orders into the Gold tables."""
    orders = warehouse.read(tables.APPROVED)
    run_concurrently(
        warehouse.spark,
        *(
            lambda table=table: warehouse.overwrite(
                table, GOLD_AGGREGATIONS[table](orders)
            )
            for table in gold_tables
        ),
    )


def write_silver_and_validate(
    warehouse: Warehouse, silver: DataFrame, run_id: str
) -> None:
    """Overwrite the Silver, approved and quarantine tables. The joins upstream of `silver` are computed only once."""
    warehouse.overwrite(tables.SILVER, silver)
    write_validation_results(
        warehouse, validate_orders(warehouse.read(tables.SILVER)), run_id
    )


def write_validation_results(
    warehouse: Warehouse,
    validated_df: DataFrame,
    run_id: str,
    approved_table: str = tables.APPROVED,
    quarantine_table: str = tables.QUARANTINE,
) -> None:
    """Overwrite the approved and quarantine tables with the passing and failing rows. Reads `validated_df` twice."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(approved_table, filter_approved(validated_df)),
        lambda: warehouse.overwrite(
            quarantine_table, build_quarantine_rows(validated_df, run_id)
        ),
    )


def read_validation_results(
    warehouse: Warehouse,
    approved_table: str = tables.APPROVED,
    quarantine_table: str = tables.QUARANTINE,
) -> DataFrame:
    """Return all validated rows as the union of the two tables written by `write_validation_results`."""
    approved_df = warehouse.read(approved_table)
    return approved_df.unionByName(
        warehouse.read(quarantine_table), allowMissingColumns=True
    ).select(*approved_df.columns)


def run_stages(
    warehouse: Warehouse,
    raw_folder: str | PathLike | None,
    stages: Sequence[str] = STAGES,
    run_id: str = "",
    retries: RetryPolicy = RetryPolicy(),
) -> str:
    """Run `stages` in order, each only after the previous one succeeds, and return the run id."""
    run_id = run_id or generate_run_id()
    stage_fns = {
        "bronze": lambda: run_bronze_stage(warehouse, raw_folder),
        "silver": lambda: run_silver_stage(warehouse),
        "quality": lambda: run_quality_stage(warehouse, run_id),
        "gold": lambda: run_gold_stage(warehouse),
    }
    if not stage_fns.keys() >= set(stages):
        raise ValueError(
            f"Stages must be among {', '.join(STAGES)}; got {', '.join(stages)}."
        )
    if "bronze" in stages and not raw_folder:
        raise ValueError("The bronze stage needs the folder that holds orders/*.json.")
    for stage in stages:
        _run_with_retries(stage_fns[stage], stage, run_id, retries)
    return run_id


def run_batch(
    spark: SparkSession,
    input_folder: str | PathLike,
    warehouse_folder: str | PathLike,
    file_format: str = "parquet",
) -> str:
    """Build all layers in `warehouse_folder` from `<input_folder>/orders/*.json`, and return the run id."""
    return run_stages(
        FolderWarehouse(spark, str(warehouse_folder), file_format), input_folder
    )


def run_staged(
    spark: SparkSession,
    stage: str,
    raw_folder: str | PathLike | None,
    namespace: str,
    run_id: str = "",
    file_format: str = "parquet",
    retries: RetryPolicy = RetryPolicy(),
) -> str:
    """Run one stage, or `all`, on the catalog tables of `namespace`, and return the run id."""
    warehouse = CatalogWarehouse(spark, namespace, file_format)
    warehouse.create_namespace()
    return run_stages(
        warehouse, raw_folder, STAGES if stage == "all" else [stage], run_id, retries
    )


def resume_run(
    warehouse: Warehouse,
    stage: str,
    run_id: str,
    raw_folder: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> str:
    """Resume an interrupted run from `stage` under its original run id, skipping the earlier stages."""
    return run_stages(
        warehouse, raw_folder, STAGES[STAGES.index(stage) :], run_id, retries
    )


def _run_with_retries(
    stage_fn: Callable[[], None], stage: str, run_id: str, retries: RetryPolicy
) -> None:
    for retries_left in range(retries.limit, -1, -1):
        try:
            return stage_fn()
        except Exception as error:
            if not retries_left:
                raise StageFailedError(stage, run_id) from error
            log.warning(
                "Stage %s of run %s failed and will be tried again: %s",
                stage,
                run_id,
                error,
            )
            time.sleep(retries.pause_seconds)
