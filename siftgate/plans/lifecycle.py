"""Manage a warehouse's lifecycle: a full load followed by incremental deliveries and corrections in any order.

After each run, the approved, quarantine and both Gold tables are up to date. Every load adds its metrics to a
history that no run erases. Rerun an interrupted run to complete it; rerunning the latest run is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import replace
from os import PathLike

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import cast_to_silver_schema
from siftgate.plans.corrections import get_corrected_dates, merge_fixes
from siftgate.plans.gold_refresh import restate_dates
from siftgate.plans.incremental_gate import (
    ORDER_ID_LAYOUT,
    apply_batch,
    create_batch_reader,
    get_changed_dates,
)
from siftgate.plans.metrics_history import upsert_run_metrics
from siftgate.plans.stages import (
    STAGES,
    run_gold_stage,
    run_stages,
    read_validation_results,
)
from siftgate.session import run_concurrently
from siftgate.sources.order_files import read_order_files
from siftgate.sources.revisions import (
    KEY_COLUMN,
    TableLayout,
    VersionedTable,
    get_table_metadata,
)
from siftgate.sources.warehouse import CatalogWarehouse

# Each task sorts one bucket, so buckets are sized to fit in task memory.
ROWS_PER_BUCKET = 500_000

_ORDER_TABLES = (tables.SILVER, tables.APPROVED, tables.QUARANTINE)
_FULL_RUN_CHANGE = "full run"


class VersionedWarehouse:
    """A warehouse wrapper that writes a full run's orders as versioned tables, so later changes need not copy them.

    Only Silver is shuffled into buckets. Its bucketing carries over to the approved and quarantine tables.
    An existing unversioned table stays unversioned until its first incremental change.
    """

    def __init__(self, warehouse: CatalogWarehouse):
        self._warehouse = warehouse
        self.spark = warehouse.spark
        self.exists = warehouse.exists
        self.list_tables = warehouse.list_tables

    def read(self, table: str) -> DataFrame:
        if table == tables.SILVER and self._warehouse.is_view(table):
            return self._silver().read()
        return self._warehouse.read(table)

    def overwrite(self, table: str, df: DataFrame) -> None:
        is_order_table = table in _ORDER_TABLES
        if is_order_table and (
            self._warehouse.is_view(table) or not self.exists(table)
        ):
            bucketed = replace(
                self._warehouse, buckets=self._warehouse.buckets or self._buckets(table)
            )
            # Approved orders are never duplicates, so skip the pass that looks for them.
            layout = (
                replace(ORDER_ID_LAYOUT, settled="false")
                if table == tables.APPROVED
                else ORDER_ID_LAYOUT
            )
            VersionedTable(
                bucketed, table, layout, df.drop(KEY_COLUMN).schema
            ).overwrite(df, change=_FULL_RUN_CHANGE)
        else:
            self._warehouse.overwrite(
                table, df.drop(KEY_COLUMN) if is_order_table else df
            )

    def _silver(self) -> VersionedTable:
        return VersionedTable(
            self._warehouse,
            tables.SILVER,
            ORDER_ID_LAYOUT,
            self._warehouse.read(tables.SILVER).schema,
        )

    def _buckets(self, table: str) -> int:
        if table != tables.SILVER and self._warehouse.is_view(tables.SILVER):
            return int(self._silver().notes["buckets"])
        cores = self.spark.sparkContext.defaultParallelism
        n_orders = self.spark.table(self._warehouse.name(tables.BRONZE)).count()
        return cores * max(1, math.ceil(n_orders / ROWS_PER_BUCKET / cores))


def is_unchanged_since_full_run(warehouse: CatalogWarehouse) -> bool:
    """Return whether table metadata confirms that the order tables are unchanged since a full run."""
    return all(
        get_table_metadata(warehouse, table).get("change") == _FULL_RUN_CHANGE
        for table in _ORDER_TABLES
    )


def load_in_full(
    warehouse: CatalogWarehouse, run_id: str, raw_folder: str | PathLike | None = None
) -> None:
    """Rebuild all layers from `<raw_folder>/orders/*.json`, or from the existing Bronze table if no folder is given."""
    run_stages(
        VersionedWarehouse(warehouse),
        raw_folder,
        STAGES if raw_folder else STAGES[1:],
        run_id,
    )
    upsert_run_metrics(warehouse, warehouse.read(tables.METRICS))


def add_delivery(
    warehouse: CatalogWarehouse, run_id: str, raw_folder: str | PathLike, batch_id: int
) -> None:
    """Ingest `<raw_folder>/orders/*.json` into all layers. The run's checks and metrics cover only these files."""
    incoming = read_order_files(warehouse.spark, f"{raw_folder}/orders").selectExpr(
        "*", f"{batch_id}L AS _batch_id"
    )
    bronze = VersionedTable(
        warehouse, tables.BRONZE, TableLayout(), incoming.schema, f"batch {batch_id}"
    )
    if bronze.read().filter(f"_batch_id = {batch_id}").isEmpty():
        bronze.revise(incoming)
    batch = warehouse.read(tables.BRONZE).filter(f"_batch_id = {batch_id}")
    run_concurrently(
        warehouse.spark,
        lambda: apply_batch(warehouse, batch, batch_id, run_id),
        lambda: warehouse.overwrite(
            tables.SCHEMA_CHECKS,
            check_layer_schemas(batch, cast_to_silver_schema(batch)).hint("rebalance"),
        ),
    )

    def write_metrics() -> None:
        validated = read_validation_results(
            create_batch_reader(warehouse, batch_id)
        ).filter(f"batch_id = {batch_id}")
        warehouse.overwrite(
            tables.METRICS,
            compute_run_metrics(
                validated, warehouse.read(tables.SCHEMA_CHECKS), run_id
            ),
        )
        upsert_run_metrics(warehouse, warehouse.read(tables.METRICS))

    run_concurrently(
        warehouse.spark,
        write_metrics,
        lambda: update_gold(warehouse, get_changed_dates(warehouse, batch_id)),
    )


def add_corrections(warehouse: CatalogWarehouse, run_id: str, fixes: DataFrame) -> None:
    """Merge producer fixes and update Gold. The fixes may predate or duplicate those of earlier runs."""
    merge_fixes(warehouse, fixes, run_id)
    update_gold(warehouse, get_corrected_dates(warehouse, run_id))


def update_gold(warehouse: CatalogWarehouse, dates: Collection[str]) -> None:
    """Restate `dates` in daily Gold and recompute region totals, which scans three columns and shuffles no order rows."""
    run_concurrently(
        warehouse.spark,
        lambda: restate_dates(warehouse, warehouse.read(tables.APPROVED), dates),
        lambda: run_gold_stage(warehouse, [tables.GOLD_REGION]),
    )
