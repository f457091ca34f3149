"""Roll back entire deliveries, such as a file that was sent twice and turned all its orders into duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.plans.stages import run_gold_stage, run_quality_stage, run_silver_stage
from siftgate.sources.warehouse import CatalogWarehouse


def recall_files(warehouse: CatalogWarehouse, files: DataFrame, run_id: str) -> None:
    """Mark each `_source_file` in `files` as recalled, and rebuild Silver through Gold excluding all recalled files.

    Bronze retains every row for auditing. Extra columns in `files`, such as a reason, are stored with the recall.
    """
    if warehouse.exists(tables.RECALLED_FILES):
        warehouse.merge(tables.RECALLED_FILES, files, ["_source_file"])
    else:
        warehouse.overwrite(tables.RECALLED_FILES, files)
    run_silver_stage(warehouse)
    run_quality_stage(warehouse, run_id)
    run_gold_stage(warehouse)
