"""Trace quarantined rows to their raw source lines, so producers can see each line's location and reason codes."""

from __future__ import annotations

from siftgate import tables
from siftgate.plans.stages import resume_run
from siftgate.schemas import LINE_POSITION, SOURCE_PATH
from siftgate.sources.landing import read_numbered_lines
from siftgate.sources.order_files import parse_order_lines
from siftgate.sources.warehouse import Warehouse


def run_with_source_lineage(
    warehouse: Warehouse, raw_folders: str, run_id: str
) -> None:
    """Run the batch job on `<raw_folders>/orders/*.json`, and also write the rejected raw lines.

    `raw_folders` may be a glob, such as `landing/*`. All layers keep each row's source path and line position. The raw
    lines are not carried through the layers: they are joined back to the quarantine on those two columns.
    """
    lines = read_numbered_lines(warehouse.spark, f"{raw_folders}/orders")
    warehouse.overwrite(tables.BRONZE, parse_order_lines(lines))
    resume_run(warehouse, "silver", run_id)
    join_keys = [SOURCE_PATH, LINE_POSITION]
    quarantine_df = warehouse.read(tables.QUARANTINE).select(
        *join_keys, "order_id", "reason_codes", "run_id"
    )
    warehouse.overwrite(
        tables.REJECTED_LINES, lines.drop("file_name").join(quarantine_df, join_keys)
    )
