"""Streaming ingestion of order files into Bronze."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from siftgate import tables
from siftgate.functions.sql import literal
from siftgate.sources.landing import read_lines_stream
from siftgate.sources.order_files import parse_order_lines
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher


def start_bronze_ingest(
    raw_folder: str,
    warehouse: CatalogWarehouse,
    launcher: StreamLauncher,
    load_no: int | None = None,
) -> StreamingQuery:
    """Append each file in `<raw_folder>/orders/*.json` to the Bronze table exactly once, tagged with `load_no`.

    The checkpoint tracks processed files by name, and each micro-batch becomes visible atomically.
    No schema evolution is needed: declared fields are stored as strings, and unknown fields go into `_other_fields`.
    """
    records = parse_order_lines(
        read_lines_stream(warehouse.spark, f"{raw_folder}/orders")
    )
    bronze_df = records.selectExpr("*", f"int({literal(load_no)}) AS _load_no")
    return launcher.append_to(
        "bronze", bronze_df, warehouse.name(tables.BRONZE), warehouse.file_format
    )
