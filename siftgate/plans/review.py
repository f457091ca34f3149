"""Read-only access to the output of a completed run. Nothing here runs a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.sources.warehouse import Warehouse


def read_stored_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table by name. If it does not exist, raise a `ValueError` listing the available tables."""
    available_tables = warehouse.list_tables()
    if table not in available_tables:
        raise ValueError(
            f"There is no table {table}. The warehouse has: {', '.join(available_tables) or 'nothing'}."
        )
    return warehouse.read(table)
