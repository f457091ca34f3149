"""Set up a namespace so that dashboards and grants can reference its tables before the first run."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from siftgate import tables
from siftgate.operators.gate import validate_orders
from siftgate.operators.gold import daily_volume, region_revenue
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.rules import filter_approved, build_quarantine_rows
from siftgate.operators.schema_checks import check_layer_schemas
from siftgate.operators.silver import get_lineage_columns, standardize
from siftgate.schemas import SOURCE_PATH
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.order_files import parse_order_lines
from siftgate.sources.warehouse import CatalogWarehouse


def get_layer_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Return each layer table's schema, derived from the operators that populate it to prevent schema drift."""
    bronze = parse_order_lines(
        create_local_dataframe(
            spark, [], f"file_name string, line_text string, {SOURCE_PATH} string"
        )
    )
    silver = standardize(bronze, get_lineage_columns(bronze))
    validated = validate_orders(silver)
    schema_checks = check_layer_schemas(bronze, silver)
    layers = {
        tables.BRONZE: bronze,
        tables.SILVER: silver,
        tables.APPROVED: filter_approved(validated),
        tables.QUARANTINE: build_quarantine_rows(validated, run_id=""),
        tables.SCHEMA_CHECKS: schema_checks,
        tables.METRICS: compute_run_metrics(validated, schema_checks, run_id=""),
        tables.GOLD_DAILY: daily_volume(validated),
        tables.GOLD_REGION: region_revenue(validated),
    }
    return {table: df.schema for table, df in layers.items()}


def set_up_catalog(warehouse: CatalogWarehouse, location: str | None = None) -> None:
    """Create the namespace and the eight layer tables if they do not exist. Existing data is never modified."""
    warehouse.create_namespace(location)
    missing_tables = [
        table for table in tables.LAYER_FOLDERS if not warehouse.exists(table)
    ]
    if missing_tables:
        schemas = get_layer_schemas(warehouse.spark)
        for table in missing_tables:
            warehouse.create_table(table, schemas[table])
