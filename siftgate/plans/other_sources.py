"""Validate sources other than the order files: invoice exports, multiple combined sources, and taxi trips."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.sql import literal
from siftgate.operators.configured_rules import (
    apply_rules,
    load_rules,
    find_invalid_rules,
)
from siftgate.operators.silver import (
    cast_to_silver_schema,
    flag_duplicate_ids,
    standardize,
)
from siftgate.operators.trips import aggregate_daily_trips
from siftgate.plans.stages import write_silver_and_validate, write_validation_results
from siftgate.schemas import SILVER_LINEAGE
from siftgate.sources.invoices import convert_invoices_to_orders, read_invoice_files
from siftgate.sources.scratch import borrowed_folder, materialize
from siftgate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIPS_DATASET = "taxi_trips"


def load_invoices(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the Bronze invoice table with the CSV files in `folder`."""
    warehouse.overwrite(
        tables.BRONZE_INVOICES, read_invoice_files(warehouse.spark, folder)
    )


def validate_invoices(warehouse: Warehouse, run_id: str) -> None:
    """Validate the Bronze invoice lines as orders and write them to the approved and quarantine tables."""
    write_silver_and_validate(
        warehouse,
        standardize(convert_invoices_to_orders(warehouse.read(tables.BRONZE_INVOICES))),
        run_id,
    )


def validate_sources(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], run_id: str
) -> None:
    """Validate the union of raw orders from several sources, so that an id sent by two sources fails in both.

    Each source is cast to the Silver schema separately, and its name is recorded in `source_table`.
    """
    typed = (
        cast_to_silver_schema(
            raw, keep=[*SILVER_LINEAGE, f"{literal(name)} AS source_table"]
        )
        for name, raw in sources.items()
    )
    write_silver_and_validate(
        warehouse, flag_duplicate_ids(reduce(DataFrame.union, typed)), run_id
    )


def validate_trips(
    warehouse: Warehouse, trips: DataFrame, rule_config: DataFrame, run_id: str
) -> None:
    """Validate trips against their configured rules. Invalid rules are logged, stored and skipped."""
    specs = load_rules(rule_config, TRIPS_DATASET)
    for spec in specs:
        if problem := spec.problem(trips.schema):
            log.warning(
                "Rule %s (%s) is skipped: %s.", spec.rule_id, spec.reason_code, problem
            )
    warehouse.overwrite(
        tables.UNUSABLE_RULES, find_invalid_rules(warehouse.spark, specs, trips.schema)
    )
    with borrowed_folder(warehouse.spark) as scratch_dir:
        validated = materialize(apply_rules(trips, specs), scratch_dir)
        write_validation_results(
            warehouse, validated, run_id, tables.APPROVED_TRIPS, tables.QUARANTINE_TRIPS
        )


def publish_daily_trips(warehouse: Warehouse, validated: DataFrame) -> None:
    warehouse.overwrite(tables.GOLD_TRIPS, aggregate_daily_trips(validated))
