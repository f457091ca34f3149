"""Replay the Bronze table after a producer renames fields, without re-reading the source files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.sql import literal, aliased
from siftgate.operators.gate import ORDER_RULES
from siftgate.operators.rules import reason_codes_expr
from siftgate.operators.undeclared import validate_field_mapping
from siftgate.plans.stages import resume_run, read_validation_results
from siftgate.schemas import DUPLICATE_FLAG, FILLED_FIELDS, ORDER_COLUMNS
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.warehouse import Warehouse


def replay_with_mapping(
    warehouse: Warehouse, mapping: Mapping[str, str], run_id: str
) -> None:
    """Rebuild Silver through Gold, filling null fields using `mapping` from undeclared to declared field names.

    Bronze is not modified. The mapping is persisted, replacing any previous one, so later full runs also apply it.
    """
    validate_field_mapping(mapping)
    rows = [(position, *names) for position, names in enumerate(mapping.items())]
    schema = "position int, sent_field string, declared_field string"
    warehouse.overwrite(
        tables.FIELD_MAPPING, create_local_dataframe(warehouse.spark, rows, schema)
    )
    resume_run(warehouse, "silver", run_id)


def get_backfilled_orders(warehouse: Warehouse) -> DataFrame:
    """Return the orders in which the mapping filled a field, with the `old_reason_codes` they would get without it."""
    original_exprs = {
        name: f"if(array_contains({FILLED_FIELDS}, {literal(name)}), NULL, {name})"
        for name in ORDER_COLUMNS
    }
    return (
        read_validation_results(warehouse)
        .filter(f"size({FILLED_FIELDS}) > 0")
        .select(*aliased(row="struct(*)", **original_exprs), DUPLICATE_FLAG)
        .select("row.*", *aliased(old_reason_codes=reason_codes_expr(ORDER_RULES)))
    )
