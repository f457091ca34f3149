"""Apply newly configured rules retroactively to stored orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.sql import aliased
from siftgate.operators.configured_rules import RuleSpec, with_violation_codes
from siftgate.operators.gate import REASON_CODES, validate_orders
from siftgate.operators.metrics import compute_run_metrics
from siftgate.operators.rules import IS_PASSED, build_quarantine_rows
from siftgate.plans.incremental_gate import ORDER_ID_LAYOUT
from siftgate.plans.lifecycle import is_unchanged_since_full_run
from siftgate.plans.stages import run_gold_stage, read_validation_results
from siftgate.schemas import DUPLICATE_FLAG, ORDER_COLUMNS, SILVER_LINEAGE
from siftgate.session import run_concurrently
from siftgate.sources.revisions import KEY_COLUMN, VersionedTable
from siftgate.sources.scratch import materialize
from siftgate.sources.warehouse import CatalogWarehouse


def enforce_rules(
    warehouse: CatalogWarehouse, specs: Sequence[RuleSpec], run_id: str
) -> DataFrame:
    """Validate all stored orders against `specs`, quarantine new failures, and recompute the metrics and Gold.

    Each row gains the codes of the FAIL rules it violates, unless an earlier call already added them. No rows are
    released from quarantine, and only changed rows are written. Returns the previously approved orders that violate a
    rule, with their `failure_codes` and `warning_codes`. Call this again to cover orders that arrive later.
    """
    approved_schema = warehouse.read(tables.APPROVED).schema
    # The approved table is updated last. Until then, a retry gets the same revision name and replaces this attempt.
    approved_table = VersionedTable(
        warehouse, tables.APPROVED, ORDER_ID_LAYOUT, approved_schema
    )
    quarantine_table = VersionedTable(
        warehouse,
        tables.QUARANTINE,
        ORDER_ID_LAYOUT,
        approved_schema,
        f"rules after {approved_table.version}",
    )
    stored_df = approved_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    validated_df = validate_orders(
        stored_df.select(
            *ORDER_COLUMNS, *SILVER_LINEAGE, DUPLICATE_FLAG, *aliased(_row="struct(*)")
        )
    )
    # A configured rule may share its code with a built-in one.
    is_new_code = "size(filter(_row.reason_codes, held -> held = code)) <= int(array_contains(reason_codes, code))"
    # The gate already flagged duplicate ids, but a later correction can add or remove a duplicate, leaving stale flags.
    duplicate_flags = (
        {"order_id": DUPLICATE_FLAG} if is_unchanged_since_full_run(warehouse) else {}
    )
    violations_df = materialize(
        with_violation_codes(validated_df, specs, duplicate_flags)
        .filter("size(failure_codes) + size(warning_codes) > 0")
        .selectExpr(
            "_row.*",
            f"filter(failure_codes, code -> {is_new_code}) AS failure_codes",
            "warning_codes",
        )
    )

    def mark_failed(df: DataFrame) -> DataFrame:
        passthrough_columns = f"* EXCEPT (reason_codes, quality_status, failure_codes, warning_codes, {KEY_COLUMN})"
        return df.selectExpr(
            passthrough_columns,
            "reason_codes || failure_codes AS reason_codes",
            "'FAIL' AS quality_status",
        )

    newly_failed_df, already_failed_df = (
        violations_df.filter(f"size(failure_codes) > 0 AND {status_filter}")
        for status_filter in (IS_PASSED, f"NOT {IS_PASSED}")
    )
    new_quarantine_df = build_quarantine_rows(
        mark_failed(newly_failed_df).drop("run_id", "quarantined_at"), run_id
    )
    quarantine_table.revise(
        mark_failed(already_failed_df).unionByName(new_quarantine_df),
        retire=already_failed_df,
    )
    approved_table.revise(
        newly_failed_df.select(*approved_table.columns).limit(0), retire=newly_failed_df
    )

    reason_codes = list(
        dict.fromkeys([*REASON_CODES, *(spec.reason_code for spec in specs)])
    )
    metrics = compute_run_metrics(
        read_validation_results(warehouse),
        warehouse.read(tables.SCHEMA_CHECKS),
        run_id,
        reason_codes,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.METRICS, metrics),
        lambda: run_gold_stage(warehouse),
    )
    return violations_df.filter(IS_PASSED).select(
        *approved_schema.names, "failure_codes", "warning_codes"
    )
