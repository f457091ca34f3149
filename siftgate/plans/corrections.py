"""Apply corrections to the approved and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from siftgate import tables
from siftgate.functions.dates import utc_date
from siftgate.functions.sql import array_of, literal, aliased, quoted
from siftgate.operators.fixes import (
    IS_ACCEPTED,
    IS_DELETE,
    get_fix_outcomes,
    get_latest_fixes,
)
from siftgate.operators.joins import salted_join
from siftgate.operators.rules import filter_approved, build_quarantine_rows
from siftgate.plans.incremental_gate import ORDER_ID_LAYOUT
from siftgate.session import run_concurrently
from siftgate.sources.revisions import (
    KEY_COLUMN,
    TableLayout,
    VersionedTable,
    null_safe_key,
)
from siftgate.sources.scratch import (
    borrowed_folder,
    materialize,
    materialize_with_metrics,
)
from siftgate.sources.warehouse import CatalogWarehouse

_ORDER_ID_LAYOUT = TableLayout(key=null_safe_key("order_id"))
_WINNING_FIX_SCHEMA = "order_id string, _sent_at timestamp, _fix_id bigint, _outcome string, _had_order boolean"
_OUTCOME_EXPR = f"CASE WHEN {IS_DELETE} THEN 'DELETED' WHEN {IS_ACCEPTED} THEN 'REPLACED' ELSE 'REJECTED' END"


def write_versioned_orders(warehouse: CatalogWarehouse, orders: DataFrame) -> None:
    """Write approved orders to a new warehouse as a versioned table, so the first merge need not convert them."""
    VersionedTable(
        warehouse, tables.APPROVED, ORDER_ID_LAYOUT, orders.schema, "full load"
    ).revise(orders)


def merge_fixes(warehouse: CatalogWarehouse, fixes: DataFrame, run_id: str) -> None:
    """Upsert or delete approved orders using each order's latest fix, and quarantine those fixes that fail validation.

    Fixes may arrive out of order or more than once. The winning-fixes ledger tracks each order's latest fix and its
    original row: older fixes are ignored, and a rejected latest fix restores the original. Each changed row records
    its `fix_id` and `change_kind`. Only the fixes are shuffled, and only changed orders are written.

    A full run overwrites the approved table, which reverts all fixes. They can then be merged again.
    """
    spark = warehouse.spark
    with borrowed_folder(spark) as latest_dir, borrowed_folder(spark) as new_fixes_dir:
        latest_fixes = materialize(
            get_latest_fixes(fixes).select("*", *aliased(_key=_ORDER_ID_LAYOUT.key)),
            latest_dir,
        )
        replacements = latest_fixes.selectExpr(
            f"* EXCEPT (fix_kind, {KEY_COLUMN})", "'' AS change_kind"
        )
        ledger = _load_winning_fixes(warehouse, replacements.schema)
        # The ledger is written last. Until then, a retry gets the same change name and replaces this attempt.
        change_name = f"fixes after {ledger.version}"
        target = VersionedTable(
            warehouse,
            tables.APPROVED,
            ORDER_ID_LAYOUT,
            replacements.schema,
            change_name,
        )
        new_fixes, metrics = materialize_with_metrics(
            _find_superseding_fixes(latest_fixes, target, ledger),
            new_fixes_dir,
            rows="count(*)",
        )
        if not metrics["rows"] and not target.is_repeat and "target" in ledger.notes:
            return

        rejected = build_quarantine_rows(
            new_fixes.filter("_outcome = 'REJECTED'").select("fix.*"), run_id
        )
        rejected_table = VersionedTable(
            warehouse,
            tables.REJECTED_FIXES,
            _ORDER_ID_LAYOUT,
            rejected.schema,
            change_name,
        )
        restored = new_fixes.filter(
            "_outcome = 'REJECTED' AND original IS NOT NULL"
        ).select("original.*")
        upserts = new_fixes.filter("_outcome = 'REPLACED'").select(
            "fix.*", *aliased(change_kind="if(original IS NULL, 'INSERTED', 'UPDATED')")
        )
        run_concurrently(
            spark,
            lambda: target.revise(
                upserts.drop("fix_kind").unionByName(
                    restored, allowMissingColumns=True
                ),
                new_fixes,
            ),
            lambda: rejected_table.revise(rejected, retire=new_fixes),
        )
        ledger.revise(
            _build_ledger_rows(new_fixes, run_id),
            retire=new_fixes,
            target=target.notes["generation"],
        )


def get_corrected_dates(warehouse: CatalogWarehouse, run_id: str) -> list[str]:
    """Return the order dates, as ISO strings, that a run's winning fixes may have affected."""
    winning_fixes = warehouse.read(tables.WINNING_FIXES).filter(
        f"_run_id = {literal(run_id)}"
    )
    return [
        day
        for (day,) in winning_fixes.selectExpr("explode(_dates)").distinct().collect()
    ]


def reprocess_quarantine(warehouse: CatalogWarehouse, fixes: DataFrame) -> DataFrame:
    """Release quarantined orders whose fix passes validation, and return the outcome for every quarantined id.

    Releasing is idempotent: an order is added to the approved table only once. The failed rows are retained for
    auditing, and are also written to the outcomes table with their outcome.
    """
    quarantine = warehouse.read(tables.QUARANTINE)
    outcomes = materialize(get_fix_outcomes(quarantine, get_latest_fixes(fixes)))
    outcome_lookup = outcomes.selectExpr(
        "order_id", "outcome", "fix_id", "held_rows AS _key_rows"
    )
    audit_rows = salted_join(quarantine.drop("fix_id"), outcome_lookup, ["order_id"])
    run_concurrently(
        warehouse.spark,
        lambda: _insert_released_orders(warehouse, outcomes.filter(IS_ACCEPTED)),
        lambda: warehouse.overwrite(tables.QUARANTINE_OUTCOMES, audit_rows),
    )
    replacement_exprs = {
        column: f"if({IS_DELETE}, NULL, {column})"
        for column in ("reason_codes", "order_amount")
    }
    return outcomes.select(
        "order_id", "held_rows", "outcome", "fix_id", *aliased(**replacement_exprs)
    )


def release_repaired_orders(warehouse: CatalogWarehouse, repaired: DataFrame) -> None:
    """Write the output of `repair_orders` as an audit record, and idempotently approve the orders that now pass."""
    warehouse.overwrite(tables.REPAIRED_ORDERS, repaired)
    _insert_released_orders(
        warehouse, filter_approved(warehouse.read(tables.REPAIRED_ORDERS))
    )


def _load_winning_fixes(
    warehouse: CatalogWarehouse, schema: StructType
) -> VersionedTable:
    """Load the winning-fixes ledger, resetting it if a full run has overwritten the orders it was merged into."""
    generation = VersionedTable(
        warehouse, tables.APPROVED, ORDER_ID_LAYOUT, schema
    ).notes["generation"]
    ledger = VersionedTable(
        warehouse,
        tables.WINNING_FIXES,
        _ORDER_ID_LAYOUT,
        StructType.fromDDL(_WINNING_FIX_SCHEMA),
    )
    if ledger.notes.get("target", generation) != generation:
        ledger.start_anew(StructType.fromDDL(_WINNING_FIX_SCHEMA))
    return ledger


def _find_superseding_fixes(
    latest_fixes: DataFrame, target: VersionedTable, ledger: VersionedTable
) -> DataFrame:
    """Return each `fix` newer than the ledger's, with the `current` approved order and the `original` before any fix."""
    current = target.look_up(latest_fixes).withColumnRenamed("row", "current")
    snapshot_columns = (
        (
            col(f"row.{quoted(column.name)}")
            if column.name in ledger.columns
            else lit(None).alias(column.name)
        )
        for column in current.schema["current"].dataType
    )
    # Do not restore an order that was demoted as a duplicate after its last fix.
    original_expr = """CASE WHEN row IS NULL OR row._outcome = 'REJECTED' THEN current
                       WHEN row._had_order AND (row._outcome = 'DELETED' OR current IS NOT NULL) THEN remembered END"""
    return (
        latest_fixes.select(
            KEY_COLUMN,
            *aliased(fix=f"struct(* EXCEPT ({KEY_COLUMN}))", _outcome=_OUTCOME_EXPR),
        )
        .join(ledger.look_up(latest_fixes), KEY_COLUMN, "left")
        .filter(
            "row IS NULL OR (fix._ingestion_ts, fix.fix_id) > (row._sent_at, row._fix_id)"
        )
        .join(current, KEY_COLUMN, "left")
        .withColumn("remembered", struct(*snapshot_columns))
        .select(
            KEY_COLUMN, "fix", "_outcome", "current", *aliased(original=original_expr)
        )
    )


def _build_ledger_rows(new_fixes: DataFrame, run_id: str) -> DataFrame:
    dates = array_of(
        f"string({utc_date(f'{version}.order_ts')})"
        for version in ("fix", "current", "original")
    )
    fix_exprs = {
        "order_id": "fix.order_id",
        "_sent_at": "fix._ingestion_ts",
        "_fix_id": "fix.fix_id",
        "_outcome": "_outcome",
        "_had_order": "original IS NOT NULL",
        "_run_id": literal(run_id),
        "_dates": f"array_compact({dates})",
    }
    original_exprs = {
        column: f"original.{quoted(column)}"
        for column in new_fixes.schema["original"].dataType.names
    }
    return new_fixes.select(*aliased(**original_exprs | fix_exprs))


def _insert_released_orders(warehouse: CatalogWarehouse, orders: DataFrame) -> None:
    """Insert orders whose ids are not yet in the approved table, filling missing columns with null."""
    target = warehouse.read(tables.APPROVED)
    new_orders = orders.join(target.select("order_id"), "order_id", "left_anti")
    inserts = (
        target.limit(0)
        .unionByName(new_orders, allowMissingColumns=True)
        .select(*target.columns)
    )
    if warehouse.is_view(tables.APPROVED):
        VersionedTable(
            warehouse, tables.APPROVED, ORDER_ID_LAYOUT, inserts.schema
        ).revise(inserts)
    else:
        warehouse.append(tables.APPROVED, inserts)
