"""Validate orders incrementally, batch by batch, with the same result as a full run.

The approved and quarantine tables are versioned tables keyed by order id. Each batch looks up its ids in both, which
shuffles only the batch. It then writes its own rows and rewrites only the stored rows whose ids it duplicates.

To recover an interrupted batch, apply it again before any other batch. Reapplying a completed batch is
a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate import tables
from siftgate.functions.dates import utc_date
from siftgate.functions.sql import (
    array_of,
    literal,
    aliased,
    explode_structs,
    quoted,
    struct_of,
)
from siftgate.operators.gate import DUPLICATE_RULE, REASON_CODES, validate_orders
from siftgate.operators.joins import (
    KEY_ROW_COUNT,
    count_rows_per_key,
    flag_matching_keys,
)
from siftgate.operators.rules import IS_PASSED, filter_approved, build_quarantine_rows
from siftgate.operators.silver import cast_to_silver_schema, get_lineage_columns
from siftgate.schemas import DUPLICATE_FLAG
from siftgate.session import run_concurrently
from siftgate.sources.revisions import (
    KEY_COLUMN,
    ChangeReader,
    TableLayout,
    VersionedTable,
    null_safe_key,
)
from siftgate.sources.scratch import borrowed_folder, materialize
from siftgate.sources.warehouse import CatalogWarehouse

# Once a row is flagged as a duplicate, no later change clears the flag.
ORDER_ID_LAYOUT = TableLayout(
    key=null_safe_key("order_id"), settled=DUPLICATE_FLAG, sort_by="order_ts"
)


def apply_batch(
    warehouse: CatalogWarehouse, bronze: DataFrame, batch_id: int, run_id: str = ""
) -> None:
    """Validate a batch of raw order events and merge it into the tables, which may be missing or from a full run.

    In the quarantine table, `demoted_by` is the batch that revoked a row's approval, if it was ever approved. Silver is
    also updated if it exists.
    """
    change_name = f"batch {batch_id}"
    run_id = run_id or f"batch-{batch_id}"
    incoming = cast_to_silver_schema(
        bronze, keep=[*get_lineage_columns(bronze), f"bigint({batch_id}) AS batch_id"]
    )
    typed = incoming.selectExpr("*", f"false AS {DUPLICATE_FLAG}")
    failed = build_quarantine_rows(validate_orders(typed), run_id).selectExpr(
        "*", "batch_id AS demoted_by"
    )
    approved = VersionedTable(
        warehouse,
        tables.APPROVED,
        ORDER_ID_LAYOUT,
        validate_orders(typed).schema,
        change_name,
    )
    quarantine = VersionedTable(
        warehouse, tables.QUARANTINE, ORDER_ID_LAYOUT, failed.schema, change_name
    )
    if _has_changed_since_batch(approved, batch_id) or _has_changed_since_batch(
        quarantine, batch_id
    ):
        return
    metadata = {
        "last_batch": batch_id,
        "highest_batch": max(
            batch_id, int(quarantine.notes.get("highest_batch", batch_id))
        ),
    }

    with borrowed_folder(warehouse.spark) as duplicates_dir, borrowed_folder(
        warehouse.spark
    ) as silver_dir:
        duplicates = materialize(
            _find_duplicate_ids(incoming, approved, quarantine), duplicates_dir
        )
        silver = flag_matching_keys(
            incoming,
            duplicates.select("order_id", KEY_ROW_COUNT),
            ["order_id"],
            DUPLICATE_FLAG,
        )
        if has_silver := warehouse.exists(tables.SILVER):
            # With three tables to write, materializing the batch is cheaper than repeating the cast and join for each.
            silver = materialize(silver, silver_dir)
        validated = validate_orders(silver)
        demoted = _build_demoted_rows(duplicates, batch_id, run_id)
        quarantine_rows = build_quarantine_rows(validated, run_id).unionByName(
            demoted, allowMissingColumns=True
        )
        writes = [
            lambda: approved.revise(
                filter_approved(validated),
                retire=duplicates.filter(f"row.{IS_PASSED}"),
                **metadata,
            ),
            lambda: quarantine.revise(quarantine_rows, retire=duplicates, **metadata),
        ]
        if has_silver:
            writes.append(
                lambda: _merge_into_silver(warehouse, silver, duplicates, change_name)
            )
        run_concurrently(warehouse.spark, *writes)


def create_batch_reader(warehouse: CatalogWarehouse, batch_id: int) -> ChangeReader:
    """Create a reader for finding the rows a batch added or demoted without scanning earlier history."""
    return ChangeReader(warehouse, f"batch {batch_id}")


def get_changed_dates(warehouse: CatalogWarehouse, batch_id: int) -> list[str]:
    """Return the dates of orders a batch approved or demoted, as ISO strings because some are after the year 9999."""
    reader = create_batch_reader(warehouse, batch_id)
    added = (
        reader.read(tables.APPROVED).filter(f"batch_id = {batch_id}").select("order_ts")
    )
    demoted = (
        reader.read(tables.QUARANTINE)
        .filter(f"demoted_by = {batch_id}")
        .select("order_ts")
    )
    dates = added.union(demoted).select(*aliased(day=utc_date("order_ts"))).distinct()
    return [day for (day,) in dates.selectExpr("string(day)").collect()]


def build_batch_ledger(warehouse: CatalogWarehouse) -> DataFrame:
    """Compute per-batch row counts and running totals for both tables from the lineage columns of the stored rows.

    Rows from a full run or a correction count as an initial batch with a null id.
    """
    outcomes = (
        warehouse.read(tables.APPROVED)
        .selectExpr("batch_id", "true AS was_approved", "bigint(NULL) AS demoted_by")
        .union(
            warehouse.read(tables.QUARANTINE).selectExpr(
                "batch_id", "demoted_by IS NOT NULL", "demoted_by"
            )
        )
        .groupBy("batch_id", "was_approved", "demoted_by")
        .agg(*aliased(n="count(*)"))
    )
    entries = (
        struct_of(
            batch_id="batch_id",
            arrived="n",
            added="if(was_approved, n, 0)",
            demoted="0L",
        ),
        struct_of(batch_id="demoted_by", arrived="0L", added="0L", demoted="n"),
    )
    # An unpartitioned window is safe here because its input has only one row per batch.
    running_window = "OVER (ORDER BY batch_id)"
    return (
        outcomes.select(explode_structs(entries))
        .filter("batch_id IS NOT NULL OR arrived > 0")
        .groupBy("batch_id")
        .agg(
            *aliased(
                batch_rows="sum(arrived)",
                approved_added="sum(added)",
                demoted_rows="sum(demoted)",
            )
        )
        .selectExpr(
            "*",
            f"sum(approved_added - demoted_rows) {running_window} AS valid_rows",
            f"sum(batch_rows - approved_added + demoted_rows) {running_window} AS quarantined_rows",
        )
    )


def _has_changed_since_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table has applied this batch and changed since. Only an out-of-order batch requires a scan."""
    if (
        batch_id > int(table.notes.get("highest_batch", batch_id - 1))
        or table.is_repeat
    ):
        return False
    return (
        table.notes["last_batch"] == str(batch_id)
        or not table.read().filter(f"batch_id = {batch_id}").isEmpty()
    )


def _find_duplicate_ids(
    incoming: DataFrame, approved: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Return ids duplicated within the batch or already stored, each with its previously unique stored `row`, if any."""
    ids = count_rows_per_key(incoming, ["order_id"]).select(
        "*", *aliased(_key=null_safe_key("order_id"))
    )
    existing = approved.look_up(ids).unionByName(
        quarantine.look_up(ids), allowMissingColumns=True
    )
    return (
        ids.join(
            existing.groupBy(KEY_COLUMN).agg(*aliased(row="max(row)", is_known="true")),
            KEY_COLUMN,
            "left",
        )
        .filter(f"is_known OR {KEY_ROW_COUNT} > 1")
        .drop("is_known")
    )


def _build_demoted_rows(duplicates: DataFrame, batch_id: int, run_id: str) -> DataFrame:
    """Build quarantine rows for the stored rows that this batch turns into duplicates."""
    # Insert the duplicate code after the built-in codes so that any configured rule codes stay last.
    n_built_in = (
        f"size(array_intersect(reason_codes, {array_of(map(literal, REASON_CODES))}))"
    )
    updates = {
        DUPLICATE_FLAG: "true",
        "reason_codes": f"array_insert(reason_codes, {n_built_in} + 1, '{DUPLICATE_RULE.code}')",
        "quality_status": "'FAIL'",
        "demoted_by": f"if({IS_PASSED}, bigint({batch_id}), demoted_by)",
        "run_id": f"coalesce(run_id, {literal(run_id)})",
        "quarantined_at": "coalesce(quarantined_at, current_timestamp())",
    }
    existing = duplicates.filter("row IS NOT NULL").select("row.*")
    return existing.select(
        *aliased(**{column: quoted(column) for column in existing.columns} | updates)
    )


def _merge_into_silver(
    warehouse: CatalogWarehouse,
    batch: DataFrame,
    duplicates: DataFrame,
    change_name: str,
) -> None:
    silver = VersionedTable(
        warehouse, tables.SILVER, ORDER_ID_LAYOUT, batch.schema, change_name
    )
    existing = silver.look_up(duplicates).filter("row IS NOT NULL")
    flagged = existing.select("row.*").selectExpr(
        f"* EXCEPT ({DUPLICATE_FLAG})", f"true AS {DUPLICATE_FLAG}"
    )
    silver.revise(
        batch.unionByName(flagged, allowMissingColumns=True), retire=duplicates
    )
