"""Stream-stream join of failed orders with the fixes sent by producers.

Either stream can lag the other indefinitely, so both are stored in tables. Each micro-batch reads only the time buckets
within its join window, filtered to its own order IDs. Previously seen rows are never joined with each other again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from siftgate import tables
from siftgate.functions.dates import time_bucket
from siftgate.functions.sql import any_of, aliased
from siftgate.operators.fixes import IS_USABLE_FIX, match_fixes
from siftgate.operators.gate import apply_row_level_gate
from siftgate.operators.joins import salted_join
from siftgate.operators.rules import IS_FAILED
from siftgate.session import run_concurrently
from siftgate.sources.revisions import KEY_COLUMN, TableLayout, VersionedTable
from siftgate.sources.scratch import borrowed_folder, materialize_with_metrics
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.control import StreamLauncher
from siftgate.streaming.gates import append_batch

# Skip the ID broadcast for larger batches, which are comparable in size to the time buckets they are joined with.
MAX_BROADCAST_IDS = 5_000_000

FAILURE_COLUMNS = ("order_id", "_ingestion_ts", "reason_codes")
FIX_COLUMNS = ("fix_id", "fix_kind", "sent_at")


def start_fix_matching(
    events: DataFrame,
    fixes: DataFrame,
    warehouse: CatalogWarehouse,
    launcher: StreamLauncher,
    within_hours: int = 168,
) -> StreamingQuery:
    """Match failed events to fixes sent within `within_hours`, writing each match as soon as both sides arrive."""
    failures = apply_row_level_gate(events).filter(IS_FAILED).select(*FAILURE_COLUMNS)
    combined_df = failures.unionByName(
        fixes.filter(IS_USABLE_FIX).select("order_id", *FIX_COLUMNS),
        allowMissingColumns=True,
    )
    return launcher.for_each_batch(
        "fix_matching",
        combined_df,
        partial(match_batch, warehouse, within_hours=within_hours),
    )


def match_batch(
    warehouse: CatalogWarehouse,
    batch_df: DataFrame,
    batch_id: int,
    within_hours: int = 168,
) -> None:
    """Store a micro-batch of failures and fixes, and append the matches with at least one side in this batch."""
    bucketed_df = batch_df.select(
        "*",
        *aliased(
            _slot=time_bucket("coalesce(_ingestion_ts, sent_at)", within_hours * 3_600)
        ),
    )
    with borrowed_folder(warehouse.spark) as folder:
        incoming_df, metrics = materialize_with_metrics(
            bucketed_df, folder, rows="count(*)", slots="collect_set(_slot)"
        )
        bucket_filter = any_of(
            [
                f"_slot BETWEEN {bucket - 1} AND {bucket + 1}"
                for bucket in metrics["slots"]
            ]
        )

        def read_join_candidates(table: VersionedTable) -> DataFrame:
            candidates_df = table.read().drop(KEY_COLUMN).filter(bucket_filter)
            if metrics["rows"] > MAX_BROADCAST_IDS:
                return candidates_df
            id_hashes = broadcast(
                incoming_df.select(*aliased(_id="xxhash64(order_id)"))
            )
            return candidates_df.join(
                id_hashes, expr("xxhash64(order_id) = _id"), "left_semi"
            )

        failures = incoming_df.filter("reason_codes IS NOT NULL").select(
            *FAILURE_COLUMNS, "_slot"
        )
        fixes = (
            incoming_df.filter("fix_id IS NOT NULL")
            .select("order_id", *FIX_COLUMNS, "_slot")
            .distinct()
        )
        seen_failures = VersionedTable(
            warehouse,
            tables.SEEN_FAILURES,
            TableLayout(),
            failures.schema,
            f"batch {batch_id}",
        )
        seen_fixes = VersionedTable(
            warehouse,
            tables.SEEN_FIXES,
            TableLayout(),
            fixes.schema,
            f"batch {batch_id}",
        )
        old_failures = read_join_candidates(seen_failures)
        old_fixes = read_join_candidates(seen_fixes)
        fixes = fixes.join(old_fixes.select("fix_id"), "fix_id", "left_anti")
        matches = match_fixes(
            _union_with_join_side(old_failures, failures, "'old'", "'new'").drop(
                "_slot"
            ),
            _union_with_join_side(
                old_fixes, fixes, "'new'", "explode(array('old', 'new'))"
            ).drop("_slot"),
            within_hours,
            also_on=["_side"],
        )
        run_concurrently(
            warehouse.spark,
            lambda: seen_failures.revise(failures),
            lambda: seen_fixes.revise(fixes),
            lambda: append_batch(
                warehouse,
                tables.FIX_MATCHES,
                matches.select(*FAILURE_COLUMNS, *FIX_COLUMNS),
                batch_id,
            ),
        )


def write_unmatched_failures(warehouse: CatalogWarehouse) -> None:
    """Overwrite the table of failed events that have no matching fix yet."""
    join_keys = ["order_id", "_ingestion_ts"]
    failures = warehouse.read(tables.SEEN_FAILURES).select(*FAILURE_COLUMNS)
    matched_keys = warehouse.read(tables.FIX_MATCHES).select(*join_keys).distinct()
    warehouse.overwrite(
        tables.UNANSWERED_FAILURES,
        salted_join(failures, matched_keys, join_keys, "left_anti"),
    )


def _union_with_join_side(
    old_df: DataFrame, new_df: DataFrame, old_side: str, new_side: str
) -> DataFrame:
    """Union old and new rows, adding a `_side` join key.

    For a failure, `_side` says whether it is old or new. For a fix, it says which failures the fix may match.
    """
    return old_df.selectExpr("*", f"{old_side} AS _side").unionByName(
        new_df.selectExpr("*", f"{new_side} AS _side")
    )
