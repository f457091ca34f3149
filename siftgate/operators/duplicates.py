"""Classification, deduplication and clustering of duplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.dates import MICROS_PER_SECOND, micros_between, time_bucket
from siftgate.functions.sql import is_missing, aliased
from siftgate.operators.components import connected_components
from siftgate.operators.gate import DUPLICATE_RULE
from siftgate.operators.joins import count_rows_per_key, salted_join
from siftgate.operators.rules import IS_PASSED
from siftgate.schemas import DUPLICATE_FLAG, ORDER_COLUMNS
from siftgate.sources.scratch import materialize

FAILED_ONLY_AS_DUPLICATE = f"reason_codes = array('{DUPLICATE_RULE.code}')"

# Deduplication keeps the version of an order that sorts last by these columns, in this order of precedence.
DEDUP_SORT_COLUMNS = (
    "order_ts",
    "_ingestion_ts",
    "customer_id",
    "region",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "status",
)

# Rows that match on these columns and are close in time are treated as the same purchase.
PURCHASE_KEY = ("customer_id", "product_id", "quantity", "unit_price")


def classify_duplicates(silver: DataFrame) -> DataFrame:
    """Classify each duplicate id as REPLAY (identical versions), CONFLICT (differing versions) or MISSING_ID."""
    kind_expr = f"CASE WHEN {is_missing('order_id')} THEN 'MISSING_ID' WHEN variants = 1 THEN 'REPLAY' ELSE 'CONFLICT' END"
    return (
        silver.filter(DUPLICATE_FLAG)
        .groupBy("order_id")
        .agg(
            *aliased(
                copies="count(*)",
                variants=f"count(DISTINCT struct({', '.join(ORDER_COLUMNS[1:])}))",
                file_count="count(DISTINCT _source_file)",
                first_ingested_at="min(_ingestion_ts)",
                last_ingested_at="max(_ingestion_ts)",
            )
        )
        .select("*", *aliased(duplicate_kind=kind_expr))
    )


def get_latest_versions(validated_df: DataFrame) -> DataFrame:
    """Return the latest version of each order among the rows that failed only the duplicate rule."""
    return (
        validated_df.filter(FAILED_ONLY_AS_DUPLICATE)
        .groupBy("order_id")
        .agg(
            *aliased(
                survivor=f"max(struct({', '.join(DEDUP_SORT_COLUMNS)}, order_amount))",
                candidate_rows="count(*)",
            )
        )
        .select("order_id", "survivor.*", "candidate_rows")
        .select(*ORDER_COLUMNS, "_ingestion_ts", "order_amount", "candidate_rows")
    )


def build_status_history(validated_df: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Build an SCD Type 2 status history, with one row per run of an order's consecutive same-status events.

    Rows with duplicate ids are treated as status updates. An approved order has a single event and needs no sorting.
    Other orders' events are sorted only within time buckets of `slot_seconds`, and the buckets are merged using one
    summary row each, so that a placeholder id with billions of events is distributed across the cluster.
    """
    valid_df = validated_df.filter(
        f"status IS NOT NULL AND ({IS_PASSED} OR {FAILED_ONLY_AS_DUPLICATE})"
    )
    events = materialize(
        valid_df.select(
            "order_id", "order_ts", "_ingestion_ts", "status", DUPLICATE_FLAG
        )
    )
    single_versions = events.filter(f"NOT {DUPLICATE_FLAG}").selectExpr(
        "order_id",
        "1L AS version_no",
        "status",
        "order_ts AS valid_from",
        "NULL AS valid_to",
        "1L AS event_count",
    )
    runs = _status_runs_per_bucket(events.filter(DUPLICATE_FLAG), slot_seconds)
    next_start = "lead(starts_at) OVER (PARTITION BY order_id, slot ORDER BY run_no)"
    versions = (
        runs.join(_bucket_boundaries(runs), ["order_id", "slot"])
        .select(
            "*",
            *aliased(
                version_no="earlier_versions + run_no",
                ends_at=f"coalesce({next_start}, next_slot_at)",
            ),
        )
        .groupBy("order_id", "version_no", "status")
        .agg(
            *aliased(
                valid_from="min(starts_at)",
                valid_to="if(count(ends_at) = count(*), max(ends_at), NULL)",
                event_count="sum(events)",
            )
        )
    )
    return versions.unionByName(single_versions)


def cluster_resubmissions(orders: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Transitively cluster the order ids under which the same purchase was resubmitted within `max_gap_seconds`.

    To avoid a pairwise self-join, rows are sessionized and each id is linked to the smallest id in each of its
    sessions. Only ids that span multiple sessions add work to the connected components step.
    """
    edges = materialize(_build_session_edges(orders, max_gap_seconds))
    order_nodes = edges.groupBy("order_id").agg(
        *aliased(node="min(burst)", _key_rows="count(*)")
    )
    components = connected_components(
        salted_join(edges, order_nodes, ["order_id"], "inner").select("burst", "node")
    )
    members = materialize(
        salted_join(
            order_nodes.select("order_id", "node"), components, ["node"]
        ).selectExpr("order_id", "coalesce(component, node) AS cluster_id")
    )
    cluster_sizes = count_rows_per_key(members, ["cluster_id"]).selectExpr(
        "*", "_key_rows AS cluster_size"
    )
    return salted_join(members, cluster_sizes, ["cluster_id"], "inner")


def _status_runs_per_bucket(events: DataFrame, slot_seconds: int) -> DataFrame:
    bucket_window = (
        "OVER (PARTITION BY order_id, slot ORDER BY order_ts, _ingestion_ts, status)"
    )
    return (
        events.groupBy("order_id", "order_ts", "_ingestion_ts", "status")
        .agg(*aliased(copies="count(*)", slot=time_bucket("order_ts", slot_seconds)))
        .select(
            "*",
            *aliased(changes=f"status IS DISTINCT FROM lag(status) {bucket_window}"),
        )
        .select("*", *aliased(run_no=f"sum(int(changes)) {bucket_window}"))
        .groupBy("order_id", "slot", "run_no", "status")
        .agg(*aliased(starts_at="min(order_ts)", events="sum(copies)"))
    )


def _bucket_boundaries(runs: DataFrame) -> DataFrame:
    """Return each time bucket's version number offset and the start time of the next bucket's first run.

    The offset counts the versions that ended before the bucket's first run, which may continue the previous
    bucket's last run.
    """
    order_window = "OVER (PARTITION BY order_id ORDER BY slot)"
    return (
        runs.groupBy("order_id", "slot")
        .agg(
            *aliased(
                runs="count(*)",
                first_status="min_by(status, run_no)",
                last_status="max_by(status, run_no)",
                slot_at="min(starts_at)",
            )
        )
        .select(
            "*", *aliased(continues=f"first_status <=> lag(last_status) {order_window}")
        )
        .selectExpr(
            "order_id",
            "slot",
            f"sum(runs - int(continues)) {order_window} - runs AS earlier_versions",
            f"lead(slot_at) {order_window} AS next_slot_at",
        )
    )


def _build_session_edges(orders: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return an edge from each `order_id` to the smallest id (`burst`) of every session it shares with another id.

    A bucket summary holds up to two ids, so only the rare buckets with more than two rows are joined back to the orders.
    """
    bucketed_orders = (
        orders.filter(" AND ".join(f"{column} IS NOT NULL" for column in PURCHASE_KEY))
        .filter(f"NOT {is_missing('order_id')}")
        .select(
            "order_id",
            *PURCHASE_KEY,
            "order_ts",
            *aliased(slot=time_bucket("order_ts", max_gap_seconds)),
        )
    )
    buckets = materialize(_sessionize_buckets(bucketed_orders, max_gap_seconds))
    large_bucket_orders = salted_join(
        bucketed_orders,
        buckets.filter("_key_rows > 2"),
        [*PURCHASE_KEY, "slot"],
        "inner",
    )
    return (
        buckets.selectExpr("explode(array(least_id, greatest_id)) AS order_id", "burst")
        .union(large_bucket_orders.select("order_id", "burst"))
        .filter("burst IS NOT NULL")
        .distinct()
    )


def _sessionize_buckets(bucketed_orders: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return one summary row per purchase and time bucket, excluding single-row sessions.

    `burst` is the session's smallest order id, or null unless the session has multiple ids. All rows in a bucket
    belong to the same session, so the windows run over buckets, of which a purchase has a bounded number per year
    regardless of its row count.
    """
    partition_cols = ", ".join(PURCHASE_KEY)
    purchase_window = f"OVER (PARTITION BY {partition_cols} ORDER BY slot)"
    session_window = f"OVER (PARTITION BY {partition_cols}, burst_no)"
    within_max_gap = f"<= {max_gap_seconds * MICROS_PER_SECOND}"
    return (
        bucketed_orders.groupBy(*PURCHASE_KEY, "slot")
        .agg(
            *aliased(
                first_ts="min(order_ts)",
                last_ts="max(order_ts)",
                least_id="min(order_id)",
                greatest_id="max(order_id)",
                _key_rows="count(*)",
            )
        )
        .selectExpr(
            "*",
            f"{micros_between(f'lag(last_ts) {purchase_window}', 'first_ts')} {within_max_gap} AS follows",
            f"{micros_between('last_ts', f'lead(first_ts) {purchase_window}')} {within_max_gap} AS followed",
        )
        .filter("follows OR followed OR _key_rows > 1")
        .select("*", *aliased(burst_no=f"sum(if(follows, 0, 1)) {purchase_window}"))
        .select(
            "*",
            *aliased(
                first_id=f"min(least_id) {session_window}",
                last_id=f"max(greatest_id) {session_window}",
            ),
        )
        .select(
            "*",
            *aliased(
                burst="if(slot IS NOT NULL AND first_id < last_id, first_id, NULL)"
            ),
        )
        .select(*PURCHASE_KEY, "slot", "least_id", "greatest_id", "burst", "_key_rows")
    )
