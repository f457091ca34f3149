from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from math import nan

import pyarrow as pa

from siftgate.operators.components import connected_components
from siftgate.operators.duplicates import (
    PURCHASE_KEY,
    cluster_resubmissions,
    build_status_history,
)
from siftgate.operators.gate import apply_quality_gate
from siftgate.operators.silver import cast_to_silver_schema
from tests.building import parse_utc, event, table
from tests.comparing import assert_same_rows, collect_as_dicts


def reference_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def timestamp_at_offset(seconds: float) -> str:
    return (parse_utc("2025-03-10") + timedelta(seconds=seconds)).isoformat()


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, node) for node in range(900, 950)),
        (500, 501),
        (501, 502),
        (502, 500),
        (700, 700),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    assert_same_rows(
        components_df,
        [
            (node, component_id)
            for node, component_id in reference_components(edges).items()
            if node != component_id
        ],
    )


def test_resubmission_clusters_match_brute_force(shuffling_spark):
    rng = random.Random(3)
    events = [
        event(
            f"SO-{rng.randrange(600)}",
            order_ts=timestamp_at_offset(
                rng.randrange(400) * 100 + rng.choice([0, 0, 1e-6])
            ),
            unit_price=rng.choice([1.0, nan]),
        )
        for _ in range(250)
    ]
    orders_df = cast_to_silver_schema(table(shuffling_spark, events))
    edges = [
        (a["order_id"], b["order_id"])
        for a, b in combinations(collect_as_dicts(orders_df), 2)
        if a["order_id"] != b["order_id"]
        and all(repr(a[column]) == repr(b[column]) for column in PURCHASE_KEY)
        and abs(a["order_ts"] - b["order_ts"]) <= timedelta(seconds=300)
    ]
    clusters = reference_components(edges)
    cluster_sizes = Counter(clusters.values())
    assert len(cluster_sizes) > 5 and max(cluster_sizes.values()) > 10
    expected = [
        (order_id, cluster_id, cluster_sizes[cluster_id])
        for order_id, cluster_id in clusters.items()
    ]
    assert_same_rows(cluster_resubmissions(orders_df), expected)


def test_status_history_merges_runs_across_time_buckets(shuffling_spark):
    rng = random.Random(4)
    events = [
        event(
            rng.choice(["HOT", "HOT", "WARM", f"SO-{i}"]),
            rng.choice(["2025-03-11", "2025-03-12"]),
            order_ts=timestamp_at_offset(rng.randrange(120)),
            status=rng.choice(["PAID", "PAID", "PAID", "SHIPPED"]),
        )
        for i in range(300)
    ]
    histories, expected = defaultdict(list), []
    for row in events:
        histories[row["order_id"]].append(
            (parse_utc(row["order_ts"]), row["_ingestion_ts"], row["status"])
        )
    for order_id, history in histories.items():
        runs = [
            list(run) for _, run in groupby(sorted(history), key=lambda entry: entry[2])
        ]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [[None]]]), start=1
        ):
            expected.append(
                (order_id, run_number, run[0][2], run[0][0], next_run[0][0], len(run))
            )
    assert_same_rows(
        build_status_history(
            apply_quality_gate(table(shuffling_spark, events)), slot_seconds=4
        ),
        expected,
    )
