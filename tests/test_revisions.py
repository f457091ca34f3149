"""Tests for versioned tables and the incremental jobs that use them to keep cost independent of history size."""

from __future__ import annotations

import json
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from siftgate.plans.corrections import merge_fixes
from siftgate.plans.incremental_gate import apply_batch
from siftgate.sources import revisions
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.revisions import TableLayout, VersionedTable, null_safe_key
from siftgate.sources.warehouse import CatalogWarehouse
from siftgate.streaming.fix_matching import match_batch
from siftgate.streaming.gates import store_unseen
from tests.comparing import assert_same_rows

TABLE_SCHEMA = "name string, value int"


def open_revisable_table(warehouse, change_id):
    return VersionedTable(
        warehouse,
        "t",
        TableLayout(key="name"),
        StructType.fromDDL(TABLE_SCHEMA),
        change_id,
    )


def keys(spark, key_values):
    return create_local_dataframe(spark, zip(key_values), "_key string")


def test_active_partitions_are_never_overwritten_and_their_count_is_bounded():
    for count in range(1, 3000):
        before = revisions._get_revision_partitions(count)
        after = revisions._get_revision_partitions(count + 1)
        assert len(set(after)) == len(after) <= 2 + 7 * 4
        assert after[-1] not in before and len(set(after) - set(before)) == 1 + (
            count % 8 == 1 and count > 1
        )


def test_table_matches_reference_dict_through_two_compaction_levels(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    warehouse, rng, expected = replace(warehouse, buckets=2), random.Random(0), {}
    for revision in range(11):
        deleted_keys, num_inserts = rng.sample("abcdef", 3), (
            rng.randrange(3) if revision != 7 else 0
        )
        inserts = dict.fromkeys(deleted_keys[:num_inserts], revision)
        open_revisable_table(warehouse, str(revision)).revise(
            create_local_dataframe(spark, inserts.items(), TABLE_SCHEMA),
            keys(spark, deleted_keys),
        )
        expected = {
            name: value for name, value in expected.items() if name not in deleted_keys
        } | inserts
        assert_same_rows(warehouse.read("t"), expected.items())
    assert len(revisions._get_revision_partitions(11)) == 4


def test_retried_change_reads_prior_state_and_replaces_first_attempt(spark, warehouse):
    warehouse.overwrite(
        "t",
        create_local_dataframe(spark, [("a", 1), ("b", 2), (None, 3)], TABLE_SCHEMA),
    )
    open_revisable_table(warehouse, "first").revise(
        create_local_dataframe(spark, [("c", 9)], TABLE_SCHEMA), keys(spark, "a")
    )
    retry_table = open_revisable_table(warehouse, "first")
    assert_same_rows(
        retry_table.look_up(keys(spark, "ac")).select("_key", "row.value"), [("a", 1)]
    )
    retry_table.revise(
        create_local_dataframe(spark, [], TABLE_SCHEMA), keys(spark, "b")
    )
    assert_same_rows(warehouse.read("t"), [("a", 1), (None, 3)])
    assert_same_rows(
        open_revisable_table(warehouse, "next").look_up(keys(spark, "bc")),
        [("b", None)],
    )


def test_overwrite_replaces_view_with_table_and_discards_revision_log(spark, warehouse):
    open_revisable_table(warehouse, "first").revise(
        create_local_dataframe(spark, [("a", 1)], TABLE_SCHEMA)
    )
    warehouse.overwrite("t", create_local_dataframe(spark, [("b", 2)], TABLE_SCHEMA))
    assert not warehouse.is_view("t")
    open_revisable_table(warehouse, "first").revise(
        create_local_dataframe(
            spark, [("c", 3, True)], f"{TABLE_SCHEMA}, is_new boolean"
        )
    )
    assert_same_rows(warehouse.read("t"), [("b", 2, None), ("c", 3, True)])


def collect_task_metrics(spark, log_dir, action) -> list[dict]:
    """Run `action` and return its per-task metrics, parsed from an event log written to `log_dir`."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    no_attempt_id = jvm.scala.Option.empty()
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", no_attempt_id, log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(spark, log_dir, action) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, log_dir, action)
    )


def count_rows_shuffled_and_written(spark, log_dir, action) -> tuple[int, int]:
    """Run `action` and return the number of rows its tasks shuffled and the number they wrote."""
    task_metrics = collect_task_metrics(spark, log_dir, action)
    rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    return rows_shuffled, sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )


@pytest.mark.parametrize("names", [["a", "a", None, None, "b"], []])
def test_overwrite_evaluates_rows_once_and_indexes_keys_of_settled_rows(
    spark, warehouse, names
):
    udf_calls = spark.sparkContext.accumulator(0)

    def is_duplicate(name):
        udf_calls.add(1)
        return names.count(name) > 1

    input_df = create_local_dataframe(spark, zip(names), "name string")
    flagged_df = input_df.withColumn("repeats", udf(is_duplicate, "boolean")("name"))
    layout = TableLayout(key=null_safe_key("name"), settled="repeats")
    versioned_table = VersionedTable(warehouse, "t", layout, flagged_df.schema)
    for _ in range(2):
        versioned_table.overwrite(flagged_df)
    assert udf_calls.value == 2 * len(names)
    assert_same_rows(warehouse.read("t").select("name"), zip(names))
    lookup_df = versioned_table.look_up(keys(spark, ["=a", "", "=b", "=c"])).select(
        "_key", "row.name"
    )
    assert_same_rows(
        lookup_df, [("=a", None), ("", None), ("=b", "b")] if names else []
    )


def orders(numbers):
    return numbers.selectExpr(
        "string(id) AS order_id",
        *(
            f"'x' AS {name}"
            for name in ("customer_id", "region", "product_id", "_source_file")
        ),
        "'2025-03-10' AS order_ts",
        "id % 5 AS quantity",
        "1.0 AS unit_price",
        "TIMESTAMP'2025-03-11' AS _ingestion_ts",
    )


def failures_and_fixes(numbers):
    failures_df = orders(numbers).selectExpr(
        "order_id", "_ingestion_ts", "array('NULL_REGION') AS reason_codes"
    )
    fixes_df = failures_df.selectExpr(
        "order_id",
        "bigint(order_id) AS fix_id",
        "'DELETE' AS fix_kind",
        "_ingestion_ts AS sent_at",
    )
    return failures_df.unionByName(fixes_df, allowMissingColumns=True)


def merge_as_fixes(warehouse, rows, number):
    fixes_df = rows.selectExpr(
        "*", f"{number}L AS fix_id", "'REPLACE' AS fix_kind", "_ingestion_ts AS sent_at"
    )
    merge_fixes(warehouse, fixes_df.drop("_source_file", "_ingestion_ts"), "run")


# Of the batch's 100 IDs, 20 already exist and 16 of those are approved. Write counts include scratch and marker rows.
@pytest.mark.parametrize(
    ("job", "rows", "n_written"),
    [
        (apply_batch, orders, 100 + 3 * 20 + 16),
        (store_unseen, orders, 80),
        (match_batch, failures_and_fixes, 4 * 100 + 80),
        (merge_as_fixes, orders, 7 * 100),
    ],
)
def test_batch_cost_is_independent_of_history_size(
    shuffling_spark, tmp_path_factory, job, rows, n_written
):
    def measure_batch_cost(history_size):
        warehouse = CatalogWarehouse.in_scratch(shuffling_spark)
        job(
            warehouse, rows(shuffling_spark.range(80, history_size, numPartitions=2)), 0
        )
        batch_df = rows(shuffling_spark.range(100, numPartitions=2))
        return count_rows_shuffled_and_written(
            shuffling_spark,
            tmp_path_factory.mktemp("events"),
            lambda: job(warehouse, batch_df, 1),
        )

    rows_shuffled, rows_written = measure_batch_cost(5_000)
    assert (rows_shuffled, rows_written) == measure_batch_cost(50_000)
    assert rows_written == n_written and rows_shuffled < 3_000
