"""Skew-handling operators spread hot keys across tasks and return the same results as their naive equivalents."""

from __future__ import annotations

import pytest

from siftgate.operators import feed_audit, joins
from siftgate.operators.feed_audit import verify_duplicate_files, find_duplicate_files
from siftgate.operators.joins import (
    flag_duplicates,
    null_safe_join,
    salted_join,
    two_sided_salted_join,
)
from siftgate.operators.ordering import add_running_total
from tests.building import ARCHIVE_SCHEMA, make_archive_rows, table
from tests.comparing import assert_same_rows


def create_skewed_df(spark, num_rows: int, partitions: int = 8):
    """Create a DataFrame where a third of the rows have a null key, a sixth have key 1, and the rest have unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 6 = 1 THEN 1 ELSE id END"
    return spark.range(0, num_rows, numPartitions=partitions).selectExpr(
        "id", f"{key_expr} AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_salted_join_matches_unsalted_join(
    shuffling_spark, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    left_df = create_skewed_df(shuffling_spark, 300)
    right_df = shuffling_spark.sql(
        "VALUES (NULL, 10), (NULL, 200), (1L, 100), (2L, 1), (-1L, 0) AS other (key, least_id)"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], how, "id >= least_id", rows_per_shard=10
    )
    assert_same_rows(
        joined_df, null_safe_join(left_df, right_df, ["key"], how, "id >= least_id")
    )


def test_flag_duplicates_spreads_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    flagged_df = flag_duplicates(
        create_skewed_df(session, 900_000, partitions=32), ["key"], "repeats"
    )
    partition_counts = (
        flagged_df.selectExpr("*", "spark_partition_id() AS task")
        .groupBy("task", "repeats")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts if row.repeats) == 450_000
    assert sum(row["count"] for row in partition_counts) == 900_000
    assert max(row["count"] for row in partition_counts) < 75_000


def test_bucketed_running_total_matches_single_window(shuffling_spark):
    df = create_skewed_df(shuffling_spark, 200)
    expected_df = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key)",
        "sum(id) OVER (PARTITION BY key ORDER BY id)",
    )
    assert_same_rows(
        add_running_total(df, "id", ["key"], "id", "id div 7"), expected_df
    )


def test_duplicate_files_are_matched_by_line_order_not_line_number(shuffling_spark):
    lines = list("abcdefgg")
    distinct_files = {
        "swapped.json": list("bacdefgg"),
        "shorter.json": lines[:-2],
        "joined.json": ["ab", *lines[2:], ""],
    }
    archive_rows = [
        *make_archive_rows({"z.json": lines, **distinct_files}, "2025-07-01"),
        *make_archive_rows({"copy.json": lines}, "2025-07-02"),
        *make_archive_rows({"gaps.json": lines}, "2025-07-03", step=2),
    ]
    duplicates_df = find_duplicate_files(
        table(shuffling_spark, archive_rows, ARCHIVE_SCHEMA), lines_per_bucket=3
    ).filter("copy_of IS NOT NULL")
    assert_same_rows(
        duplicates_df.drop("landed_at"),
        [("copy.json", "z.json"), ("gaps.json", "z.json")],
    )


def test_files_with_md5_collision_are_not_duplicates(spark):
    # One of a published pair of distinct strings with the same MD5 digest; the replace() below gives the other.
    colliding_text = (
        "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    archive_rows = make_archive_rows(
        {"a.json": [colliding_text], "b.json": [colliding_text.replace("4hAc", "4hEc")]}
    )
    assert (
        find_duplicate_files(table(spark, archive_rows, ARCHIVE_SCHEMA))
        .filter("copy_of IS NOT NULL")
        .isEmpty()
    )


def test_matching_fingerprints_are_verified_line_by_line(spark, monkeypatch):
    files = {
        "a.json": "xy",
        "same.json": "xy",
        "swapped.json": "yx",
        "shorter.json": "x",
        "longer.json": "xyz",
    }
    archive_df = table(spark, make_archive_rows(files), ARCHIVE_SCHEMA)
    colliding_fingerprints_df = archive_df.selectExpr(
        "file_name", "landed_at", "'' AS fingerprint"
    ).distinct()
    monkeypatch.setattr(
        feed_audit, "_fingerprints", lambda *_: colliding_fingerprints_df
    )
    assert_same_rows(verify_duplicate_files(archive_df), [("same.json", "a.json")])


@pytest.mark.parametrize(("left_rows", "right_rows"), [(4, 600), (600, 4), (90, 90)])
def test_two_sided_salted_join_returns_all_pairs_and_spreads_hot_keys(
    spark, left_rows, right_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = create_skewed_df(session, left_rows)
    right_df = create_skewed_df(session, right_rows).withColumnRenamed("id", "other_id")
    joined_df = two_sided_salted_join(
        left_df, right_df, ["key"], "id <> other_id", rows_per_shard=10
    )
    assert_same_rows(
        joined_df, null_safe_join(left_df, right_df, ["key"], "inner", "id <> other_id")
    )
    assert (
        joined_df.selectExpr("spark_partition_id()", "key")
        .filter("key IS NULL")
        .distinct()
        .count()
        > 3
    )
