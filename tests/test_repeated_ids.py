"""Duplicate detection produces exact flags while shuffling only the keys and a few candidate rows."""

from __future__ import annotations

import pytest

from siftgate.operators import joins
from siftgate.operators.joins import flag_duplicates_by_keys
from siftgate.queries.audits import gate_escape_audit
from tests.comparing import assert_same_rows
from tests.test_revisions import orders, count_rows_shuffled_and_written


@pytest.mark.parametrize("screen_words", [1, joins.SCREEN_WORDS])
def test_duplicate_flags_match_window_counts_regardless_of_prefilter_size(
    shuffling_spark, monkeypatch, screen_words
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", screen_words)
    df = shuffling_spark.range(400, numPartitions=2).selectExpr(
        "id",
        "CASE WHEN id < 2 THEN NULL WHEN id < 200 THEN id div 2 ELSE id END AS number",
        "double(CASE WHEN id = 300 THEN '-0.0' WHEN id IN (1, 301) THEN 'NaN' ELSE string(id) END) AS amount",
        "collate(CASE id WHEN 350 THEN 'a' WHEN 351 THEN 'A' ELSE string(id) END, 'UTF8_LCASE') AS name",
    )
    keys_by_flag = {f"same_{key}": [key] for key in ("number", "amount", "name")}
    window_exprs = (
        f"count(*) OVER (PARTITION BY {key}) > 1 AS {flag}"
        for flag, (key,) in keys_by_flag.items()
    )
    assert_same_rows(
        flag_duplicates_by_keys(df, keys_by_flag).select("id", *keys_by_flag),
        df.selectExpr("id", *window_exprs),
    )


def test_escape_audit_shuffles_each_id_twice_and_few_full_rows(
    shuffling_spark, tmp_path
):
    ids_df = shuffling_spark.range(10_000, numPartitions=2).selectExpr(
        "if(id = 0, 1, id) AS id"
    )
    raw_df = (
        orders(ids_df)
        .selectExpr("*", "'PAID' AS status", "'shop' AS _source_system")
        .replace("5", " 2", "order_id")
    )
    raw_df.write.parquet(f"{tmp_path}/raw_orders.parquet")
    audit_df = gate_escape_audit(shuffling_spark, str(tmp_path))
    results = []
    rows_shuffled, _ = count_rows_shuffled_and_written(
        shuffling_spark, tmp_path, lambda: results.extend(audit_df.collect())
    )
    assert [(row.order_id, row.findings) for row in results] == [
        ("2", ["LOOKALIKE_ORDER_ID"])
    ]
    assert rows_shuffled < 2 * 10_000 + 100
