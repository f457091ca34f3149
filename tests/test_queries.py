"""Run every query on typical, edge-case and empty tables, comparing results with reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from siftgate.queries.index import QUERIES
from siftgate.queries.sql import load_sql
from tests.comparing import assert_matches_sql
from tests.odd_tables import make_edge_case_tables, write_tables

QUERIES_WITH_SQL = {
    name
    for name in QUERIES
    if files("siftgate.queries.sql").joinpath(f"{name}.sql").is_file()
}

# These queries cannot be expressed in SQL. Their operators' test modules verify them by brute force or on holdout data.
QUERIES_TESTED_ELSEWHERE = {
    "schema_drift_checks",
    "schema_drift_by_file",
    "bronze_undeclared_values",
    "quarantine_audit_sample",
    "quarantine_auto_repair",
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_hot_keys",
    "approx_replay_screen",
    "failure_rate_model",
    "missing_region_model",
    "daily_volume_forecast",
    "file_failure_clusters",
    "order_anomaly_scores",
    "rule_suggestions",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, shuffling_spark, data_root, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures. Serial runs on tables this small leave most cores idle."""
    typical_dir = f"{data_root}/sf0.001"
    edge_case_tables = make_edge_case_tables()
    inputs = {
        "ordinary": (spark, typical_dir),
        "odd": (
            shuffling_spark,
            write_tables(
                edge_case_tables, tmp_path_factory.mktemp("odd"), like=typical_dir
            ),
        ),
        "empty": (
            spark,
            write_tables(
                {name: [] for name in edge_case_tables},
                tmp_path_factory.mktemp("empty"),
                like=typical_dir,
            ),
        ),
    }

    def check_query(name, tables):
        session, data_dir = inputs[tables]
        result_df = QUERIES[name](session, data_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, load_sql(name), data_dir)
        else:
            assert result_df.toArrow().num_rows > 0 or tables == "empty"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()
