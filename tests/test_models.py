"""Tests that evaluate the models on holdout data against simple baselines."""

from __future__ import annotations

import random
from datetime import date, timedelta
from statistics import fmean, stdev

import numpy as np
import pandas as pd
import pytest

from siftgate.models.anomalies import score_orders
from siftgate.models.failure_rate import predict_failure_rates
from siftgate.models.file_clusters import cluster_files
from siftgate.models.missing_region import predict_regions
from siftgate.models.price_bounds import compute_price_bounds
from siftgate.models.rule_mining import suggest_rules
from siftgate.models.volume_forecast import forecast_daily_rows
from siftgate.operators.configured_rules import apply_rules, load_rules
from siftgate.operators.gate import REASON_CODES, apply_quality_gate
from siftgate.operators.rules import filter_approved
from siftgate.queries.inputs import load_validated_orders
from siftgate.schemas import BRONZE_LINEAGE
from siftgate.sources.scratch import materialize
from tests.building import parse_utc, event, table
from tests.comparing import assert_same_rows
from tests.odd_tables import make_edge_case_events

JUNE_START = parse_utc("2025-06-01")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_quality_gate(spark, events):
    return apply_quality_gate(table(spark, events), keep=BRONZE_LINEAGE)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def judged(request, spark, data_root):
    return materialize(load_validated_orders(spark, f"{data_root}/{request.param}"))


@pytest.fixture(scope="module")
def orders(judged) -> pd.DataFrame:
    pdf = to_pandas(judged)
    return pdf.assign(
        failed=pdf.quality_status == "FAIL", later=pdf._ingestion_ts >= JUNE_START
    )


def test_failure_rate_model_beats_smoothed_product_baseline(judged, orders):
    train = orders[~orders.later].fillna({"product_id": "none"})
    rates = to_pandas(predict_failure_rates(judged, JUNE_START))
    product_stats = train.groupby("product_id").failed.agg(["sum", "count"])
    aligned_stats = product_stats.reindex(rates.product_id.fillna("none"), fill_value=0)
    baseline_rates = (aligned_stats["sum"] + 20 * train.failed.mean()) / (
        aligned_stats["count"] + 20
    )

    def log_loss(rate):
        pass_count = rates.records_checked - rates.failure_count
        return -(
            rates.failure_count * np.log(rate) + pass_count * np.log1p(-rate)
        ).sum()

    assert rates.records_checked.sum() == orders.later.sum()
    assert rates.failure_count.sum() == orders[orders.later].failed.sum()
    assert rates.expected_rate.between(0, 1, inclusive="neither").all()
    assert log_loss(rates.expected_rate) < log_loss(baseline_rates.values)


def test_region_model_matches_or_beats_customer_mode_baseline(judged, orders):
    train, holdout = (
        orders[~orders.failed & (orders.later == is_holdout)]
        for is_holdout in (False, True)
    )
    region_counts = (
        train.groupby(["customer_id", "region"])
        .size()
        .sort_values(ascending=False, kind="stable")
        .reset_index()
    )
    baseline_regions = holdout.customer_id.map(
        region_counts.groupby("customer_id").region.first()
    ).fillna(train.region.mode()[0])
    predictions = to_pandas(predict_regions(judged, JUNE_START))
    holdout_predictions = predictions[predictions.row_kind == "HOLDOUT"]
    assert sorted(holdout_predictions.order_id) == sorted(holdout.order_id)
    assert len(predictions) - len(holdout_predictions) == sum(
        list(codes) == ["NULL_REGION"] for codes in orders.reason_codes
    )
    assert (
        predictions.predicted_region.isin(train.region).all()
        and predictions.confidence.between(0, 1).all()
    )
    assert (
        holdout_predictions.predicted_region == holdout_predictions.actual_region
    ).mean() >= (baseline_regions == holdout.region).mean() - 0.005


def test_forecast_beats_seasonal_naive_baseline(judged, orders):
    train_end = date(2025, 6, 2)
    counts = (
        orders.groupby(["_source_system", orders.order_ts.dt.date]).size().to_dict()
    )
    forecast = forecast_daily_rows(judged, date(2025, 1, 1), train_end).collect()
    assert len(forecast) == 28 * len(
        {
            source_system
            for source_system, day in counts
            if date(2025, 1, 1) <= day <= train_end
        }
    )
    naive_error = 0
    for source_system, day, actual, expected, deviation in forecast:
        assert (
            actual == counts.get((source_system, day), 0)
            and expected >= 0
            and deviation == actual - expected
        )
        naive_error += abs(
            actual
            - counts.get(
                (source_system, train_end - timedelta((train_end - day).days % 7)), 0
            )
        )
    assert sum(abs(row.deviation) for row in forecast) < naive_error


def test_holdout_rows_do_not_leak_into_training(spark):
    train_events = [
        event(f"SO-{n}", order_ts=f"2025-05-{n + 1:02}", quantity=n % 4)
        for n in range(30)
    ]

    def get_predictions(count, **overrides):
        holdout_events = [
            event(f"L-{n}", "2025-06-11", order_ts="2025-06-10", **overrides)
            for n in range(count)
        ]
        validated_df = run_quality_gate(
            spark, [*train_events, event("L", "2025-06-11"), *holdout_events]
        )
        return (
            predict_failure_rates(validated_df, JUNE_START).first().expected_rate,
            predict_regions(validated_df, JUNE_START).where("order_id = 'L'").first(),
            sorted(
                forecast_daily_rows(validated_df, date(2025, 5, 1), date(2025, 5, 31))
                .select("expected_rows")
                .collect()
            ),
        )

    assert get_predictions(50, region="Moor") == get_predictions(70, quantity=0)


def test_files_are_assigned_to_nearest_centroid(judged, orders):
    reason_flags = pd.DataFrame(
        {
            code: [code in codes for codes in map(set, orders.reason_codes)]
            for code in REASON_CODES
        }
    )
    profiles = reason_flags.groupby(orders._source_file).mean()
    files = (
        to_pandas(cluster_files(judged)).set_index("_source_file").loc[profiles.index]
    )
    centroids = profiles.groupby(files.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    )
    assigned_distances = distances[
        np.arange(len(files)), centroids.index.get_indexer(files.cluster_id)
    ]
    assert len(centroids) <= 8 and all(
        cluster_id == min(members)
        for cluster_id, members in files.groupby("cluster_id").groups.items()
    )
    assert np.allclose(files.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert (assigned_distances**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_each_profile_gets_own_cluster_when_fewer_profiles_than_clusters(spark, kinds):
    profile_overrides = [{}, {"region": None}, {"quantity": 0}][:kinds]
    events = [
        event(f"{k}{n}", _source_file=f"{k}{n}", **overrides)
        for k, overrides in enumerate(profile_overrides)
        for n in "ab"
    ]
    expected = [(f"{k}{n}", 1, f"{k}a", 0.0) for k in range(kinds) for n in "ab"]
    assert_same_rows(cluster_files(run_quality_gate(spark, events)), expected)


@pytest.mark.parametrize("max_prices_in_row", [10_000, 5])
def test_in_row_and_distributed_sigma_clipping_match_reference(
    spark, max_prices_in_row
):
    rng = random.Random(5)
    prices = {
        "spread": [round(rng.gauss(10, 1), 2) for _ in range(200)]
        + [20.0, 100.0, 5000.0],
        "calm": [float(n) for n in range(20)],
        "few": [1.0] * 30 + [9.0],
        "single": [0.0],
    }
    expected = []
    for product, inliers in prices.items():
        iterations = 0
        while outliers := {
            p
            for p in inliers
            if len(inliers) > 1 and abs(p - fmean(inliers)) > 3 * stdev(inliers) + 0.005
        }:
            inliers, iterations = [
                price for price in inliers if price not in outliers
            ], iterations + 1
        expected.append(
            (
                product,
                len(prices[product]),
                len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                fmean(inliers),
            )
        )
    events = [
        event(f"{product}{n}", product_id=product, unit_price=price)
        for product in prices
        for n, price in enumerate(prices[product])
    ]
    assert_same_rows(
        compute_price_bounds(
            run_quality_gate(spark, events), max_prices_in_row=max_prices_in_row
        ),
        expected,
    )


def make_typical_events(count: int) -> list[dict]:
    rng = random.Random(6)
    return [
        event(
            f"SO-{i:04}",
            customer_id=f"CU-{i % 40:02}",
            region=["Fenland", "Moor"][i % 2],
            product_id=f"PR-{i % 7}",
            quantity=rng.randint(1, 4),
            unit_price=round((10 + i % 7 * 5) * rng.uniform(0.95, 1.05), 2),
            discount_amount=rng.choice([0.0, 0.0, 1.0]),
        )
        for i in range(count)
    ]


def test_injected_anomalies_score_highest_with_correct_main_factor(spark):
    anomalies = [
        event("price", product_id="PR-0", unit_price=40.0),
        event("quantity", product_id="PR-0", quantity=400),
        event("discount", product_id="PR-0", discount_amount=19.0),
    ]
    top_rows = (
        score_orders(run_quality_gate(spark, make_typical_events(1000) + anomalies))
        .orderBy("anomaly_score", ascending=False)
        .take(4)
    )
    assert {row.order_id for row in top_rows[:3]} == {"price", "quantity", "discount"}
    assert all(
        row.main_factor == row.order_id and row.anomaly_score > 6
        for row in top_rows[:3]
    )
    assert top_rows[3].anomaly_score < 6


def test_edge_case_orders_get_finite_anomaly_scores(spark):
    approved_df = filter_approved(run_quality_gate(spark, make_edge_case_events()))
    scores = to_pandas(score_orders(approved_df))
    assert (
        len(scores) == approved_df.count() and np.isfinite(scores.anomaly_score).all()
    )


def test_suggested_rules_pass_unseen_valid_orders_and_flag_invalid_ones(spark):
    events = make_typical_events(1200)
    specs = load_rules(
        suggest_rules(run_quality_gate(spark, events[:1000]), "orders"), "orders"
    )
    overrides_by_code = {
        "MALFORMED_ORDER_ID": {"order_id": "so-1"},
        "UNKNOWN_PRODUCT_ID": {"product_id": "PR-9"},
        "HIGH_QUANTITY": {"quantity": 400},
        "INCONSISTENT_REGION": {"region": "Moor"},
        "EARLY_INGESTION_TS": {"order_ts": "2099-01-01"},
        "NULL_STATUS": {"status": None},
    }
    invalid_events = {
        code: events[0] | {"order_id": f"SO-900{n}"} | overrides
        for n, (code, overrides) in enumerate(overrides_by_code.items())
    }
    holdout_df = run_quality_gate(
        spark, [*events[1000:], *invalid_events.values()]
    ).drop("reason_codes", "quality_status")
    codes_by_order = {
        row.order_id: row.reason_codes + row.warning_codes
        for row in apply_rules(holdout_df, specs).collect()
    }
    for code, row in invalid_events.items():
        assert code in codes_by_order.pop(row["order_id"])
    assert sum(map(bool, codes_by_order.values())) <= 0.025 * len(codes_by_order)


@pytest.mark.parametrize("n_regions", [21, 48])
def test_allowed_values_rule_is_suggested_regardless_of_cardinality(spark, n_regions):
    regions = [f"R{i}" for i in range(n_regions)]
    events = [
        event(f"SO-{i}", region=regions[i % n_regions]) for i in range(10 * n_regions)
    ]
    rules_df = suggest_rules(
        run_quality_gate(spark, events), "orders", columns=["region"]
    )
    assert rules_df.where("reason_code = 'UNKNOWN_REGION'").first().allowed == sorted(
        regions
    )


def test_forecast_uses_earliest_training_dates(spark):
    def forecast_totals(first_day_count):
        days = [f"2025-01-{day:02}" for day in range(2, 21)] + [
            "2025-01-01"
        ] * first_day_count
        events = [event("A", order_ts=day) for day in days] + [
            event("A", order_ts="2025-01-01", _source_system="once")
        ]
        forecast_df = forecast_daily_rows(
            run_quality_gate(spark, events), date(2025, 1, 1), date(2025, 1, 20)
        )
        return dict(
            forecast_df.groupBy("_source_system").sum("expected_rows").collect()
        )

    uniform_totals = forecast_totals(1)
    skewed_totals = forecast_totals(3)
    assert uniform_totals["shop"] == pytest.approx(28) and skewed_totals[
        "shop"
    ] != pytest.approx(28)
    assert uniform_totals["once"] > 0
