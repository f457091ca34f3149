"""Anomaly scoring for approved orders, to detect data quality issues that no rule covers."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from siftgate.functions.sql import literal, aliased, struct_of
from siftgate.operators.joins import salted_join
from siftgate.sources.scratch import materialize_with_metrics

# Baseline for each factor:
#   price      the product's median price          quantity   the product's other orders
#   discount   the order's gross amount            spend      the customer's other orders
#   rarity     how infrequently the product is ordered
FACTORS = ("price", "quantity", "discount", "spend", "rarity")

# Prior weight: with this many other orders, a product's or customer's mean is weighted equally with the global mean.
PRIOR_ORDERS = 5
# Cap on log values, so that NaN and infinite amounts get extreme but finite scores.
MAX_LOG = 30.0

_OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
)


def score_orders(orders_df: DataFrame) -> DataFrame:
    """Return each order with a z-score per factor, its `main_factor` and an overall `anomaly_score`.

    The score is the Mahalanobis distance of the factors, so it also detects unusual combinations of individually
    normal values. A typical order scores about 2; scores above 6 are worth reviewing.
    """
    factor_pairs = list(combinations_with_replacement(FACTORS, 2))
    factors_df, moments = materialize_with_metrics(
        _compute_factors(orders_df),
        **{factor: f"coalesce(avg({factor}), 0)" for factor in FACTORS},
        **{f"{a}_{b}": f"coalesce(covar_pop({a}, {b}), 0)" for a, b in factor_pairs},
    )
    covariance = np.array(
        [
            [moments.get(f"{a}_{b}", moments.get(f"{b}_{a}")) for b in FACTORS]
            for a in FACTORS
        ]
    )
    # The stddev floor and ridge term prevent division by zero for constant or perfectly correlated factors.
    stddevs = np.maximum(np.sqrt(np.diag(covariance)), 0.01)
    precision = np.linalg.inv(
        covariance / np.outer(stddevs, stddevs) + 0.05 * np.eye(len(FACTORS))
    )

    z_scores = {
        f"{factor}_z": f"({factor} - {literal(moments[factor])}) / {literal(float(stddev))}"
        for factor, stddev in zip(FACTORS, stddevs)
    }
    squared_distance = " + ".join(
        f"{literal(float(weight))} * {FACTORS[i]}_z * {FACTORS[j]}_z"
        for (i, j), weight in np.ndenumerate(precision)
    )
    magnitudes = ", ".join(
        struct_of(size=f"abs({factor}_z)", factor=literal(factor)) for factor in FACTORS
    )
    return factors_df.select("shown.*", *aliased(**z_scores)).select(
        "*",
        *aliased(
            main_factor=f"greatest({magnitudes}).factor",
            anomaly_score=f"sqrt(greatest({squared_distance}, 0))",
        ),
    )


def _compute_factors(orders_df: DataFrame) -> DataFrame:
    features_df, global_means = materialize_with_metrics(
        orders_df.select(
            *_OUTPUT_COLUMNS,
            *aliased(
                # Round to 0.1% steps to bound the distinct prices buffered for each product's median.
                log_price=f"rint({_log('unit_price + 0.01')} * 1000) / 1000",
                log_quantity=_log("quantity"),
                log_spend=_log("1 + quantity * unit_price"),
            ),
        ),
        log_quantity="avg(log_quantity)",
        log_spend="avg(log_spend)",
    )
    products_df = (
        features_df.groupBy("product_id", "log_price")
        .agg(*aliased(orders="count(*)", quantities="sum(log_quantity)"))
        .groupBy("product_id")
        .agg(
            *aliased(
                usual_price="percentile(log_price, 0.5, orders)",
                product_total="sum(quantities)",
                product_orders="sum(orders)",
                _key_rows="sum(orders)",
            )
        )
    )
    customers_df = features_df.groupBy("customer_id").agg(
        *aliased(
            customer_total="sum(log_spend)",
            customer_orders="count(*)",
            _key_rows="count(*)",
        )
    )

    def leave_one_out_residual(column: str, group: str) -> str:
        smoothed_sum = f"{group}_total - {column} + {PRIOR_ORDERS} * {literal(global_means[column])}"
        return f"{column} - ({smoothed_sum}) / ({group}_orders - 1 + {PRIOR_ORDERS})"

    return salted_join(
        salted_join(features_df, products_df, ["product_id"]),
        customers_df,
        ["customer_id"],
    ).select(
        *aliased(shown=f"struct({', '.join(_OUTPUT_COLUMNS)})"),
        *aliased(
            price="log_price - usual_price",
            quantity=leave_one_out_residual("log_quantity", "product"),
            discount=_log("1 + discount_amount / greatest(quantity * unit_price, 1)"),
            spend=leave_one_out_residual("log_spend", "customer"),
            rarity="1 / sqrt(product_orders)",
        ),
    )


def _log(positive_expr: str) -> str:
    return f"least(ln({positive_expr}), {literal(MAX_LOG)})"
