"""Plausible price ranges per product, computed by iterative sigma clipping."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from siftgate.functions.money import is_finite
from siftgate.functions.sql import let, literal, aliased, struct_of
from siftgate.operators.joins import salted_join
from siftgate.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class SigmaClipping:
    """Outlier threshold: more than `deviations` sample standard deviations plus `slack` from the mean."""

    deviations: float = 3.0
    slack: float = 0.005

    def reach(self, sum_squared_deviations: str, row_count: str) -> str:
        stddev = f"sqrt({sum_squared_deviations} / greatest({row_count} - 1, 1))"
        return f"{literal(self.deviations)} * {stddev} + {literal(self.slack)}"


def compute_price_bounds(
    orders_df: DataFrame,
    clipping: SigmaClipping = SigmaClipping(),
    max_prices_in_row: int = 10_000,
) -> DataFrame:
    """Return each product's range and mean of finite prices after clipping, and how many `rounds` removed outliers.

    Prices are first aggregated into a histogram. Products with up to `max_prices_in_row` distinct prices are clipped
    to convergence within a single row. Larger products are clipped across the cluster, one pass per iteration.
    """
    histogram_df = materialize(
        orders_df.filter(is_finite("unit_price"))
        .groupBy("product_id", *aliased(price="unit_price"))
        .agg(*aliased(copies="count(*)"))
    )
    large_products_df = (
        histogram_df.groupBy("product_id")
        .agg(*aliased(row_count="sum(copies)", _key_rows="count(*)"))
        .filter(f"_key_rows > {max_prices_in_row}")
    )
    if large_products_df.isEmpty():
        return _clip_in_arrays(histogram_df, clipping)
    bounds_df = _clip_in_arrays(
        salted_join(histogram_df, large_products_df, ["product_id"], "left_anti"),
        clipping,
    )
    return bounds_df.unionByName(
        _clip_distributed(
            salted_join(histogram_df, large_products_df, ["product_id"], "inner"),
            clipping,
        )
    )


def _clip_in_arrays(histogram_df: DataFrame, clipping: SigmaClipping) -> DataFrame:
    def weighted_sum(term: str) -> str:
        return f"aggregate(state.kept, 0d, (total, p) -> total + {term} * p.copies)"

    mean = f"{weighted_sum('p.price')} / {weighted_sum('1')}"
    threshold = clipping.reach(
        weighted_sum("pow(p.price - mean, 2)"), weighted_sum("1")
    )
    inliers = let(
        "mean",
        mean,
        let(
            "reach", threshold, "filter(state.kept, p -> abs(p.price - mean) <= reach)"
        ),
    )
    has_converged = "size(survivors) = size(state.kept)"
    next_state = struct_of(
        kept="survivors",
        rounds=f"state.rounds + if({has_converged}, 0, 1)",
        settled=has_converged,
    )
    initial_state = struct_of(kept="prices", rounds="0", settled="false")
    # One iteration per price guarantees convergence, because every iteration but the last removes at least one.
    final_state = f"aggregate(prices, {initial_state}, (state, _) -> if(state.settled, state, {let('survivors', inliers, next_state)}))"
    return (
        histogram_df.groupBy("product_id")
        .agg(
            *aliased(
                row_count="sum(copies)",
                prices="sort_array(collect_list(struct(price, copies)))",
            )
        )
        .selectExpr("product_id", "row_count", f"{final_state} AS state")
        .selectExpr(
            "product_id",
            "row_count",
            f"bigint({weighted_sum('1')}) AS kept_rows",
            "state.rounds",
            "array_min(state.kept).price AS low_price",
            "array_max(state.kept).price AS high_price",
            f"{mean} AS mean_price",
        )
    )


def _clip_distributed(histogram_df: DataFrame, clipping: SigmaClipping) -> DataFrame:
    converged_dfs = []
    checkpointer = IterationCheckpointer()
    for iteration in count():
        remaining_df = checkpointer.replace(histogram_df)
        means_df = remaining_df.groupBy("product_id").agg(
            *aliased(
                mean_price="sum(price * copies) / sum(copies)", _key_rows="count(*)"
            )
        )
        summary_df = (
            salted_join(remaining_df, means_df, ["product_id"], "inner")
            .groupBy("product_id", "row_count", "mean_price")
            .agg(
                *aliased(
                    kept_rows="sum(copies)",
                    low_price="min(price)",
                    high_price="max(price)",
                    reach=clipping.reach(
                        "sum(pow(price - mean_price, 2) * copies)", "sum(copies)"
                    ),
                    _key_rows="count(*)",
                )
            )
        )
        has_outlier = (
            "greatest(high_price - mean_price, mean_price - low_price) > reach"
        )
        summary_df, metrics = materialize_with_metrics(
            summary_df, unsettled=f"count_if({has_outlier})"
        )
        converged_dfs.append(
            summary_df.filter(f"NOT {has_outlier}").selectExpr(
                "* EXCEPT (reach, _key_rows)", f"{iteration} AS rounds"
            )
        )
        if not metrics["unsettled"]:
            return reduce(DataFrame.union, converged_dfs)
        keep_condition = f"{has_outlier} AND abs(price - mean_price) <= reach"
        histogram_df = salted_join(
            remaining_df, summary_df, ["product_id"], "left_semi", keep_condition
        )
