"""Quarantine triage: failure reasons, hotspots and revenue impact."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siftgate.functions.dates import utc_date, utc_month
from siftgate.functions.money import is_finite, sum_money_or_zero
from siftgate.functions.sql import exact_product, is_in, literal, aliased
from siftgate.operators.gate import REASON_CODES, apply_quality_gate
from siftgate.operators.rules import (
    IS_FAILED,
    IS_PASSED,
    count_per_code_expr,
    count_reason_combinations,
)

# Maps each reason code to the raw column whose value triggers it.
OFFENDING_COLUMNS = {
    "NULL_ORDER_ID": "order_id",
    "NULL_OR_INVALID_ORDER_TS": "order_ts",
    "NULL_QUANTITY": "quantity",
    "INVALID_QUANTITY": "quantity",
    "INVALID_STATUS": "status",
    "DUPLICATE_ORDER_ID": "order_id",
}


def compute_reason_overlap(validated_df: DataFrame) -> DataFrame:
    """For each pair of co-occurring reasons, count the rows with both and the rows that would pass if both were fixed.

    Pairs are generated after aggregation, within each combination of at most twelve codes.
    """
    sole_reason_rows = "max(if(code_a = code_b, exact_rows, 0))"
    either_sole_reason_rows = f"{sole_reason_rows} OVER (PARTITION BY code_a) + {sole_reason_rows} OVER (PARTITION BY code_b)"
    return (
        count_reason_combinations(validated_df)
        .selectExpr("*", "explode(reason_codes) AS code_a")
        .selectExpr(
            "*", "explode(filter(reason_codes, code -> code >= code_a)) AS code_b"
        )
        .groupBy("code_a", "code_b")
        .agg(
            *aliased(
                both_rows="sum(row_count)",
                exact_rows="sum(if(size(reason_codes) = if(code_a = code_b, 1, 2), row_count, 0))",
            )
        )
        .selectExpr(
            "* EXCEPT (exact_rows)",
            f"exact_rows + if(code_a = code_b, 0, {either_sole_reason_rows}) AS released_rows",
        )
    )


def compute_revenue_at_risk(validated_df: DataFrame) -> DataFrame:
    """Compute approved and quarantined revenue per region and month."""
    has_finite_amount = f"coalesce({is_finite('order_amount')}, false)"
    return validated_df.groupBy(
        "region", *aliased(order_month=utc_month("order_ts"))
    ).agg(
        *aliased(
            approved_rows=f"count_if({IS_PASSED})",
            held_rows=f"count_if({IS_FAILED})",
            unpriced_rows=f"count_if({IS_FAILED} AND NOT {has_finite_amount})",
            approved_revenue=sum_money_or_zero(
                "order_amount", f"{IS_PASSED} AND {has_finite_amount}"
            ),
            held_revenue=sum_money_or_zero(
                "order_amount", f"{IS_FAILED} AND {has_finite_amount}"
            ),
        )
    )


def get_top_offending_values(bronze_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent offending raw values per producer and reason code."""
    raw_value_exprs = [
        f"{column} AS raw_{column}"
        for column in dict.fromkeys(OFFENDING_COLUMNS.values())
    ]
    when_clauses = " ".join(
        f"WHEN {literal(code)} THEN string(raw_{column})"
        for code, column in OFFENDING_COLUMNS.items()
    )
    # Spark applies the rank limit in each task before the shuffle, which avoids sorting an entire group.
    rank_expr = "row_number() OVER (PARTITION BY _source_system, reason_code ORDER BY row_count DESC, raw_value)"
    return (
        apply_quality_gate(bronze_df, keep=["_source_system", *raw_value_exprs])
        .selectExpr("*", "explode(reason_codes) AS reason_code")
        .filter(is_in("reason_code", OFFENDING_COLUMNS))
        .groupBy(
            "_source_system",
            "reason_code",
            *aliased(raw_value=f"CASE reason_code {when_clauses} END"),
        )
        .agg(*aliased(row_count="count(*)"))
        .select(
            "_source_system",
            "reason_code",
            *aliased(value_rank=rank_expr),
            "raw_value",
            "row_count",
        )
        .filter(f"value_rank <= {top_n}")
    )


def find_failure_hotspots(
    validated_df: DataFrame, min_failures: int = 5, min_lift: int = 3
) -> DataFrame:
    """Find producers, products, ingestion dates and pairs of them where a reason's lift is at least `min_lift`."""
    dimensions = ("_source_system", "product_id", "ingestion_date")
    counts_df = count_reason_combinations(
        validated_df,
        "_source_system",
        "product_id",
        *aliased(ingestion_date=utc_date("_ingestion_ts")),
    )
    overall_df = counts_df.selectExpr(
        "sum(row_count) AS all_rows", f"{count_per_code_expr(REASON_CODES)} AS reasons"
    ).selectExpr("all_rows", "inline(reasons) AS (reason_code, all_failures)")
    slices_df = (
        counts_df.groupingSets(
            [*combinations(dimensions, 1), *combinations(dimensions, 2)], *dimensions
        )
        .agg(
            *aliased(
                lacks_product="grouping(product_id) = 0 AND product_id IS NULL",
                slice_rows="sum(row_count)",
                reasons=count_per_code_expr(REASON_CODES),
            )
        )
        .filter(f"NOT lacks_product AND slice_rows >= {min_failures}")
        .selectExpr(*dimensions, "slice_rows", "inline(reasons)")
    )
    observed = exact_product("failure_count", "all_rows")
    threshold = exact_product(f"{min_lift} * slice_rows", "all_failures")
    # `overall_df` is safe to broadcast: it has one row per reason code.
    return (
        slices_df.join(broadcast(overall_df), "reason_code")
        .filter(f"failure_count >= {min_failures} AND {observed} >= {threshold}")
        .selectExpr(
            "*", "failure_count / slice_rows / (all_failures / all_rows) AS lift"
        )
        .drop("all_rows", "all_failures")
    )


def sample_failures_by_reason(
    validated_df: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` failed rows per reason code, uniformly and without replacement.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected. Keys are derived from row
    hashes, so the sample depends only on the data and `seed`, not on partitioning or retries. Identical rows are counted
    first and only their `sample_size` smallest keys are generated: with n keys remaining, the gap to the next is
    exponential with rate n.
    """
    sample_cols = ["order_id", "_source_file", "_ingestion_ts", "reason_codes"]
    strata_df = (
        validated_df.filter(IS_FAILED)
        .groupBy(*sample_cols)
        .agg(*aliased(copies="count(*)"))
        .selectExpr("*", "explode(reason_codes) AS reason_code")
    )
    random_bits = f"shiftrightunsigned(xxhash64({seed}, i, reason_code, order_id IS NULL, {', '.join(sample_cols)}), 11)"
    exponential_gap = f"-ln(({random_bits} + 1) / pow(2, 53)) / (copies - i)"
    # Spark applies the rank limit in each task before the shuffle, which avoids sorting an entire stratum.
    rank_expr = f"row_number() OVER (PARTITION BY reason_code ORDER BY waited, {', '.join(sample_cols)})"
    sample_df = (
        strata_df.selectExpr(
            "*", f"explode(sequence(0, least(copies, {sample_size}) - 1)) AS copy_no"
        )
        .selectExpr(
            "*",
            f"aggregate(sequence(0, copy_no), 0d, (waited, i) -> waited + {exponential_gap}) AS waited",
        )
        .selectExpr("*", f"{rank_expr} AS sample_no")
        .filter(f"sample_no <= {sample_size}")
    )
    # Safe to broadcast: one row per reason code.
    stratum_sizes_df = broadcast(
        strata_df.groupBy("reason_code").agg(*aliased(stratum_rows="sum(copies)"))
    )
    return sample_df.join(stratum_sizes_df, "reason_code").select(
        "reason_code", "sample_no", "stratum_rows", *sample_cols
    )
