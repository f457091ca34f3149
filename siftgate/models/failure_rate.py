"""Expected failure rates per producer and product, used as a baseline for new deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from siftgate.functions.sql import literal, aliased
from siftgate.operators.joins import salted_join
from siftgate.operators.rules import IS_FAILED
from siftgate.sources.scratch import materialize_with_metrics

# Prior weights: the amount of data needed to move an estimate halfway from its prior to the observed value.
PRODUCER_PRIOR_ROWS = 200
PRODUCT_PRIOR_FAILURES = 6
PAIR_PRIOR_ROWS = 500


def predict_failure_rates(validated_df: DataFrame, train_before: datetime) -> DataFrame:
    """Return row count, failure count and `expected_rate` per producer and product ingested from `train_before` on.

    The rate is fitted on earlier rows at three levels, each shrunk toward the previous one so that rare and unseen
    combinations get a sensible estimate: a rate per producer; a factor per product, which compares its observed
    failures with those expected from its producers; and the history of the producer-product pair.
    """
    is_training = f"_ingestion_ts < {literal(train_before)}"
    pairs_df, metrics = materialize_with_metrics(
        validated_df.groupBy("_source_system", "product_id").agg(
            *aliased(
                seen=f"count_if({is_training})",
                failed=f"count_if({is_training} AND {IS_FAILED})",
                records_checked=f"count_if(NOT {is_training})",
                failure_count=f"count_if(NOT {is_training} AND {IS_FAILED})",
            )
        ),
        rate="(coalesce(sum(failed), 0) + 1) / (coalesce(sum(seen), 0) + 2)",
    )
    producer_rate = _shrink_to_prior(
        "sum(failed)", "sum(seen)", literal(metrics["rate"]), PRODUCER_PRIOR_ROWS
    )
    producers_df = pairs_df.groupBy("_source_system").agg(
        *aliased(producer_rate=producer_rate, _key_rows="count(*)")
    )
    pairs_df = salted_join(pairs_df, producers_df, ["_source_system"], "inner")

    # Separate factors for failures and passes scale the odds, which keeps the rate below 1.
    products_df = pairs_df.groupBy("product_id").agg(
        *aliased(
            failing=_shrink_to_prior(
                "sum(failed)", "sum(seen * producer_rate)", "1", PRODUCT_PRIOR_FAILURES
            ),
            passing=_shrink_to_prior(
                "sum(seen - failed)",
                "sum(seen * (1 - producer_rate))",
                "1",
                PRODUCT_PRIOR_FAILURES * (1 / metrics["rate"] - 1),
            ),
            _key_rows="count(*)",
        )
    )
    pair_prior = "producer_rate * failing / (producer_rate * failing + (1 - producer_rate) * passing)"
    return salted_join(
        pairs_df.filter("records_checked > 0"), products_df, ["product_id"], "inner"
    ).select(
        "_source_system",
        "product_id",
        "records_checked",
        "failure_count",
        *aliased(
            expected_rate=_shrink_to_prior(
                "failed", "seen", pair_prior, PAIR_PRIOR_ROWS
            )
        ),
    )


def _shrink_to_prior(
    observed: str, exposure: str, prior: str, prior_weight: float
) -> str:
    return f"(({observed} + {literal(prior_weight)} * {prior}) / ({exposure} + {literal(prior_weight)}))"
