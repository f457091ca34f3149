"""Approximate aggregations using mergeable sketches, for queries whose exact result needs a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siftgate.functions.dates import utc_date
from siftgate.functions.money import is_finite
from siftgate.functions.sql import (
    array_of,
    is_missing,
    literal,
    aliased,
    explode_structs,
    struct_of,
)


def estimate_active_customers(
    orders: DataFrame, days: int = 28, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per day and over the trailing `days`, using one HyperLogLog sketch per day.

    14 bits give a standard error of 0.8 percent. Ids are hashed first because the sketch ignores empty strings.
    """
    return (
        orders.groupBy(*aliased(day=utc_date("order_ts")))
        .agg(
            *aliased(
                orders="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(customer_id), {precision_bits})",
            )
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(*aliased(order_date="day + age"))
        .agg(
            *aliased(
                order_count="max(if(age = 0, orders, NULL))",
                active_customers="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
                **{
                    f"active_customers_{days}d": "hll_sketch_estimate(hll_union_agg(sketch))"
                },
            )
        )
        .filter("order_count IS NOT NULL")
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of finite order amounts per region. Each is an actual amount, within `rank_error` in rank."""
    fractions = array_of(literal(percentile / 100) for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx(order_amount, {fractions}, {math.ceil(1 / rank_error)})"
    )
    return (
        orders.filter(is_finite("order_amount"))
        .groupBy("region")
        .agg(*aliased(order_count="count(*)", amounts=quantiles_expr))
        .selectExpr(
            "*",
            f"inline(arrays_zip({array_of(map(str, percentiles))}, amounts)) AS (pct, amount)",
        )
        .select("region", "pct", "order_count", "amount")
    )


def find_hot_keys(
    df: DataFrame,
    columns: Sequence[str] = ("order_id", "customer_id", "product_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find values, including null, that occur in at least `min_share` of the rows. None below half that is reported.

    A frequent-items sketch overcounts by at most 3.5 * rows / size, so its capacity is chosen to keep the error within
    a quarter of `min_share`. Sketches are merged in two stages so that no task receives one from every other task.
    """
    capacity = math.ceil(0.75 * 3.5 / (min_share / 4))
    sketch_exprs = {
        column: f"approx_top_k_accumulate(string({column}), {capacity})"
        for column in columns
    }
    top_k_structs = (
        struct_of(
            column_name=literal(column),
            top=f"approx_top_k_estimate(approx_top_k_combine({column}, {capacity}), {math.ceil(2 / min_share)})",
            total_rows="sum(row_count)",
        )
        for column in columns
    )
    return (
        df.selectExpr(*columns, "spark_partition_id() div 256 AS task_group")
        .groupBy("task_group")
        .agg(*aliased(row_count="count(*)", **sketch_exprs))
        .groupBy(*aliased(has_rows="row_count > 0"))
        .agg(explode_structs(top_k_structs))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {literal(0.75 * min_share)} * total_rows")
    )


@dataclass(frozen=True)
class OrderIdBloomFilter:
    """A Bloom filter over order ids, stored as a DataFrame so that it can scale beyond a single machine.

    All bits of an id fall in one 64-bit word, so a lookup is a join on the word index. At three ids per
    word, the false positive rate is about 1 in 600. `words` can be persisted and extended later.
    """

    words: DataFrame
    word_count: int

    IDS_PER_WORD = 3
    BITS_PER_ID = 7

    @classmethod
    def build(
        cls, orders: DataFrame, capacity: int | None = None
    ) -> OrderIdBloomFilter:
        """Build a filter from the ids in `orders`, sized for `capacity` ids (the row count by default)."""
        word_count = (capacity or orders.count()) // cls.IDS_PER_WORD + 1
        return cls(cls._combined(cls._probes(orders, word_count)), word_count)

    def extended(self, orders: DataFrame) -> OrderIdBloomFilter:
        new_probes = self._probes(orders, self.word_count).select("word", "bits")
        return OrderIdBloomFilter(
            self._combined(self.words.unionByName(new_probes)), self.word_count
        )

    def screen(self, orders: DataFrame) -> DataFrame:
        """Return each id in `orders` with its `feed_rows` count and `maybe_seen`, which has no false negatives."""
        ids = (
            orders.filter(f"NOT {is_missing('order_id')}")
            .groupBy("order_id")
            .agg(*aliased(feed_rows="count(*)"))
        )
        return (
            self._probes(ids, self.word_count)
            .join(self.words.withColumnRenamed("bits", "known_bits"), "word", "left")
            .selectExpr(
                "order_id", "feed_rows", "(known_bits & bits) <=> bits AS maybe_seen"
            )
        )

    @classmethod
    def _probes(cls, orders: DataFrame, word_count: int) -> DataFrame:
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
            for i in range(cls.BITS_PER_ID)
        )
        return orders.selectExpr("*", "xxhash64(1, order_id) AS _hash").selectExpr(
            "*", f"pmod(xxhash64(order_id), {word_count}) AS word", f"{bitmask} AS bits"
        )

    @staticmethod
    def _combined(probes: DataFrame) -> DataFrame:
        return probes.groupBy("word").agg(*aliased(bits="bit_or(bits)"))
