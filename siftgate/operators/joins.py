"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from siftgate.functions.sql import aliased, quoted

# Name of the column that holds the row count per key.
KEY_ROW_COUNT = "_key_rows"

ROWS_PER_SHARD = 10_000
MAX_SHARDS = 65_536
# Caps the broadcast list of hot keys. A key beyond the cap is joined unsalted, but can account for at most
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Maximum number of 64-bit words in the broadcast Bloom filter. A fuller filter passes more false positives to the
# exact join, but never produces false negatives.
SCREEN_WORDS = 2**20


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its row count in the `KEY_ROW_COUNT` column."""
    return rows.groupBy(*map(quoted, keys)).agg(*aliased(_key_rows="count(*)"))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on identically named key columns using null-safe equality. Supports inner joins and all left join types."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    keys_equal = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), expr(f"{keys_equal} AND ({condition})"), how
    )
    return joined_df.drop(*aliases.values())


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
    rows_per_shard: int = ROWS_PER_SHARD,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Like `null_safe_join`, but salts the hot keys of `rows` to spread each one across many tasks.

    A key gets one shard per `rows_per_shard` rows, and its rows in `other` are replicated to each shard, so
    non-skewed keys are not replicated. If `other` is an aggregate of `rows` with a `KEY_ROW_COUNT` column, the
    key counting pass is skipped; `other` must then include the hot keys, so filter it after the join. The same
    applies to `counts`, a precomputed table of keys and their `KEY_ROW_COUNT`.

    The salt is derived from the row's input partition id. This also separates identical rows and, unlike a
    random salt, is deterministic across task retries.
    """
    other_has_counts = KEY_ROW_COUNT in other.columns
    if counts is None:
        counts = other if other_has_counts else count_rows_per_key(rows, keys)
    hot_keys = broadcast(
        counts.filter(f"{KEY_ROW_COUNT} > {rows_per_shard}")
        .select(KEY_ROW_COUNT, *map(quoted, keys))
        .orderBy(KEY_ROW_COUNT, *map(quoted, keys), ascending=False)
        .limit(MAX_HOT_KEYS)
    )
    if not other_has_counts:
        other = null_safe_join(other, hot_keys, keys, "left")
    shard_count = _shard_count_expr(f"coalesce({KEY_ROW_COUNT}, 1)", rows_per_shard)
    salted_df = null_safe_join(rows, hot_keys, keys, "left").selectExpr(
        f"* EXCEPT ({KEY_ROW_COUNT})",
        f"pmod(spark_partition_id(), {shard_count}) AS _shard",
    )
    replicated_df = other.selectExpr(
        f"* EXCEPT ({KEY_ROW_COUNT})",
        f"explode(sequence(0, {shard_count} - 1)) AS _copy",
    )
    return null_safe_join(
        salted_df, replicated_df, keys, how, f"_shard = _copy AND ({condition})"
    ).drop("_shard", "_copy")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str = "true",
    rows_per_shard: int = 1_000,
) -> DataFrame:
    """Perform an inner `null_safe_join` on keys that may be skewed on either or both sides.

    Each side splits a hot key's rows into shards and replicates them for each shard of the other side. Every pair of
    left and right shards is joined exactly once, and each pair can run in a separate task.
    """
    skewed_key_counts = (
        left.select(*map(quoted, keys), *aliased(_is_left="true"))
        .union(right.select(*map(quoted, keys), lit(False)))
        .groupBy(*map(quoted, keys))
        .agg(
            *aliased(
                _left_rows="count_if(_is_left)", _right_rows="count_if(NOT _is_left)"
            )
        )
        .filter(f"greatest(_left_rows, _right_rows) > {rows_per_shard}")
    )
    hot_keys = skewed_key_counts.orderBy(
        expr("_left_rows + _right_rows"), *map(quoted, keys), ascending=False
    ).limit(MAX_HOT_KEYS)
    shard_counts = {
        side: _shard_count_expr(f"greatest(_{side}_rows, 1)", rows_per_shard)
        for side in ("left", "right")
    }

    def salt_and_replicate(
        rows: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        salt = f"xxhash64(spark_partition_id(), {', '.join(map(quoted, rows.columns))})"
        return null_safe_join(rows, broadcast(hot_keys), keys, "left").selectExpr(
            "* EXCEPT (_left_rows, _right_rows)",
            f"int(pmod({salt}, {shard_counts[this_side]})) AS _{this_side}_shard",
            f"explode(sequence(0, {shard_counts[other_side]} - 1)) AS _{other_side}_shard",
        )

    shard_cols = ["_left_shard", "_right_shard"]
    salted_dfs = salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )
    return null_safe_join(*salted_dfs, [*keys, *shard_cols], "inner", condition).drop(
        *shard_cols
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame | None:
    """Return `rows` with a broadcast hint, or None if it exceeds `max_rows`. Counts at most `max_rows + 1` rows."""
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else None


def flag_duplicates(
    rows: DataFrame, keys: Sequence[str], flag_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add `flag_col`, true on every row whose key occurs more than once. Null keys are treated as equal.

    Keys are counted in `among`, which defaults to `rows`. Counting shuffles only the keys, after map-side partial
    aggregation, and only the duplicate keys are joined back. A window partitioned by the key would sort all rows
    of a placeholder key in a single task.

    The input is scanned twice: rows that pass the Bloom filter in `screen` are joined, and the rest skip the shuffle.
    """
    return flag_duplicates_by_keys(rows, {flag_col: keys}, among)


def flag_duplicates_by_keys(
    rows: DataFrame,
    keys_by_flag: Mapping[str, Sequence[str]],
    among: DataFrame | None = None,
) -> DataFrame:
    """Like `flag_duplicates` for multiple flag columns, each with its own key. The input is still scanned only twice."""
    if not keys_by_flag:
        return rows
    duplicate_keys = {
        flag_col: find_duplicate_keys(rows if among is None else among, keys)
        for flag_col, keys in keys_by_flag.items()
    }
    for flag_col, keys in keys_by_flag.items():
        rows = screen(rows, duplicate_keys[flag_col], keys, flag_col)
    is_candidate = " OR ".join(map(quoted, keys_by_flag))
    candidates_df = rows.filter(is_candidate).drop(*keys_by_flag)
    for flag_col, keys in keys_by_flag.items():
        candidates_df = flag_matching_keys(
            candidates_df, duplicate_keys[flag_col], keys, flag_col
        )
    unique_df = rows.filter(f"NOT ({is_candidate})").withColumns(
        dict.fromkeys(keys_by_flag, lit(False))
    )
    return candidates_df.union(unique_df)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `count_rows_per_key` output for the keys that occur more than once."""
    # The hint adds a stage boundary, so AQE knows the number of duplicate keys before deciding to shuffle the rows.
    # The generator blocks pushdown of the hot key filter into that stage, so all of its consumers can reuse it.
    return (
        count_rows_per_key(rows, keys)
        .filter(f"{KEY_ROW_COUNT} > 1")
        .hint("rebalance")
        .selectExpr(
            *map(quoted, keys), f"explode(array({KEY_ROW_COUNT})) AS {KEY_ROW_COUNT}"
        )
    )


def flag_matching_keys(
    rows: DataFrame, counts: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where the row's key is in `counts`, a subset of the `count_rows_per_key` output."""
    joined_df = salted_join(rows, counts.selectExpr("*", "true AS _repeated"), keys)
    return joined_df.selectExpr(
        "* EXCEPT (_repeated)", f"_repeated IS NOT NULL AS {quoted(flag_col)}"
    )


def screen(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true on every row whose key is in `other` and on a few false positives. `rows` is not shuffled.

    The keys of `other` are broadcast as a blocked Bloom filter, in which each key sets three bits of one word.
    """
    # Skip collated strings: values that compare equal can hash differently, which would cause false negatives.
    hashable_keys = [
        quoted(key)
        for key, dtype in other.select(*map(quoted, keys)).dtypes
        if " collate " not in dtype
    ]
    hash_expr = f"xxhash64({', '.join(hashable_keys) or 0}) AS _screen_hash"
    word_index = f"(shiftright(_screen_hash, 18) & {SCREEN_WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_screen_hash, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = (
        other.selectExpr(hash_expr)
        .groupBy(*aliased(_screen_word=word_index))
        .agg(*aliased(_screen_bits=f"bit_or({bitmask})"))
    )
    return (
        rows.selectExpr("*", hash_expr)
        .join(broadcast(bloom_filter), expr(f"{word_index} = _screen_word"), "left")
        .selectExpr(
            "* EXCEPT (_screen_hash, _screen_word, _screen_bits)",
            f"(({bitmask}) & ~coalesce(_screen_bits, 0L)) = 0 AS {quoted(flag_col)}",
        )
    )


def _shard_count_expr(rows: str, rows_per_shard: int) -> str:
    return f"int(least(ceil({rows} / {rows_per_shard}), {MAX_SHARDS}))"
