"""Pack document chunks (pieces) into fixed-length training sequences with minimal padding.

Only a histogram of at most 512 sizes is collected to the driver, and only the resulting packing plan is broadcast. Each
chunk's sequence is then computed from its rank among chunks of the same size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    substring,
)

from siftgate.functions.sql import is_in, aliased
from siftgate.llm.batches import unique_column_name
from siftgate.llm.packing_plan import PackingPattern, plan_packing
from siftgate.llm.tokens import ID_BYTES
from siftgate.operators.ordering import add_running_total, add_row_number
from siftgate.sources.datasets import create_local_dataframe
from siftgate.sources.scratch import materialize

_PIECES_PER_BUCKET = 1_000_000
_PLACEMENT_SCHEMA = "for_size int, first_rank bigint, last_rank bigint, per_sequence int, first_sequence bigint"


def pack_pieces(
    chunks_df: DataFrame,
    window: int,
    depth: int = 3,
    max_sizes: int = 512,
    min_fill: float = 0.97,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both contiguous from 0.

    Expects the output of `tokenize_and_chunk` and raises ValueError if a `length` is not between 1 and `window`. For
    planning, lengths are rounded up to one of `max_sizes` sizes; `depth` is passed to `plan_packing`. Chunks are kept
    whole unless that would fill less than `min_fill` of their sequences, for example when most are just over half a
    window long. Those chunks are concatenated instead and split in two at sequence boundaries.

    `finish` is applied to the chunks as soon as their boundaries are final. If it replaces `ids`, for example with a
    checksum, the token ids are never shuffled; otherwise they are shuffled once. Duplicate rows are packed separately,
    and chunks of the same size are assigned in a deterministic pseudorandom order. Existing columns with the output
    names are overwritten, and empty input returns an empty DataFrame.
    """
    key_col = unique_column_name(chunks_df, "_piece")
    keyed_df = materialize(
        chunks_df.drop("sequence_id", "offset").withColumn(
            key_col, monotonically_increasing_id()
        )
    )
    size_step = math.ceil(window / max_sizes)
    size_expr = f"if(length BETWEEN 1 AND {window}, int(least(ceil(length / {size_step}), {window // size_step})), NULL)"
    sized_df = keyed_df.select(
        col(key_col).alias("piece"), "length", *aliased(size=size_expr)
    )
    size_stats = (
        sized_df.groupBy("size")
        .agg(*aliased(pieces="count(*)", mean_length="avg(length)"))
        .collect()
    )
    histogram, mean_length = (
        {row.size: row[column] for row in size_stats}
        for column in ("pieces", "mean_length")
    )
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}.")
    candidate_patterns = plan_packing(histogram, window // size_step, depth)
    patterns = [
        pattern
        for pattern in candidate_patterns
        if sum(map(mean_length.get, pattern.sizes)) >= min_fill * window
    ]
    placements_df = broadcast(
        create_local_dataframe(
            keyed_df.sparkSession, _places(patterns), _PLACEMENT_SCHEMA
        )
    )
    bucket_expr = f"pmod(xxhash64(piece), {max(64, sum(histogram.values()) // _PIECES_PER_BUCKET)})"
    ranked_df = materialize(
        add_row_number(sized_df, "rank", ["size"], "piece", bucket_expr)
    )
    join_condition = expr("size = for_size AND rank BETWEEN first_rank AND last_rank")
    offset_expr = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank) - length"
    )
    layout_df = (
        ranked_df.join(placements_df, join_condition)
        .select(
            "*",
            *aliased(
                sequence_id="first_sequence + (rank - first_rank) div per_sequence"
            ),
        )
        .select(
            col("piece").alias(key_col), "sequence_id", *aliased(offset=offset_expr)
        )
    )
    packed_df = finish(keyed_df).join(layout_df.hint("shuffle_hash"), key_col)
    if unplaced_sizes := {
        size
        for pattern in set(candidate_patterns) - set(patterns)
        for size in pattern.sizes
    }:
        running_totals_df = add_running_total(
            ranked_df.join(placements_df, join_condition, "left_anti"),
            "length",
            [],
            "piece",
            bucket_expr,
        )
        start_position = sum(pattern.repeats for pattern in patterns) * window
        positions_df = running_totals_df.select(
            "piece", *aliased(position=f"{start_position} + running_total - length")
        )
        split_candidates_df = keyed_df.filter(
            is_in(size_expr, sorted(unplaced_sizes))
        ).select(*aliased(piece=key_col, row="struct(*)"))
        packed_df = packed_df.unionByName(
            finish(
                _split_at_sequence_boundaries(
                    split_candidates_df.join(positions_df, "piece"), window
                )
            )
        )
    return packed_df.drop(key_col)


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its token `ids`, its `n_tokens` before padding, and its `pieces` in order.

    Sequences are padded to `window` with `pad_id`, unless their length is already a power of two.
    """
    padding = lit(pad_id.to_bytes(ID_BYTES, "little") * window)
    n_padding_bytes = expr(
        f"int(if(bit_count(n_tokens) = 1, 0, {ID_BYTES} * ({window} - n_tokens)))"
    )
    token_ids = expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    lineage_expr = "transform(pieces, piece -> struct(piece.offset, piece.doc_id, piece.start, piece.length))"
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(*aliased(n_tokens="sum(length)", pieces=sorted_chunks_expr))
        .withColumn("ids", concat(token_ids, substring(padding, 1, n_padding_bytes)))
        .select("sequence_id", "n_tokens", "ids", *aliased(pieces=lineage_expr))
    )


def _split_at_sequence_boundaries(chunks_df: DataFrame, window: int) -> DataFrame:
    """Split each chunk's `row` into one or two segments, based on its token `position` across all sequences."""
    sequence_id_expr = f"explode(sequence(position div {window}, (position + row.length - 1) div {window})) AS sequence_id"
    segment_bounds = aliased(
        first=f"greatest(sequence_id * {window} - position, 0)",
        end=f"least((sequence_id + 1) * {window} - position, row.length)",
    )
    segment = (
        col("row")
        .withField("start", expr("row.start + first"))
        .withField("length", expr("end - first"))
        .withField(
            "ids",
            expr(
                f"substring(row.ids, int({ID_BYTES} * first) + 1, int({ID_BYTES} * (end - first)))"
            ),
        )
    )
    return (
        chunks_df.selectExpr("*", sequence_id_expr)
        .select("*", *segment_bounds)
        .select(
            segment.alias("part"),
            "sequence_id",
            *aliased(offset=f"(position + first) % {window}"),
        )
        .select("part.*", "sequence_id", "offset")
    )


def _places(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield placement rows that map ranges of 1-based ranks within each size to the patterns' sequences."""
    last_rank_by_size, first_sequence = Counter(), 0
    for pattern in patterns:
        for size, per_sequence in Counter(pattern.sizes).items():
            first_rank = last_rank_by_size[size] + 1
            last_rank_by_size[size] += per_sequence * pattern.repeats
            yield size, first_rank, last_rank_by_size[
                size
            ], per_sequence, first_sequence
        first_sequence += pattern.repeats
