"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

See Salazar et al., "Masked Language Model Scoring" (2020). The vocabulary is built, and the network trained, on every
word of the corpus. Each task trains a model replica on its own partition and Spark averages the replicas, so no text is
shuffled and only one set of weights is collected to the driver per phase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from siftgate.functions.sql import aliased
from siftgate.llm.batches import (
    apply_batch_udf,
    slice_by_bytes,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from siftgate.llm.vocabulary import (
    MAX_LISTED,
    Vocabulary,
    build_vocabulary,
    split_words,
)
from siftgate.llm.window_network import Architecture, WindowNetwork
from siftgate.sources.scratch import materialize

# Boundaries of an epoch's three phases, over 16 hash buckets of the texts. Replicas are averaged after each phase.
# They diverge fastest early in training, so the first phases are short.
_PHASES = (0, 1, 4, 16)
_LEARNING_RATES = (0.15, 0.1, 0.05)
_MAX_BATCH = 2**13
_MIN_STEPS = 64
_TRAINING_SLICE_BYTES = 2**22
# Updates are aggregated per weight block in two stages: within groups of tasks, then across the groups.
_WEIGHTS_PER_BLOCK = 2**14
_TASKS_PER_GROUP = 1024
_SCORE_SCHEMA = "struct<n_tokens: bigint, log_likelihood: double, unlisted: array<struct<word: string, times: bigint>>>"


@dataclass(frozen=True)
class MaskedModel:
    vocabulary: Vocabulary
    shape: Architecture
    weights: np.ndarray

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.shape, self.vocabulary.counts, self.weights)


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 2**14,
    shape: Architecture = Architecture(),
    epochs: int = 1,
    max_listed: int = MAX_LISTED,
) -> MaskedModel:
    """Train a masked language model on all texts, including duplicate rows.

    The network distinguishes the `vocabulary_size` most frequent words. Its weights depend on how `docs` is partitioned.
    Exact counts are kept for all other words. Up to `max_listed` of these are broadcast; the limit does not affect scores.
    If the corpus has no words, the model assigns probability 1 to every word.
    """
    texts = docs.select(sanitize_text().alias("text"))
    vocabulary = build_vocabulary(texts, vocabulary_size, max_listed)
    # Training does not need the rare-word counts, so avoid sending them to its tasks.
    frequent_vocabulary = Vocabulary(vocabulary.frequent, vocabulary.counts)
    model = MaskedModel(
        frequent_vocabulary, shape, WindowNetwork(shape, vocabulary.counts).weights
    )
    for _ in range(epochs if len(vocabulary.frequent) else 0):
        for (start_bucket, end_bucket), learning_rate in zip(
            pairwise(_PHASES), _LEARNING_RATES
        ):
            phase_texts = texts.filter(
                f"pmod(xxhash64(text), {_PHASES[-1]}) BETWEEN {start_bucket} AND {end_bucket - 1}"
            )
            model = replace(
                model,
                weights=model.weights
                + _compute_mean_update(phase_texts, model, learning_rate),
            )
    return replace(model, vocabulary=vocabulary)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` (the sum of ln P(word | context) over all words) and `perplexity`.

    Perplexity is exp(-log_likelihood / n_tokens); lower means closer to the training corpus. A rare word's probability
    is the predicted probability of the rare class times the word's share of that class in the training corpus.

    A null or empty text has no tokens, a log-likelihood of 0 and a null perplexity. All rows are preserved, including
    duplicates. Existing columns with the output names are overwritten, and empty input gives empty output.

    No shuffle is needed if the vocabulary lists all its counts. Otherwise the rows are materialized and joined with the
    unlisted counts.
    """
    unlisted = model.vocabulary.unlisted
    partial_scores = _compute_partial_scores(
        replace(model, vocabulary=replace(model.vocabulary, unlisted=None)),
        unlisted is not None,
    )
    scores_col = unique_column_name(docs, "_sums")
    scored = docs.withColumn(scores_col, partial_scores)
    if unlisted is not None:
        scored = _adjust_for_unlisted_words(scored, scores_col, unlisted)
    n_tokens = col(scores_col)["n_tokens"]
    log_likelihood = col(scores_col)["log_likelihood"]
    perplexity = exp(try_divide(-log_likelihood, n_tokens))
    scores = struct(
        n_tokens.alias("n_tokens"),
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )
    return with_struct_fields(scored, scores).drop(scores_col)


def _compute_partial_scores(model: MaskedModel, with_unlisted: bool) -> Column:
    """Return each text's token count, log-likelihood using only listed counts, and optionally its unlisted words."""

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        network = model.network()

        def score_batch(texts: pa.Array) -> pa.Array:
            windows = _ContextWindows(texts, model)
            rare_words = windows.words.filter(windows.is_rare)
            log_probs = np.zeros(len(windows.rows))
            listed_counts = model.vocabulary.listed_counts(rare_words)
            log_probs[windows.is_rare] = model.vocabulary.log_shares_by_count(
                listed_counts
            )
            for start in range(0, len(log_probs), _MAX_BATCH):
                log_probs[start : start + _MAX_BATCH] += network.log_probabilities(
                    *windows[start : start + _MAX_BATCH]
                )
            n_tokens, log_likelihoods = (
                np.bincount(windows.rows, values, len(texts))
                for values in (None, log_probs)
            )
            unlisted_mask = (
                listed_counts == 0 if with_unlisted else np.zeros(len(rare_words), bool)
            )
            unlisted = _count_words_per_text(
                rare_words.filter(unlisted_mask),
                windows.rows[windows.is_rare][unlisted_mask],
                len(texts),
            )
            return pa.StructArray.from_arrays(
                [n_tokens, log_likelihoods, unlisted],
                ["n_tokens", "log_likelihood", "unlisted"],
            )

        return score_batch

    return apply_batch_udf(_SCORE_SCHEMA, make_scorer)


def _count_words_per_text(
    words: pa.Array, row_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Return the distinct `words` of each text with their occurrence counts."""
    word_counts = pa.table({"row": row_indices, "word": words}).group_by(
        ["row", "word"], use_threads=False
    )
    word_counts = word_counts.aggregate([([], "count_all")]).sort_by("row")
    columns = [word_counts[name].combine_chunks() for name in ("word", "count_all")]
    offsets = np.searchsorted(
        word_counts["row"].to_numpy(), np.arange(n_texts + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["word", "times"])
    )


def _adjust_for_unlisted_words(
    scored: DataFrame, scores_col: str, word_counts: DataFrame
) -> DataFrame:
    """Correct the log-likelihoods in `scores_col`, which assume a count of 1 per unlisted word, using `word_counts`."""
    row_id_col = unique_column_name(scored, "_row")
    adjustment_col = unique_column_name(scored, "_gain")
    # Document ids can be null or duplicated, so add a surrogate key. Materialize it so both join sides see the same values.
    materialized = materialize(
        scored.withColumn(row_id_col, monotonically_increasing_id())
    )
    adjustments = (
        materialized.select(row_id_col, inline(f"{scores_col}.unlisted"))
        .join(word_counts, "word")
        .groupBy(row_id_col)
        .agg(expr("sum(times * ln(n))").alias(adjustment_col))
    )
    adjusted_scores = col(scores_col).withField(
        "log_likelihood",
        expr(f"{scores_col}.log_likelihood + coalesce({adjustment_col}, 0)"),
    )
    without_unlisted = materialized.withColumn(
        scores_col, col(scores_col).dropFields("unlisted")
    )
    return (
        without_unlisted.join(adjustments, row_id_col, "left")
        .withColumn(scores_col, adjusted_scores)
        .drop(row_id_col, adjustment_col)
    )


class _ContextWindows:
    """Word ids and their context windows for a batch of texts. `rows` holds the index of each word's text."""

    def __init__(self, texts: pa.Array, model: MaskedModel):
        self.words, self.rows = split_words(texts)
        word_ids = model.vocabulary.numbers(self.words)
        radius = model.shape.reach
        self.is_rare = word_ids == 0
        self._places = np.arange(len(word_ids)) + radius * (self.rows + 1)
        self._stream = np.full(
            len(word_ids) + radius * (len(texts) + 1),
            len(model.vocabulary.counts),
            np.int32,
        )
        self._stream[self._places] = word_ids
        self._sides = np.array(
            [offset for offset in range(-radius, radius + 1) if offset]
        )

    def __getitem__(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        positions = np.ascontiguousarray(self._places[batch])
        return self._stream.take(self._sides[:, None] + positions).T, self._stream.take(
            positions
        )


def _compute_mean_update(
    texts: DataFrame, model: MaskedModel, learning_rate: float
) -> np.ndarray:
    """Train one replica per task and return the mean weight update, weighted by each task's word count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n_words = model.network(), 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _TRAINING_SLICE_BYTES):
                windows = _ContextWindows(batch["text"][row_slice], model)
                n_words += len(windows.rows)
                n_steps = math.ceil(
                    len(windows.rows) / min(_MAX_BATCH, 16 + n_words // _MIN_STEPS)
                )
                for step in range(n_steps):
                    # Strided sampling mixes all texts of the slice into each mini-batch.
                    network.learn(*windows[step::n_steps], learning_rate)
        if n_words:
            delta = (network.weights - model.weights).astype(np.float16)
            blocks = [
                block.tobytes()
                for block in np.split(
                    delta, range(_WEIGHTS_PER_BLOCK, len(delta), _WEIGHTS_PER_BLOCK)
                )
            ]
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "words": [n_words] * len(blocks),
                    "change": blocks,
                }
            )

    schema = "block bigint, words bigint, change binary"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .select("*", *aliased(group=f"spark_partition_id() div {_TASKS_PER_GROUP}"))
        .groupBy("block", "group")
        .applyInArrow(_average_block_updates, schema)
        .groupBy("block")
        .applyInArrow(_average_block_updates, schema)
    )
    mean_delta = np.frombuffer(
        b"".join(block.change for block in sorted(averaged.collect())), np.float16
    )
    return mean_delta if len(mean_delta) else np.zeros_like(model.weights)


def _average_block_updates(copies: pa.Table) -> pa.Table:
    word_counts = copies["words"].to_pylist()
    deltas = (
        np.frombuffer(delta.as_py(), np.float16).astype(float)
        for delta in copies["change"]
    )
    mean_delta = (
        sum(n * delta for n, delta in zip(word_counts, deltas)) / sum(word_counts)
    ).astype(np.float16)
    return pa.table(
        {
            "block": copies["block"][:1],
            "words": [sum(word_counts)],
            "change": [mean_delta.tobytes()],
        }
    )
