"""Corpus vocabulary and word counts. Text is lowercased and tokenized on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from xxhash import xxh64_intdigest

from siftgate.functions.sql import aliased
from siftgate.llm.batches import slice_by_bytes
from siftgate.sources.scratch import borrowed_folder, materialize

# Maximum number of rare-word counts sent to every task, at 16 bytes per entry.
MAX_LISTED = 2**20

# Must match the seed of Spark's xxhash64.
_SEED = 42
_SLICE_BYTES = 2**24


@dataclass(frozen=True)
class Vocabulary:
    """Word IDs and counts. `frequent` words have IDs from 1 and all rare words share ID 0. `counts` is indexed by ID.

    The most common rare words are "listed" in an in-memory lookup: `rare_hashes` holds their sorted 64-bit hashes and
    `rare_counts` the matching counts. The rest are in the `unlisted` DataFrame (`word`, `n`). Rare words that occur
    once are stored in neither, since a missing word defaults to a count of 1.
    """

    frequent: pa.Array
    counts: np.ndarray
    rare_hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    rare_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    unlisted: DataFrame | None = None

    def numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.frequent).fill_null(-1).to_numpy() + 1

    def listed_counts(self, rare_words: pa.Array) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in the in-memory lookup."""
        if not len(self.rare_hashes):
            return np.zeros(len(rare_words), np.int64)
        encoded = rare_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, encoded, repeat(_SEED)), np.uint64, len(encoded)
        ).view(np.int64)
        # Search in ascending order for CPU cache locality.
        hashes, inverse = np.unique(hashes, return_inverse=True)
        indices = np.searchsorted(self.rare_hashes[:-1], hashes)
        return np.where(
            self.rare_hashes[indices] == hashes, self.rare_counts[indices], 0
        )[inverse]

    def log_shares(self, rare_words: pa.Array) -> np.ndarray:
        """Return ln P(word | rare). Words not in the lookup get a count of 1; add ln n for those in `unlisted`."""
        return self.log_shares_by_count(self.listed_counts(rare_words))

    def log_shares_by_count(self, listed_counts: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(listed_counts, 1) / self.counts[0])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the flattened words with the index of each word's source text."""
    # Avoid Arrow's Unicode splitter: its handling of trailing whitespace depends on the bytes after the string.
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(non_empty),
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
    )


def build_vocabulary(
    texts_df: DataFrame, n_frequent: int, max_listed: int = MAX_LISTED
) -> Vocabulary:
    """Build a vocabulary from the `text` column. Ties for the top `n_frequent` words are broken alphabetically.

    At most `max_listed` rare words are collected to the driver. The remaining counts stay on shared storage.
    """
    counts_df = (
        texts_df.mapInArrow(_count_words, "word string, n bigint")
        .groupBy("word")
        .agg(*aliased(n="sum(n)"))
    )
    with borrowed_folder(texts_df.sparkSession) as scratch_dir:
        counts_df = materialize(counts_df, scratch_dir)
        # A histogram of a few hundred log-scale buckets gives the top-N cutoff, so tasks need not each send a top N.
        bucket_aggs = aliased(least="min(n)", distinct="count(*)", words="sum(n)")
        buckets = (
            counts_df.groupBy(expr("floor(10 * ln(n))")).agg(*bucket_aggs).collect()
        )
        cumulative = {
            bucket.least: sum(b.distinct for b in buckets if b.least >= bucket.least)
            for bucket in buckets
        }
        top_cutoffs = (
            cutoff for cutoff, n_words in cumulative.items() if n_words >= n_frequent
        )
        top = (
            counts_df.filter(f"n >= {max(top_cutoffs, default=1)}")
            .orderBy(desc("n"), "word")
            .take(n_frequent)
        )
        last_word, last_count = top[-1] if top else ("", 0)
        rare_df = counts_df.filter(
            (counts_df.n < last_count)
            | (counts_df.n == last_count) & (counts_df.word > last_word)
        )
        rare_sizes = {
            cutoff: n_words - len(top)
            for cutoff, n_words in cumulative.items()
            if cutoff > 1
        }
        rare_cutoffs = [
            cutoff for cutoff, n_rare in rare_sizes.items() if n_rare <= max_listed
        ]
        is_listed = f"n >= {min(rare_cutoffs)}" if rare_cutoffs else "false"
        lookup = (
            rare_df.filter(is_listed)
            .select(*aliased(hash="xxhash64(word)"), "n")
            .toArrow()
            .sort_by("hash")
        )
        unlisted_df = (
            materialize(rare_df.filter(f"n > 1 AND NOT ({is_listed})"))
            if len(rare_cutoffs) < len(rare_sizes)
            else None
        )
    counts = [n for _, n in top]
    rare_total = sum(bucket.words for bucket in buckets) - sum(counts) + 1
    frequent = pa.array([word for word, _ in top], pa.string())
    hashes = lookup["hash"].to_numpy()
    rare_counts = lookup["n"].to_numpy()
    return Vocabulary(
        frequent, np.array([rare_total, *counts]), hashes, rare_counts, unlisted_df
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words, counts = (
                split_words(batch["text"][row_slice])[0].value_counts().flatten()
            )
            yield pa.record_batch({"word": words, "n": counts})
