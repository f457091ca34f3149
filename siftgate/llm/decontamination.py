"""Detect benchmark items in a corpus, including reformatted or slightly edited copies.

An item with an error budget of k edits is split into k + 1 segments, so any occurrence within the budget contains at
least one segment unchanged. Aho-Corasick finds all exact segment matches, and Myers' bit-parallel edit distance
verifies the surrounding text.

Most hits on a short segment are false positives, so verification runs in two stages, as in Navarro and Baeza-Yates,
"Very Fast and Simple Approximate String Matching" (1999): if the segments are grouped, some group of g segments has
fewer than g edits. A group fits in one machine word, so the check is vectorized over thousands of hits. This prefilter
introduces no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from siftgate.llm.batches import apply_batch_udf, sanitize_text
from siftgate.llm.folding import TextNormalizer, bare_letter, code_points
from siftgate.sources.scratch import IterationCheckpointer, materialize

Bits = TypeVar("Bits", int, np.ndarray)

BLOCK_CHARS = 2_000_000
# Minimum word count for a partial match; anything shorter could be a common phrase.
MIN_PART_WORDS = 8

_SEGMENTS_PER_GROUP = 3
_HITS_PER_BATCH = 2**13
# The prefilter compares code points modulo this value. Collisions can lower an edit distance but never raise it.
_CHARACTER_CLASSES = 64


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row for each row of `docs` and each benchmark item (`item_id`, `text`) that occurs in it.

    Both sides are normalized to ignore case, accents and punctuation. An item's `error_budget` is `error_rate` times
    its normalized length, rounded down. `distance` is the minimum number of insertions, deletions and substitutions
    that turn some passage into the item. `start` and `end` (exclusive) are that passage's code point offsets in the
    original document; ties go to the first passage.

    Partial matches also count, since a document may be missing some of an item's lines. A part is a line of at least
    `MIN_PART_WORDS` words and `min_chars` characters, or the fewest consecutive shorter lines that reach those limits.
    If the full item does not match within its budget, the row describes the longest part that matches within its own.

    Items that are null, empty or shorter than `min_chars` are not evidence of a leak and never match. Duplicate items
    count once, while duplicate documents are each reported. Null and empty texts have no matches, null IDs are
    preserved, extra columns are ignored, and empty input returns no rows.

    The corpus is not shuffled; its texts are scanned in full once per `block_chars` characters of items.
    """
    search_cols, n_blocks = _build_search_columns(
        items, error_rate, min_chars, block_chars
    )
    leak_dfs = (
        docs.select("doc_id", col.alias("found")).select("doc_id", inline("found"))
        for col in search_cols
    )
    return (
        next(leak_dfs)
        if n_blocks == 1
        else reduce(DataFrame.union, map(materialize, leak_dfs))
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_leaks` reports no match."""
    search_cols, n_blocks = _build_search_columns(
        items, error_rate, min_chars, block_chars
    )
    checkpointer = IterationCheckpointer()
    for block_number, search_col in enumerate(search_cols, 1):
        clean_df = docs.filter(size(search_col) == 0)
        docs = clean_df if block_number == n_blocks else checkpointer.replace(clean_df)
    return docs


def edit_distances(match_masks: Iterable[Bits], pattern_length: Bits) -> Iterator[Bits]:
    """Yield, for each character of a text, the minimum edit distance between a pattern and a substring ending there.

    `match_masks` holds one bitmask per text character, marking the positions of that character in the pattern. Values
    are arbitrary-precision integers, or unsigned arrays to vectorize many searches. See Myers, "A Fast Bit-Vector
    Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).
    """
    high_bit = 1 << pattern_length - 1
    full_mask = high_bit | high_bit - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos & high_bit != 0)
            - (horizontal_neg & high_bit != 0)
        )
        horizontal_pos = horizontal_pos << 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
        yield distance


def _build_search_columns(
    items: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> tuple[Iterator[Column], int]:
    """Return a column of leaks in `text` for each block of items, and the block count. Blocks are collected lazily."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    items = items.select("item_id", sanitize_text().alias("text")).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, distance: int, error_budget: int, start: bigint, end: bigint>>"

    def build_column(index: int) -> Column:
        block = [
            tuple(item)
            for item in items.filter(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {index}"
            ).collect()
        ]
        return apply_batch_udf(
            return_type, lambda: _LeakSearcher(block, error_rate, min_chars)
        )

    return map(build_column, range(n_blocks)), n_blocks


class _LeakSearcher:
    """Searches batches of texts for approximate matches of one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[object, str]], error_rate: float, min_chars: int
    ):
        self._fold = TextNormalizer(bare_letter)
        self._ids = [item_id for item_id, _ in items]
        self._patterns = [
            (item_idx, pattern, int(error_rate * len(pattern)))
            for item_idx, (_, text) in enumerate(items)
            for pattern in _build_search_patterns(
                map(self._fold, text.splitlines()), max(min_chars, 1)
            )
        ]
        ids_by_segment = defaultdict(list)
        segments = []
        groups = []
        for pattern_idx, (_, text, budget) in enumerate(self._patterns):
            offsets = _split_offsets(len(text), budget + 1)
            for first, last in pairwise(
                _split_offsets(budget + 1, max(1, (budget + 1) // _SEGMENTS_PER_GROUP))
            ):
                for start, end in pairwise(offsets[first : last + 1]):
                    ids_by_segment[text[start:end]].append(len(segments))
                    segments.append(
                        (
                            pattern_idx,
                            end,
                            len(groups),
                            end - offsets[first],
                            last - first - 1,
                        )
                    )
                groups.append(text[offsets[first] : offsets[last]][:64])
        columns = np.array(segments, np.int64).reshape(-1, 5).T
        (
            self._pattern,
            self._end_in_pattern,
            self._group,
            self._end_in_group,
            self._group_budget,
        ) = columns
        self._group_lengths = np.array([len(group) for group in groups], np.uint64)
        self._group_bits = np.zeros((len(groups), _CHARACTER_CLASSES), np.uint64)
        for bits, group in zip(self._group_bits, groups):
            np.bitwise_or.at(
                bits,
                code_points(group) % _CHARACTER_CLASSES,
                1 << np.arange(len(group), dtype=np.uint64),
            )
        self._automaton = ahocorasick.Automaton()
        for segment, segment_ids in ids_by_segment.items():
            self._automaton.add_word(segment, segment_ids)
        self._automaton.make_automaton()

    def __call__(self, batch: pa.Array) -> list[list[tuple]]:
        texts = batch.to_pylist()
        normalized = [self._fold(text) for text in texts]
        leaks, matched = [[] for _ in texts], set()
        for (row, pattern_idx), hits in groupby(
            sorted(self._likely_places(normalized)), key=lambda hit: hit[:2]
        ):
            item_idx, pattern, budget = self._patterns[pattern_idx]
            if (row, item_idx) in matched:
                continue
            windows = _merge_windows(
                (max(0, start - budget), start + len(pattern) + budget)
                for _, _, start in hits
            )
            distance, start, end = _find_best_passage(pattern, normalized[row], windows)
            if distance <= budget:
                offsets = self._fold.origins(texts[row])
                leaks[row].append(
                    (
                        self._ids[item_idx],
                        distance,
                        budget,
                        offsets[start],
                        offsets[end - 1] + 1,
                    )
                )
                matched.add((row, item_idx))
        return leaks

    def _likely_places(self, texts: Sequence[str]) -> set[tuple[int, int, int]]:
        """Return (text index, pattern index, pattern start) for each exact segment hit whose group is within budget."""
        if not self._patterns:
            return set()
        joined = "\n".join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        classes = code_points(joined) % _CHARACTER_CLASSES
        hits = (
            (last + 1, segment)
            for last, segments in self._automaton.iter(joined)
            for segment in segments
        )
        candidates = set()
        while hit_batch := list(islice(hits, _HITS_PER_BATCH)):
            ends, segments = np.array(hit_batch).T
            within_budget = self._group_matches(classes, ends, segments)
            ends, segments = ends[within_budget], segments[within_budget]
            rows = np.searchsorted(text_starts, ends) - 1
            starts = ends - self._end_in_pattern[segments] - text_starts[rows]
            candidates.update(
                zip(rows.tolist(), self._pattern[segments].tolist(), starts.tolist())
            )
        return candidates

    def _group_matches(
        self, classes: np.ndarray, ends: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        groups = self._group[segments]
        budgets = self._group_budget[segments]
        starts = ends - self._end_in_group[segments] - budgets
        lengths = self._group_lengths[groups]
        row_offsets = groups * _CHARACTER_CLASSES
        width = int(lengths.max()) + 2 * int(budgets.max())
        match_masks = (
            self._group_bits.take(row_offsets + classes.take(starts + i, mode="clip"))
            for i in range(width)
        )
        return reduce(np.minimum, edit_distances(match_masks, lengths)) <= budgets


def _build_search_patterns(lines: Iterable[str], min_chars: int) -> list[str]:
    """Return the search patterns for an item's normalized lines, longest first.

    Any sufficiently long run of consecutive lines contains at least one pattern.
    """

    def is_long_enough(window: Sequence[str]) -> bool:
        text = " ".join(window)
        return len(text) >= min_chars and text.count(" ") + 1 >= MIN_PART_WORDS

    lines = list(filter(None, lines))
    full_text, start = " ".join(lines), 0
    patterns = [full_text] if len(full_text) >= min_chars else []
    for end in range(1, len(lines) + 1):
        if is_long_enough(lines[start:end]):
            while is_long_enough(lines[start + 1 : end]):
                start += 1
            patterns.append(" ".join(lines[start:end]))
            start += 1
    return sorted(dict.fromkeys(patterns), key=len, reverse=True)


def _split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * i // n_parts for i in range(n_parts + 1)]


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows, given in ascending order, so that no character is verified twice."""
    merged = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _find_best_passage(
    pattern: str, text: str, windows: Iterable[Sequence[int]]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the passage within `windows` that is closest to `pattern`."""
    best = (len(pattern) + 1, 0, 0)
    for start, stop in windows:
        distance, length = _find_best_match_end(pattern, text[start:stop])
        best = min(best, (distance, start, start + length))
        if distance == 0:
            break
    distance, start, end = best
    return (
        distance,
        end - _find_best_match_end(pattern[::-1], text[start:end][::-1])[1],
        end,
    )


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a substring of `text`, and where the first such match ends."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = edit_distances(map(char_masks.__getitem__, text), len(pattern))
    return min((distance, end) for end, distance in enumerate(distances, 1))
