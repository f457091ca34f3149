"""Fingerprint documents with Merkle trees. Equal roots imply equal texts, and differing subtrees locate the edits.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph hashes its sentences, so edits
can be located precisely even in long paragraphs. A paragraph is a line including its line break. Section boundaries are
content-defined: a section ends before a heading, and after about one in eight paragraphs, selected by hash. Inserting a
paragraph therefore does not shift the sections that follow.

Trees contain no text, and two versions can be compared using only their stored trees. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from siftgate.llm.batches import (
    SLICE_BYTES,
    map_slices,
    slice_by_weight,
    sanitize_text,
    with_struct_fields,
)

Span = tuple[int, int]

DIGEST_BYTES = 16

_PARAGRAPHS_PER_SECTION = 8
_PARAGRAPH = re.compile(r"[^\n]+\n?|\n")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_HEADING = re.compile(r"(?:#{1,6}|={2,6}) ")

_TREE_SCHEMA = "struct<root: string, n_chars: bigint, levels: array<struct<digests: binary, ends: array<int>>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = f"struct<equal: boolean, likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}, moved: {_SPANS_SCHEMA}>"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the `merkle_tree` fields of each full text as columns, overwriting existing columns with the same names.

    All rows are preserved, so duplicate rows get identical trees. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, merkle_tree())


def merkle_tree(text: str | Column = "text") -> Column:
    """Return a struct with the hex-encoded `root`, the text length `n_chars`, and the `levels` below the root.

    The levels are sections, paragraphs and sentences. Each holds its nodes' concatenated `digests` and their exclusive
    end offsets in code points (`ends`). Null text is treated as empty, giving a root with no children.
    """
    return _apply_row_udf(
        _TREE_SCHEMA, _build_tree, pc.binary_length, sanitize_text(text)
    )


def compare_trees(old: str | Column, new: str | Column) -> Column:
    """Return a struct describing whether two trees' texts are `equal` and where they differ, or null if either is null.

    `removed` holds the spans found only in the old text and `added` those found only in the new text, as code point
    offsets with exclusive ends. `likeness` is the fraction of both texts outside these spans, or 1 for two empty texts.
    A repeated subtree is matched at most as many times as it occurs in the other text. `moved` holds the spans of the
    new text whose subtrees are unchanged but reordered; these do not reduce `likeness`.
    """
    return _apply_row_udf(
        _COMPARISON_SCHEMA,
        _diff_trees,
        lambda trees: pc.struct_field(trees, "n_chars").fill_null(0),
        old,
        new,
    )


def _apply_row_udf(
    result_type: str, row_func: Callable, size_func: Callable, *inputs: str | Column
) -> Column:
    """Apply `row_func` as an Arrow UDF. It is stateless, so Spark can run any number of calls in one Python worker."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = slice_by_weight(
            sum(size_func(column).to_numpy() for column in columns), SLICE_BYTES
        )
        return map_slices(
            lambda *arrays: list(map(row_func, *(x.to_pylist() for x in arrays))),
            arrow_type,
            columns,
            slices,
        )

    return arrow_udf(process_batch, spark_type).asNondeterministic()(*inputs)


def _digest(content: bytes) -> bytes:
    # No domain separation is needed: all leaves are at the same depth, so none can be mistaken for an internal node.
    return sha256(content).digest()[:DIGEST_BYTES]


def _build_tree(text: str) -> tuple:
    paragraphs = _PARAGRAPH.findall(text)
    sentences = [_SENTENCE.findall(paragraph) for paragraph in paragraphs]
    leaves = [
        b"".join([_digest(sentence.encode()) for sentence in group])
        for group in sentences
    ]
    digests = list(map(_digest, leaves))
    ends = list(accumulate(map(len, paragraphs)))
    section_ends = [
        index
        for index, digest in enumerate(digests, 1)
        if index == len(digests)
        or digest[0] % _PARAGRAPHS_PER_SECTION == 0
        or _HEADING.match(paragraphs[index])
    ]
    section_digests = b"".join(
        _digest(b"".join(digests[start:end]))
        for start, end in zip([0, *section_ends], section_ends)
    )
    levels = [
        (section_digests, [ends[index - 1] for index in section_ends]),
        (b"".join(digests), ends),
        (
            b"".join(leaves),
            list(
                accumulate(len(sentence) for group in sentences for sentence in group)
            ),
        ),
    ]
    return _digest(section_digests).hex(), len(text), levels


def _diff_trees(old: Mapping | None, new: Mapping | None) -> tuple | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return True, 1.0, [], [], []
    removed, added, matched = [(0, old["n_chars"])], [(0, new["n_chars"])], []
    for old_level, new_level in zip(old["levels"], new["levels"]):
        old_spans_by_digest, new_nodes, added = (
            defaultdict(list),
            _nodes_within(new_level, added),
            [],
        )
        for digest, span in reversed(_nodes_within(old_level, removed)):
            old_spans_by_digest[digest].append(span)
        for digest, span in new_nodes:
            if old_spans_by_digest.get(digest):
                matched.append((span, old_spans_by_digest[digest].pop()))
            else:
                added.append(span)
        removed, added = _merge_spans(
            chain(*old_spans_by_digest.values())
        ), _merge_spans(added)
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        False,
        1 - changed_chars / (old["n_chars"] + new["n_chars"]),
        removed,
        added,
        _merge_spans(_find_moved_spans(sorted(matched))),
    )


def _nodes_within(level: Mapping, spans: Iterable[Span]) -> list[tuple[bytes, Span]]:
    """Return the digest and span of each node in `level` that falls within the differing `spans`."""
    digests, ends = level["digests"], level["ends"]
    return [
        (
            digests[DIGEST_BYTES * node : DIGEST_BYTES * (node + 1)],
            (ends[node - 1] if node else 0, ends[node]),
        )
        for start, end in spans
        for node in range(bisect_right(ends, start), bisect_right(ends, end))
    ]


def _find_moved_spans(matched: Sequence[tuple[Span, Span]]) -> set[Span]:
    """Given sorted (new, old) span pairs, return the new spans outside a longest increasing subsequence of the old."""
    tails, subsequences = [], [None]
    for new_span, old_span in matched:
        length = bisect_right(tails, old_span)
        tails[length : length + 1] = [old_span]
        subsequences[length + 1 : length + 2] = [(new_span, subsequences[length])]
    moved = {new_span for new_span, _ in matched}
    subsequence = subsequences[-1]
    while subsequence:
        unmoved_span, subsequence = subsequence
        moved.remove(unmoved_span)
    return moved


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] == start:
            start, _ = merged.pop()
        merged.append((start, end))
    return merged
