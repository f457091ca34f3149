"""SimHash near-duplicate detection using an inverted index over fingerprint bytes and a count filter.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index has a posting
list of fingerprints for each (position, byte). Scanning these lists counts the bytes each pair shares; pairs with at
least 8 - d matches are candidates, and are verified by Hamming distance.

A single index over the corpus would have only 2,048 posting lists and count 1/32 of all pairs, so fingerprints are
first partitioned into *buckets* by blocking key. No pair is missed: one half of the fingerprint has at most d // 2 of
the differing bytes, so a near-duplicate pair matches in all other bytes of that half. Each such choice of byte positions
and values is a blocking key. For d = 3, a fingerprint falls into 8 of 134 million buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, greatest, least
from xxhash import xxh64_intdigest

from siftgate.functions.sql import aliased
from siftgate.llm.batches import as_bytes, slice_by_weight, apply_batch_udf
from siftgate.operators.components import connected_components
from siftgate.operators.joins import KEY_ROW_COUNT, count_rows_per_key, salted_join
from siftgate.sources.scratch import materialize, materialize_with_metrics

SEED = 42
_VOTES_PER_BATCH = 2**16 - 1
_TALLIES_PER_BATCH = 2**20


def simhash(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words is joined with
    spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if it is set in more than half of the
    hashes, so a tie gives 0, and a text without words has the fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return apply_batch_udf(
        "bigint",
        lambda: lambda texts: [compute_fingerprint(text) for text in as_bytes(texts)],
        text,
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the `simhash` of the full text) and `component_id` for each row of `docs`.

    Null and empty texts have the fingerprint 0 and are matched like any other. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output. See `group_fingerprints` for matching and null id handling.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 4096
) -> DataFrame:
    """Label each `doc_id` and `fingerprint` with `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, which must be below 8. Rows with a
    null id are connected like any other, but `component_id` is null only if every id in the component is. Fingerprints
    are deduplicated before the search, and a bucket with more than `tile_size` of them is split across several tasks.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7: beyond that, close fingerprints need not share a byte."
        )
    rows = fingerprints.selectExpr("doc_id", "coalesce(fingerprint, 0L) AS fingerprint")
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(*aliased(first_id="min(doc_id)"))
    )
    roots = connected_components(
        _find_spanning_edges(
            _build_tiles(distinct_fingerprints, max_distance, tile_size), max_distance
        )
    )
    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        *aliased(component_id="min(first_id)", _key_rows="count(*)")
    )
    labels = salted_join(
        with_roots.select("fingerprint", "root"), components, ["root"], "inner"
    )
    return salted_join(rows, labels, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_broadcast_ids: int = 1_000_000,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    Null ids sort last. Rows that share an id are treated as separate documents, with a hash of the text as tie-breaker;
    rows with the same id and text are deduplicated. If at most `max_broadcast_ids` documents are dropped, a broadcast
    join avoids shuffling the texts.
    """
    doc_key_expr = (
        "struct(doc_id IS NULL AS has_no_id, doc_id, xxhash64(text) AS version)"
    )
    keyed_docs = docs.select(*aliased(doc_id=doc_key_expr, row="struct(*)"))
    duplicate_keys, metrics = materialize_with_metrics(
        group_near_duplicates(
            keyed_docs.select("doc_id", "row.text"), shingle_words, max_distance
        )
        .groupBy("doc_id")
        .agg(*aliased(stays="bool_or(doc_id = component_id)", n_rows="count(*)"))
        .filter("NOT stays OR n_rows > 1"),
        ids="count(*)",
        repeated_ids="count_if(stays)",
    )
    if metrics["ids"] <= max_broadcast_ids:
        duplicate_keys = broadcast(duplicate_keys)
    deduplicated = keyed_docs.join(duplicate_keys, "doc_id", "left_anti")
    if metrics["repeated_ids"]:
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicate_keys.filter("stays"), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def _blocking_key_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return the byte positions of each blocking key. Every near-duplicate pair matches on at least one key."""
    return [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, 4 - max_distance // 2)
    ]


def _build_tiles(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Collect each non-singleton bucket's `members` into tiles. Large buckets are split, with one tile per pair of parts."""
    masks = [
        " | ".join(f"shiftleft(255L, {8 * pos})" for pos in positions)
        for positions in _blocking_key_positions(max_distance)
    ]
    buckets_expr = f"posexplode(array({', '.join(f'fingerprint & ({mask})' for mask in masks)})) AS (choice, shared)"
    members = distinct_fingerprints.selectExpr("fingerprint", buckets_expr)
    bucket_sizes = count_rows_per_key(members, ["choice", "shared"]).filter(
        f"{KEY_ROW_COUNT} > 1"
    )
    bucket_sizes = materialize(
        bucket_sizes.select(
            "*", *aliased(parts=f"greatest(2, ceil(2 * {KEY_ROW_COUNT} / {tile_size}))")
        )
    )
    return (
        salted_join(members, bucket_sizes, ["choice", "shared"], "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS partner",
        )
        .filter("part <> partner")
        .groupBy(
            "choice", "shared", least("part", "partner"), greatest("part", "partner")
        )
        .agg(*aliased(members="collect_list(fingerprint)"))
        .select("choice", "members")
    )


def _find_spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as all near-duplicate pairs, at most one per tile member."""
    non_key_mask = np.array(
        [
            [pos not in positions for pos in range(8)]
            for positions in _blocking_key_positions(max_distance)
        ]
    )
    # Blocking key bytes are equal within a bucket, so only the remaining positions can differ and need indexing.
    min_matches = int(non_key_mask[0].sum()) - max_distance

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["members"].value_lengths().to_numpy(), 2**16
            ):
                sub_batch = batch[row_slice]
                members = sub_batch["members"].flatten().to_numpy()
                tile_ids = np.repeat(
                    np.arange(len(sub_batch)), sub_batch["members"].value_lengths()
                )
                fingerprints, node_ids = np.unique(members, return_inverse=True)
                roots = np.arange(len(fingerprints))
                for left, right in _iter_candidate_pairs(
                    members,
                    tile_ids,
                    non_key_mask[sub_batch["choice"].to_numpy()[tile_ids]],
                    min_matches,
                ):
                    is_match = (
                        np.bitwise_count(
                            (members[left] ^ members[right]).view(np.uint64)
                        )
                        <= max_distance
                    )
                    roots = _union_find(
                        roots, node_ids[left[is_match]], node_ids[right[is_match]]
                    )
                is_non_root = roots != np.arange(len(fingerprints))
                yield pa.record_batch(
                    {
                        "member": fingerprints[is_non_root],
                        "root": fingerprints[roots[is_non_root]],
                    }
                )

    return tiles.mapInArrow(find_edges, "member bigint, root bigint")


def _iter_candidate_pairs(
    members: np.ndarray,
    tile_ids: np.ndarray,
    non_key_mask: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of members that are in the same tile and share at least `min_matches` non-key bytes."""
    terms = (tile_ids[:, None] * 8 + np.arange(8)) * 256 + members.astype("<i8").view(
        np.uint8
    ).reshape(-1, 8)
    # If the blocking key alone satisfies the count filter, the whole tile is a single posting list.
    terms = (
        terms[non_key_mask].reshape(len(members), -1)
        if min_matches
        else tile_ids[:, None]
    )
    terms_per_member = terms.shape[1]
    terms = terms.ravel()
    postings = np.argsort(terms, kind="stable")
    ranks = np.empty_like(postings)
    ranks[postings] = np.arange(len(postings))
    sorted_terms = terms[postings]
    n_successors = (
        np.searchsorted(sorted_terms, sorted_terms, side="right")[ranks] - ranks - 1
    )
    for block in slice_by_weight(
        n_successors.reshape(-1, terms_per_member).sum(axis=1), _TALLIES_PER_BATCH
    ):
        term_indices = np.arange(
            block.start * terms_per_member, block.stop * terms_per_member
        )
        counts = n_successors[term_indices]
        successor_ranks = np.repeat(
            ranks[term_indices] + 1 - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        pair_keys = (
            np.repeat(term_indices // terms_per_member, counts) * len(members)
            + postings[successor_ranks] // terms_per_member
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_matches], len(members))


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: merge `left` with `right` and return the smallest node in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
