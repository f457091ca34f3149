from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from siftgate.llm.queries import near_duplicate_groups
from siftgate.llm.simhash import (
    _find_spanning_edges,
    _build_tiles,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
    simhash,
)
from siftgate.sources.datasets import read_dataset
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_dataframe,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def create_fingerprint_df(spark, fingerprints):
    return make_dataframe(
        spark,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        FINGERPRINT_SCHEMA,
    )


def flip_random_bits(rng, value, n_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0btwo",
        "a b c d",
        "É é\u00a0x y z",
        "a a a a a b",
        generate_text(1, 150_000),
    ]
    actual = make_numbered_documents(spark, texts).select("doc_id", simhash()).collect()
    assert [fingerprint % 2**64 for _, fingerprint in sorted(actual)] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"),
    [(0, 4096), (2, 4096), (3, 4096), (3, 16), (5, 64), (7, 64)],
)
def test_fingerprint_groups_match_brute_force(shuffling_spark, max_distance, tile_size):
    rng = Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng, rng.choice(fingerprints), max_distance + rng.randint(0, 1)
            )
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[2], rng.randint(0, 6), range(0, 64, 3))
        for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    actual = group_fingerprints(
        create_fingerprint_df(shuffling_spark, fingerprints), max_distance, tile_size
    ).collect()
    assert [row.component_id for row in sorted(actual)] == brute_force_components(
        fingerprints, max_distance
    )


def test_skewed_bucket_is_split_and_yields_fewer_edges_than_members(spark):
    tiles_df = _build_tiles(
        create_fingerprint_df(spark, range(1024)).select("fingerprint"),
        max_distance=3,
        tile_size=256,
    )
    max_tile_size, total_members = tiles_df.selectExpr(
        "max(size(members))", "sum(size(members))"
    ).first()
    assert max_tile_size < 1.25 * 256
    assert _find_spanning_edges(tiles_df, max_distance=3).count() < min(
        total_members, 10 * 1024
    )


def test_handles_edge_case_rows_and_rejects_invalid_max_distance(spark):
    text = generate_text(2, 2000)
    rows = [
        (5, text),
        (5, text),
        (3, text + " more"),
        (None, text),
        (8, None),
        (7, " "),
        (None, generate_text(3, 50)),
    ]
    grouped_df = group_near_duplicates(
        with_extra_columns(make_documents(spark, rows), "fingerprint component_id root")
    )
    pairs = sorted(grouped_df.select("doc_id", "component_id").collect(), key=repr)
    assert pairs == [(3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (None, 3), (None, None)]
    assert drop_near_duplicates(make_numbered_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(create_fingerprint_df(spark, []), max_distance=8)


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplication_keeps_one_document_per_group(shuffling_spark, max_broadcast_ids):
    text = generate_text(2, 2000)
    second_text = generate_text(3, 50)
    third_text = generate_text(4, 50)
    retained_rows = [
        (3, text + " more"),
        (3, second_text),
        (8, None),
        (None, third_text),
    ]
    duplicate_rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (9, ""),
        (None, third_text),
    ]
    docs_df = with_extra_columns(
        make_documents(shuffling_spark, duplicate_rows + retained_rows), "row stays"
    )
    deduplicated_df = drop_near_duplicates(docs_df, max_broadcast_ids=max_broadcast_ids)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, [(*row, "extra", "extra") for row in retained_rows]
    )


def test_query_matches_brute_force_on_sample_dataset(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    doc_ids, texts = zip(
        *sorted(
            read_dataset(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    fingerprints = list(map(plain_simhash, texts))
    component_ids = [
        doc_ids[root_index] for root_index in brute_force_components(fingerprints, 3)
    ]
    expected = list(
        zip(
            doc_ids,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            component_ids,
        )
    )
    assert sorted(near_duplicate_groups(spark, data_dir).collect()) == expected
