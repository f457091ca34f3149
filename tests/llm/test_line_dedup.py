from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from siftgate.llm.line_dedup import dedup_lines, drop_indexed_lines, build_line_index
from siftgate.llm.perfect_hash import PerfectHash
from siftgate.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

FOOTER = "Follow us for more"

# One tuple per document: doc_id and text, then the expected text, n_lines and n_dropped.
CASES = [
    (4, f"{FOOTER}\nfirst owner\n{FOOTER}", f"{FOOTER}\nfirst owner\n{FOOTER}", 3, 0),
    (4, FOOTER, FOOTER, 1, 0),
    (
        5,
        f" \tFOLLOW us for MORE\r\n\nown words!\nown words!\n{FOOTER}",
        "\nown words!\nown words!",
        5,
        2,
    ),
    (6, FOOTER, "", 1, 1),
    (6, FOOTER, "", 1, 1),
    (None, f"{FOOTER}\nnobody else has this", "nobody else has this", 2, 1),
    (
        7,
        "ééééééééé\néééééééééé\nÉcole normale\n",
        "ééééééééé\néééééééééé\nÉcole normale\n",
        4,
        0,
    ),
    (8, "ééééééééé\néééééééééé\nécole normale\n", "ééééééééé\nécole normale\n", 4, 1),
    (9, f"\u00a0{FOOTER}", f"\u00a0{FOOTER}", 1, 0),
    (-1, None, "", 1, 0),
    (10, "", "", 1, 0),
]


@pytest.mark.parametrize("n_keys", [1, 2, 63, 64, 65, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    original_hash = PerfectHash.build(keys)
    restored_hash = PerfectHash(original_hash.level_sizes, original_hash.bits)
    assert sorted(restored_hash(keys)) == list(range(n_keys))
    assert set(restored_hash(keys + 1)) <= set(range(-1, n_keys))
    assert 8 * len(original_hash.bits) < 3.5 * n_keys + 256


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 10**6])
def test_removes_lines_duplicated_across_documents(
    shuffling_spark, max_broadcast_bytes
):
    docs_df = with_extra_columns(
        make_documents(shuffling_spark, [case[:2] for case in CASES]),
        "n_lines owner row _lost",
    )
    deduped_df = drop_indexed_lines(
        docs_df, build_line_index(docs_df, lines_per_shard=2), 2, max_broadcast_bytes
    )
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    actual = Counter(
        map(
            tuple,
            deduped_df.select(
                "doc_id", "text", "n_lines", "n_dropped", "_lost"
            ).collect(),
        )
    )
    assert actual == Counter((case[0], *case[2:], "extra") for case in CASES)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 10**6])
def test_matches_reference_sql_with_many_shards_hot_key_and_long_document(
    spark, tmp_path, max_broadcast_bytes
):
    rng = Random(1)
    line_pool = [generate_text(seed, 3) for seed in range(3000)]
    texts = ["\n".join([FOOTER, *rng.choices(line_pool, k=4)]) for _ in range(900)] + [
        "\n".join(line_pool * 30)
    ]
    docs_df = make_documents(spark, zip(rng.sample(range(10**6), len(texts)), texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    index = build_line_index(docs_df, lines_per_shard=200)
    shards = index.shards.collect()
    assert len(shards) > 30 and max(shard.copies for shard in shards) >= 5
    assert max(np.frombuffer(shard.counts, "<u4").max() for shard in shards) == 900
    deduped_df = drop_indexed_lines(docs_df, index, 2, max_broadcast_bytes)
    digests_df = deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
    assert_matches_sql(digests_df, DEDUPLICATED_LINES_SQL, str(tmp_path))


def test_new_documents_probe_existing_index_without_join_or_shuffle(spark):
    index = build_line_index(make_numbered_documents(spark, [FOOTER]), min_documents=1)
    deduped_df = drop_indexed_lines(
        make_documents(spark, [(7, f"something new\n{FOOTER}")]), index
    )
    assert deduped_df.first().text == "something new"
    assert "Exchange" not in get_physical_plan(
        deduped_df
    ) and "Join" not in get_physical_plan(deduped_df)


def test_keeps_lines_below_min_documents_and_handles_empty_inputs(spark):
    assert (
        dedup_lines(make_numbered_documents(spark, [FOOTER] * 2), min_documents=3)
        .filter("n_dropped = 0")
        .count()
        == 2
    )
    assert dedup_lines(make_numbered_documents(spark, [])).count() == 0
    assert (
        drop_indexed_lines(
            make_numbered_documents(spark, [FOOTER]),
            build_line_index(make_numbered_documents(spark, [])),
            2,
            -1,
        )
        .first()
        .text
        == FOOTER
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        deduplicated_lines(spark, data_dir), DEDUPLICATED_LINES_SQL, data_dir
    )
