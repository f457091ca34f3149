from __future__ import annotations

import pytest

import corpus_pipeline
from siftgate.sources.datasets import read_dataset
from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    with_extra_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(100, 30)
PASSAGE = generate_text(101, 60)
ORIGINAL = generate_text(102, 3000)

TEXTS = {
    **{doc_id: generate_text(doc_id, 40) for doc_id in range(10)},
    # The insults are synthetic test data for the toxicity filter.
    10: f"{generate_text(10, 60)} you stupid idiot\n{PASSAGE}",
    11: f"{generate_text(11, 40)}\n{PASSAGE}",
    12: f"{PASSAGE}\n{generate_text(12, 40)}",
    13: None,
    14: ORIGINAL,
    15: ORIGINAL,
    16: f"{ORIGINAL} appended",
    17: f"{generate_text(17, 40)} {ITEM.upper()[:-3]} {generate_text(18, 40)}",
    18: "",
    19: generate_text(19, 60_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": with_extra_columns(
            make_dataframe(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
            "score row n_dropped fingerprint ids",
        ),
        "labels": make_dataframe(
            spark,
            [(doc_id, int(doc_id == 10)) for doc_id in TEXTS],
            "doc_id bigint, toxic int",
        ),
        "benchmark": make_dataframe(
            spark, [(0, ITEM), (1, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_expected_content(spark, folder, tmp_path):
    docs_df = read_dataset(spark, folder, "documents")
    input_dtypes, removed_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        input_rows = collect_by_id(docs_df)
        docs_df = spark.read.parquet(str(tmp_path / name))
        removed_ids[name] = input_rows.keys() - collect_by_id(docs_df).keys()
        assert docs_df.dtypes == input_dtypes
    assert removed_ids == {
        "toxicity": {10},
        "line_dedup": set(),
        "near_dedup": {15, 16, 18},
        "decontamination": {17},
    }
    output_rows = collect_by_id(docs_df)
    assert docs_df.count() == len(output_rows)
    modified_texts = {
        doc_id: row.text
        for doc_id, row in output_rows.items()
        if row.text != TEXTS[doc_id]
    }
    assert modified_texts == {12: generate_text(12, 40), 13: ""}
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("extra",) * 5
        for row in output_rows.values()
    )


def test_pipeline_packs_all_tokens_of_retained_documents(spark, folder):
    pieces_df = corpus_pipeline.run_pipeline(spark, folder)
    token_totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(doc_id for doc_id, _, _ in token_totals) == sorted(
        TEXTS.keys() - {10, 15, 16, 17, 18}
    )
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_totals
    )


def test_contaminated_document_is_dropped_when_line_dedup_removes_part_of_benchmark_item(
    spark, tmp_path
):
    first_line = generate_text(200, 20)
    middle_line = generate_text(201, 30)
    last_line = generate_text(202, 5)
    benchmark_item = f"{first_line}\n{middle_line}\n{last_line}"
    texts = [
        generate_text(0, 40),
        *(
            f"{generate_text(seed, 40)} {benchmark_item} {generate_text(seed + 10, 40)}"
            for seed in (1, 2)
        ),
    ]
    tables = {
        "documents": make_dataframe(
            spark,
            [
                (doc_id, text, None, "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": make_dataframe(
            spark, [(doc_id, 0) for doc_id in range(3)], "doc_id bigint, toxic int"
        ),
        "benchmark": make_dataframe(
            spark, [(0, benchmark_item)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_by_id(corpus_pipeline.run_pipeline(spark, str(tmp_path))).keys() == {
        0
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, make_dataframe(spark, [], DOCUMENTS_SCHEMA), folder).count() == 0
    )
