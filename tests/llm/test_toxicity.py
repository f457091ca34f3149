from __future__ import annotations

import math
from random import Random

import pytest

from siftgate.llm.lexicon import BASE_LEXICON, Lexicon
from siftgate.llm.queries import toxicity_scores
from siftgate.llm.toxicity import THRESHOLD, drop_toxic, train_lexicon, score_toxicity
from siftgate.sources.datasets import read_dataset
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_dataframe,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults, obfuscated variants and benign uses, mapped to their expected match counts per lexicon term.
EXPECTED_TERM_COUNTS = {
    "You IDIOT!!": {"idiot*": 1},
    "idiots, idiotic idiot$$$ @idiot": {"idiot*": 4},
    "what a 1d10t and l0s3r": {"idiot*": 1, "loser": 1},
    "1oser": {"loser": 1},
    "$tup!d and worthle$$": {"stupid": 1, "worthless": 1},
    "ѕсum of a mοrоn": {"scum": 1, "moron*": 1},
    "ｓｔｕｐｉｄ stú\u200bpíd": {"stupid": 2},
    "shut   up,\nShut-Up": {"shut up": 2},
    "Put the trash in the trash can, you clown, not the clown fish": {
        "trash": 1,
        "clown": 1,
    },
    "This design is idiot-proof. Keep it simple, stupid.": {},
    "An oxymoron from Scunthorpe comes closer": {},
    "Room 455 costs $5417": {},
}


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    rows_by_id = collect_by_id(
        score_toxicity(make_numbered_documents(spark, EXPECTED_TERM_COUNTS))
    )
    assert {row.text: row.hits for row in rows_by_id.values()} == EXPECTED_TERM_COUNTS


def test_weights_are_normalized_by_document_length(spark):
    lexicon = Lexicon({"grok": 3.0, "xyb*": 1.0}, bias=-2.0)
    texts = [
        generate_text(1, 98) + " grok xybs",
        generate_text(2, 549) + " grok",
        generate_text(3, 300_000) + " grok",
        "",
        None,
    ]
    rows_by_id = collect_by_id(
        score_toxicity(make_numbered_documents(spark, texts), lexicon)
    )
    log_odds = [
        math.log(rows_by_id[doc_id].score / (1 - rows_by_id[doc_id].score))
        for doc_id in range(5)
    ]
    assert log_odds == pytest.approx(
        [2, -0.5, -2 + 3 / math.sqrt(300_051 / 150), -2, -2]
    )
    assert [rows_by_id[doc_id].n_words for doc_id in range(5)] == [
        100,
        550,
        300_001,
        0,
        0,
    ]


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, "you stupid idiot"),
        (2, "good morning"),
        (2, "good morning"),
        (None, None),
        (3, ""),
    ]
    docs_df = with_extra_columns(make_documents(spark, rows), "score hits")
    filtered_df = drop_toxic(docs_df)
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        docs_df.filter("doc_id IS DISTINCT FROM 1").collect(), key=repr
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert dict(score_toxicity(docs_df).dtypes)["score"] == "double"
    assert score_toxicity(make_numbered_documents(spark, [])).count() == 0
    assert drop_toxic(docs_df, Lexicon({})).count() == 5


def test_training_learns_new_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = Random(5)
    neutral_words = generate_text(5, 400).split()
    toxic_words = [
        "wryxel",
        "quoth",
        *(f"jyxxo{suffix}" for suffix in ("a", "en", "us", "ing", "ish")),
    ]

    def make_text(is_toxic):
        words = rng.choices(neutral_words, k=80) + rng.choices(
            toxic_words, k=3 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    benign_text = generate_text(6, 80)
    train_texts = [make_text(doc_id % 8 == 0) for doc_id in range(400)] + [
        f"{benign_text} wryxel quoth {i}" for i in range(200)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0 or doc_id >= 400)) for doc_id in range(600)]
    lexicon = train_lexicon(
        make_numbered_documents(spark, train_texts),
        make_dataframe(spark, [*labels, (None, 1), (1, None), (0, 0)], LABEL_SCHEMA),
    )
    held_out_texts = [
        *(make_text(doc_id % 2) for doc_id in range(100)),
        benign_text,
        f"{make_text(False)} jyxxoer jyxxoest jyxxoly",
    ]
    rows_by_id = collect_by_id(
        score_toxicity(make_numbered_documents(spark, held_out_texts), lexicon)
    )
    assert [rows_by_id[doc_id].score >= THRESHOLD for doc_id in range(102)] == [
        False,
        True,
    ] * 51
    assert lexicon.weights["idiot*"] == BASE_LEXICON.weights["idiot*"]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (7, 1)]])
def test_training_returns_base_lexicon_when_either_class_is_missing(spark, labels):
    assert (
        train_lexicon(
            make_numbered_documents(spark, ["one", None]),
            make_dataframe(spark, labels, LABEL_SCHEMA),
        )
        == BASE_LEXICON
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_dataset(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    # About 1 in 14 documents labeled toxic contains no abusive term, which caps the recall of any lexicon.
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005
