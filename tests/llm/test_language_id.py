from __future__ import annotations

import numpy as np
import pytest

from siftgate.llm import language_profiles
from siftgate.llm.language_id import identify_languages
from siftgate.llm.language_profiles import train_profiles
from siftgate.sources.datasets import read_dataset
from tests.llm.corpora import collect_by_id, make_dataframe, with_extra_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "lang string, text string"
ENGLISH_TEXT = "the weather was fine and they walked through the fields with their children while the birds were singing"
GERMAN_TEXT = "das Wetter war schön und sie gingen mit ihren Kindern durch die Felder während die Vögel zwitscherten"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("en-GB", ENGLISH_TEXT),
        ("DE", GERMAN_TEXT),
        (None, "ignored"),
        ("12", "ignored"),
        ("fr", None),
        ("fr", "123"),
    ]
    return train_profiles(make_dataframe(spark, rows, LABELLED_SCHEMA))


def detect_page_languages(spark, profiles, pages):
    # The URLs are fictional.
    pages_df = make_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    results = collect_by_id(identify_languages(pages_df, profiles), "page_id")
    return [results[page_id] for page_id in range(len(pages))]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    shuffling_spark, profiles
):
    cases = [
        (
            "http://one.example.de/",
            f"<html lang=de><nav>{GERMAN_TEXT * 9}</nav><script>{GERMAN_TEXT}</script>{ENGLISH_TEXT}",
            "en",
        ),
        ("https://new.example.net/", "<HTML class='x' LANG='de-AT'>42", "de"),
        (
            "https://new.example.net/",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
        ),
        (
            "https://me@German.example.com.:8080/x",
            "<html lang='tlh'><!-- the weather -->",
            "de",
        ),
        ("https://new.blog.co.uk/", None, "de"),
        ("https://new.shop.co.uk/", None, "en"),
        ("https://unknown.example.at/", "", "de"),
        (None, None, "en"),
        (None, "<nav-bar>" + "".join(f"&#{ord(char)};" for char in GERMAN_TEXT), "de"),
        ("https://german.example.com/long", f"<p>{'1 ' * 500_000}{ENGLISH_TEXT}", "en"),
    ]
    text_by_host = {
        "german.example.com": GERMAN_TEXT,
        "old.blog.co.uk": GERMAN_TEXT,
    } | dict.fromkeys(
        ["english.example.com", "a.example.org", "news.co.uk"], ENGLISH_TEXT
    )
    background_pages = [
        (f"https://{host}/", text) for host, text in text_by_host.items()
    ] * 20
    results = detect_page_languages(
        shuffling_spark, profiles, [*(case[:2] for case in cases), *background_pages]
    )
    assert profiles.languages == ("de", "en")
    assert [page.language for page in results[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert all(sum(page.probabilities.values()) == pytest.approx(1) for page in results)


def test_posterior_is_product_of_smoothed_prior_and_declared_language_accuracy(
    spark, profiles
):
    untagged_pages = (
        [("//a.site.com", GERMAN_TEXT)] * 2
        + [("//b.site.com", ENGLISH_TEXT)] * 3
        + [("//far.com", GERMAN_TEXT)] * 4
    )
    tagged_pages = [
        ("//far.org", f"<html lang=en>{text}")
        for text in (ENGLISH_TEXT, ENGLISH_TEXT, GERMAN_TEXT)
    ]
    page = detect_page_languages(
        spark,
        profiles,
        [("//a.site.com", "<html lang=en>"), *untagged_pages, *tagged_pages],
    )[0]
    prior = np.array([7 + 1, 5 + 1]) / 14
    for page_counts in ([4, 0], [0, 3], [2, 0]):
        prior = (page_counts + 5 * prior) / (sum(page_counts) + 5)
    tag_accuracy = (2 + 9) / (3 + 10)
    posterior = prior * [1 - tag_accuracy, tag_accuracy]
    assert [page.probabilities["de"], page.probabilities["en"]] == pytest.approx(
        posterior / posterior.sum()
    )
    assert (page.host_language, page.text_language, page.language) == ("de", None, "en")


def test_handles_ties_duplicate_rows_and_column_name_collisions(spark, profiles):
    pages_df = with_extra_columns(
        make_dataframe(spark, [(None, None, None)] * 2, PAGES_SCHEMA),
        "host text language prior",
    )
    assert (
        identify_languages(pages_df, profiles)
        .select("language", "confidence")
        .collect()
        == [("de", 0.5)] * 2
    )


def test_handles_empty_inputs(spark, profiles):
    assert (
        identify_languages(make_dataframe(spark, [], PAGES_SCHEMA), profiles).count()
        == 0
    )
    (page,) = detect_page_languages(
        spark,
        train_profiles(make_dataframe(spark, [], LABELLED_SCHEMA)),
        [("//example.com", ENGLISH_TEXT)],
    )
    assert (page.language, page.probabilities) == (None, {})


def test_raises_when_languages_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(language_profiles, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        train_profiles(
            make_dataframe(
                spark, [("en", ENGLISH_TEXT), ("de", GERMAN_TEXT)], LABELLED_SCHEMA
            )
        )


def test_classifies_held_out_documents_from_text(spark, data_root):
    docs_df = read_dataset(spark, f"{data_root}/sf0.01", "documents")
    pages_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS page_id", "source AS url", "text AS html"
    )
    predictions_df = identify_languages(
        pages_df, train_profiles(docs_df.filter("doc_id % 2 = 0"))
    )
    assert predictions_df.selectExpr("avg(int(language = page_id))").first()[0] > 0.97
