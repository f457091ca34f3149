from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from siftgate.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from siftgate.llm.window_network import Architecture, WindowNetwork
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

SMALL_ARCHITECTURE = Architecture(reach=2, embedding=3, hidden=5, classes=4)
TOKEN_COUNTS = np.array([40.0, 30, 9, 8, 5, 3, 2, 2, 1, 1])
PHRASES = [generate_text(seed, 4) for seed in range(30)]


def fluent(seed, n_phrases=20):
    return " ".join(Random(seed).choices(PHRASES, k=n_phrases))


def random_network():
    n_weights = len(WindowNetwork(SMALL_ARCHITECTURE, TOKEN_COUNTS).weights)
    return WindowNetwork(
        SMALL_ARCHITECTURE,
        TOKEN_COUNTS,
        np.random.default_rng(1).normal(0, 0.5, n_weights),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(fluent, range(900)),
        None,
        "",
        generate_text(99, 40),
        "seldom seldom seldom",
    ]
    return train_masked_model(
        make_numbered_documents(spark, texts), vocabulary_size=120
    )


def test_network_initializes_to_unigram_distribution_and_stays_normalized():
    contexts = np.tile([10, 3, 0, 7], (10, 1))
    targets = np.arange(10)[::-1]
    initial_probs = np.exp(
        WindowNetwork(SMALL_ARCHITECTURE, TOKEN_COUNTS).log_probabilities(
            contexts, targets
        )
    )
    assert initial_probs == pytest.approx(
        TOKEN_COUNTS[targets] / TOKEN_COUNTS.sum(), rel=1e-5
    )
    assert np.exp(
        random_network().log_probabilities(contexts, targets)
    ).sum() == pytest.approx(1, rel=1e-5)


def test_large_weights_do_not_overflow():
    network = WindowNetwork(
        SMALL_ARCHITECTURE,
        TOKEN_COUNTS,
        (1000 * random_network().weights).astype(np.float32),
    )
    contexts = np.tile([10, 3, 0, 7], (10, 1))
    targets = np.arange(10)
    assert np.exp(network.log_probabilities(contexts, targets)).sum() == pytest.approx(
        1
    )
    assert np.isfinite(network.gradient(contexts, targets)).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = random_network()
    contexts = rng.integers(0, 11, (30, 4))
    targets = rng.integers(0, 10, 30)

    def compute_loss(delta):
        perturbed_network = WindowNetwork(
            SMALL_ARCHITECTURE, TOKEN_COUNTS, network.weights + delta
        )
        return -perturbed_network.log_probabilities(contexts, targets).sum(dtype=float)

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.weights))
    ]
    assert network.gradient(contexts, targets) == pytest.approx(
        numerical_gradient, abs=2e-3
    )


@pytest.mark.parametrize("embedding", [3, 4])
def test_large_batch_scores_and_gradient_match_mini_batches(embedding):
    rng = np.random.default_rng(3)
    architecture = Architecture(reach=2, embedding=embedding, hidden=5, classes=4)
    weights, direction = rng.normal(
        0, 0.5, (2, len(WindowNetwork(architecture, TOKEN_COUNTS).weights))
    )
    contexts = rng.integers(0, 11, (1500, 4))
    targets = rng.integers(0, 10, 1500)

    def score_mini_batches(step):
        perturbed_network = WindowNetwork(
            architecture, TOKEN_COUNTS, weights + step * direction
        )
        return np.concatenate(
            list(
                map(
                    perturbed_network.log_probabilities,
                    np.split(contexts, 15),
                    np.split(targets, 15),
                )
            )
        )

    network = WindowNetwork(architecture, TOKEN_COUNTS, weights)
    assert network.log_probabilities(contexts, targets) == pytest.approx(
        score_mini_batches(0), rel=1e-5
    )
    directional_derivative = (score_mini_batches(-1e-3) - score_mini_batches(1e-3)).sum(
        dtype=float
    ) / 2e-3
    assert network.gradient(contexts, targets) @ direction == pytest.approx(
        directional_derivative, rel=1e-3
    )


def test_training_step_applies_adagrad_without_copying_all_weights():
    rng = np.random.default_rng(5)
    network = WindowNetwork(Architecture(), 1e6 / np.arange(1, 2**14))
    contexts = rng.integers(0, 2**14, (2048, 4))
    targets = rng.zipf(1.2, 2048) % (2**14 - 1)
    gradient = network.gradient(contexts, targets)
    expected = network.weights - 0.1 * gradient / np.sqrt(1 + gradient**2)
    tracemalloc.start()
    try:
        network.learn(contexts, targets, 0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(network.weights, expected, atol=1e-6)
    assert peak_bytes < network.weights.nbytes / 2


def test_vocabulary_counts_cover_all_tokens(model):
    vocabulary = model.vocabulary
    assert sorted(vocabulary.frequent.to_pylist()) == sorted(" ".join(PHRASES).split())
    assert (vocabulary.counts[0], vocabulary.counts[1:].sum()) == (43 + 1, 900 * 80)
    rare_token_probs = np.exp(
        vocabulary.log_shares(pa.array(["seldom", generate_text(99, 1), "never"]))
    )
    assert rare_token_probs == pytest.approx([3 / 44, 1 / 44, 1 / 44], rel=1e-3)


def test_held_out_fluent_text_has_lower_perplexity_than_shuffled_or_random_text(
    spark, model
):
    held_out_texts = [fluent(seed) for seed in range(1000, 1020)]
    shuffled_texts = [
        " ".join(Random(0).sample(text.split(), 80)) for text in held_out_texts
    ]
    rows_by_id = collect_by_id(
        score_pseudo_likelihood(
            make_numbered_documents(
                spark, [*held_out_texts, *shuffled_texts, generate_text(98, 80)]
            ),
            model,
        )
    )
    perplexities = [rows_by_id[doc_id].perplexity for doc_id in range(41)]
    assert max(perplexities[:20]) < 3 and min(perplexities[20:]) > 60


def test_prediction_uses_left_and_right_context(model):
    network = model.network()
    pad_id = len(model.vocabulary.counts)
    a, b, c, d = np.array(
        [model.vocabulary.numbers(pa.array(phrase.split())) for phrase in PHRASES]
    ).T
    padding = np.full(len(a), pad_id)
    for contexts, targets in (
        ([a, b, padding, padding], c),
        ([padding, padding, c, d], b),
    ):
        assert network.log_probabilities(
            np.array(contexts).T, targets
        ).mean() > math.log(10 / 120)


def test_score_sums_token_log_probabilities_within_each_document(spark, model):
    network = model.network()
    pad_id = len(model.vocabulary.counts)
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(model.vocabulary.frequent.to_pylist(), 1)
    }

    def compute_expected(text):
        token_ids = [token_to_id.get(token, 0) for token in text.lower().split()]
        padded_ids = [pad_id, pad_id, *token_ids, pad_id, pad_id]
        contexts = [
            padded_ids[i : i + 2] + padded_ids[i + 3 : i + 5]
            for i in range(len(token_ids))
        ]
        log_probs = network.log_probabilities(np.array(contexts), np.array(token_ids))
        return len(token_ids), pytest.approx(
            log_probs.sum(dtype=float) - token_ids.count(0) * math.log(44), rel=1e-4
        )

    texts = [
        f"  {fluent(1).upper()}\n",
        "unheard",
        f"{PHRASES[0]} never\tseen {PHRASES[1]}",
        fluent(2, 40_000),
    ]
    rows_by_id = collect_by_id(
        score_pseudo_likelihood(
            make_numbered_documents(spark, texts).coalesce(1), model
        )
    )
    assert [
        (rows_by_id[doc_id].n_tokens, rows_by_id[doc_id].log_likelihood)
        for doc_id in range(4)
    ] == list(map(compute_expected, texts))


@pytest.mark.parametrize("options", [{}, {"max_listed": 1500}, {"max_listed": 0}])
def test_rare_tokens_are_scored_by_exact_count(shuffling_spark, options):
    corpus_tokens = [f"w{i}" for i in range(5000) for _ in range(1 + i % 5)] + [
        "the",
        "of",
    ] * 500
    Random(4).shuffle(corpus_tokens)
    counts, texts = Counter(corpus_tokens), [
        " ".join(corpus_tokens[start::40]) for start in range(40)
    ]
    model = train_masked_model(
        make_numbered_documents(shuffling_spark, texts), vocabulary_size=2, **options
    )
    network = model.network()
    token_to_id = {"of": 1, "the": 2}

    def compute_expected(text):
        tokens = text.lower().split()
        padded_ids = [3, 3, *(token_to_id.get(token, 0) for token in tokens), 3, 3]
        contexts = [
            padded_ids[i : i + 2] + padded_ids[i + 3 : i + 5]
            for i in range(len(tokens))
        ]
        log_likelihood = network.log_probabilities(
            np.array(contexts), np.array(padded_ids[2:-2])
        ).sum(dtype=float)
        log_likelihood += sum(
            math.log(max(counts[token], 1) / 15_001)
            for token in tokens
            if token not in token_to_id
        )
        return pytest.approx(
            (len(tokens), log_likelihood, math.exp(-log_likelihood / len(tokens))),
            rel=1e-6,
        )

    texts += [texts[0], "W1 w1 unheard w4 the w1", "the of", "", None]
    docs_df = with_extra_columns(
        make_documents(shuffling_spark, [(None, text) for text in texts]),
        "word n _row _gain _sums",
    )
    scored_df = score_pseudo_likelihood(docs_df, model)
    assert scored_df.columns == [
        *docs_df.columns,
        "n_tokens",
        "log_likelihood",
        "perplexity",
    ]
    actual = scored_df.collect()
    assert Counter(row[:-3] for row in actual) == Counter(map(tuple, docs_df.collect()))
    assert [row[-3:] for row in actual] == [
        compute_expected(row.text) if row.text else (0, 0, None) for row in actual
    ]
    assert len(model.vocabulary.rare_hashes) <= options.get("max_listed", 4000)
    assert (
        score_pseudo_likelihood(
            make_numbered_documents(shuffling_spark, []), model
        ).count()
        == 0
    )


def test_scoring_handles_null_blank_and_duplicate_rows(spark, model):
    docs_df = with_extra_columns(
        make_documents(spark, [(None, None), (1, " \n"), (1, " \n")]),
        "perplexity other",
    )
    scored_df = score_pseudo_likelihood(docs_df, model)
    assert (
        scored_df.select("n_tokens", "log_likelihood", "perplexity", "other").collect()
        == [(0, 0, None, "extra")] * 3
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert (
        score_pseudo_likelihood(make_numbered_documents(spark, []), model).count() == 0
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_model_trained_on_empty_corpus_gives_perplexity_of_one(spark, texts):
    empty_model = train_masked_model(make_numbered_documents(spark, texts))
    assert (
        score_pseudo_likelihood(
            make_numbered_documents(spark, ["any words"]), empty_model
        )
        .first()
        .perplexity
        == 1
    )


def test_trains_on_single_document_corpus(spark):
    docs_df = make_numbered_documents(spark, ["just one short text"])
    assert (
        1
        <= score_pseudo_likelihood(docs_df, train_masked_model(docs_df))
        .first()
        .perplexity
        < 5
    )
