"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick after normalizing common obfuscations.

Scoring is a single pass with no shuffle. `train_lexicon` fits the entries and their weights to labelled documents.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    desc,
    split,
    xxhash64,
)

from siftgate.functions.sql import aliased
from siftgate.llm.batches import apply_text_udf, sanitize_text, with_struct_fields
from siftgate.llm.folding import TextNormalizer, bare_letter, lower_letter
from siftgate.llm.lexicon import BASE_LEXICON, Lexicon
from siftgate.sources.scratch import borrowed_folder, materialize_with_metrics

THRESHOLD = 0.7

# Maps Cyrillic and Greek letters to the Latin letters that their lowercase or uppercase forms resemble.
_HOMOGLYPHS = dict(zip("авсԁеһніјкмоԛрѕтԝху", "abcdehhijkmoqpstwxy")) | dict(
    zip("αβεικμηορτυνχ", "abeikmnoptuvx")
)
# Maps leetspeak digits and symbols to letters. There are two tables because "1" can mean "i" or "l".
_LEETSPEAK_TABLES = [
    str.maketrans("01345789@$!", f"o{letter}eastbgasi") for letter in "il"
]
_LEETSPEAK_CHARS = re.compile(r"[0-9@$!][0-9@$!]*")
_LEETSPEAK_SUFFIX = re.compile(r"[0-9]*(?:\$\$?(?!\$))?")

# Minimum lift (frequency in toxic relative to clean documents) and log-likelihood ratio for a learned entry.
_MIN_LIFT, _MIN_EVIDENCE = 8, 6
_STEM_LENGTHS, _MIN_STEM_FORMS = (4, 7), 3
_L1_PENALTY, _L2_PENALTY, _SWEEPS = 0.1, 0.02, 30


def score_toxicity(docs: DataFrame, lexicon: Lexicon = BASE_LEXICON) -> DataFrame:
    """Add `score` (0 to 1), `n_words` and `hits`, a map from each matched entry to its count.

    The score is sigmoid(bias + total hit weight / length norm). The norm grows with the square root of the text length,
    so a single insult can flag a short comment but not a long document. A null or empty text scores like any text
    without hits. All rows are preserved, including duplicates. Existing columns with the output names are overwritten,
    and empty input gives empty output.
    """
    return with_struct_fields(docs, _toxicity_column(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = BASE_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose score is strictly below `threshold`, unchanged."""
    return docs.filter(_toxicity_column(lexicon)["score"] < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = BASE_LEXICON,
    max_examples: int = 20_000,
    max_new_entries: int = 2_000,
) -> Lexicon:
    """Extend `base` with words and stems that are predictive of toxicity, and fit all weights.

    `labels` has `doc_id` and `toxic` (0 or 1). At most `max_examples` labelled documents are sampled, by a hash of
    their ids. Null ids and labels are ignored, and conflicting labels resolve to 1. Unless both classes are present,
    `base` is returned unchanged.
    """
    with borrowed_folder(docs.sparkSession) as scratch_dir:
        examples, metrics = materialize_with_metrics(
            _sample_training_examples(docs, labels, max_examples),
            scratch_dir,
            share="avg(toxic)",
        )
        if metrics["share"] in (None, 0, 1):
            return base
        entries = dict.fromkeys(
            [
                *base.weights,
                *_select_discriminative_entries(
                    examples, metrics["share"], max_new_entries
                ),
            ],
            0.0,
        )
        matched = score_toxicity(examples, replace(base, weights=entries)).select(
            "family", "toxic", "n_words", "hits"
        )
        return _fit_weights(
            base,
            list(entries),
            sorted(matched.collect(), key=lambda example: example[:2]),
        )


class _LexiconMatcher:
    """Matches lexicon entries against a text and its deobfuscated variants."""

    def __init__(self, lexicon: Lexicon):
        self._as_written = TextNormalizer(lower_letter)
        self._undisguised = TextNormalizer(
            lambda character: _HOMOGLYPHS.get(letter := bare_letter(character), letter)
        )
        self._automaton = ahocorasick.Automaton()
        for entries, is_scored in (
            (lexicon.weights, True),
            (lexicon.exceptions, False),
        ):
            for entry in entries:
                if normalized := self._as_written(entry):
                    pattern = (
                        f" {normalized}" if entry.endswith("*") else f" {normalized} "
                    )
                    self._automaton.add_word(
                        pattern, (len(pattern), entry if is_scored else None)
                    )
        self._automaton.make_automaton()

    def __call__(self, text: str) -> tuple[int, Counter]:
        """Return the word count and each entry's maximum hit count across the text's variants."""
        normalized = self._as_written(text)
        decoded_variants = {
            _decode_leetspeak(text, table)
            for table in _LEETSPEAK_TABLES[: 1 + ("1" in text)]
        }
        if text.isascii():
            decoded_variants.discard(text)
        hits = Counter()
        for variant in {normalized, *map(self._undisguised, decoded_variants)}:
            hits |= self._hits(variant)
        return normalized.count(" ") + bool(normalized), hits

    def _hits(self, normalized_text: str) -> Counter:
        matches = (
            list(self._automaton.iter(f" {normalized_text} "))
            if len(self._automaton)
            else []
        )
        exception_spans = sorted(
            (end - length, end) for end, (length, entry) in matches if entry is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return Counter(
            entry
            for end, (length, entry) in matches
            if max_ends[bisect_right(starts, end - length)] < end
        )


def _decode_leetspeak(text: str, translation_table: dict[int, int]) -> str:
    """Replace digits and symbols within words with letters. Standalone numbers and trailing punctuation are preserved."""

    def decode_match(match: re.Match) -> str:
        if text[match.end() : match.end() + 1].isalpha():
            return match[0].translate(translation_table)
        if text[match.start() - 1 : match.start()].isalpha():
            end = _LEETSPEAK_SUFFIX.match(match[0]).end()
            return match[0][:end].translate(translation_table) + match[0][end:]
        return match[0]

    return _LEETSPEAK_CHARS.sub(decode_match, text)


def _toxicity_column(lexicon: Lexicon) -> Column:
    def make_scorer() -> Callable[[str], tuple]:
        matcher = _LexiconMatcher(lexicon)

        def score_text(text: str) -> tuple:
            n_words, hit_counts = matcher(text)
            hits = sorted(hit_counts.items())
            total_weight = sum(lexicon.weights[entry] * count for entry, count in hits)
            return (
                float(_logistic(lexicon.bias + total_weight / _length_norm(n_words))),
                n_words,
                hits,
            )

        return score_text

    return apply_text_udf(
        "struct<score: double, n_words: bigint, hits: map<string, bigint>>", make_scorer
    )


def _length_norm(n_words: int) -> float:
    """Return the length normalization factor, 1 at 100 words. Smoothing by 50 bounds a hit's weight in short texts."""
    return ((n_words + 50) / 150) ** 0.5


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, keeping one text per MinHash `family` and label.

    Without deduplication, every word of a heavily duplicated toxic text would look toxic.
    """
    valid_labels = (
        labels.select("doc_id", *aliased(toxic="try_cast(toxic AS int)"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    # Downsample first so the single task that applies the limit does not receive a full top-k from every partition.
    sampling_modulus = (
        valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
        // (2 * max_examples)
        or 1
    )
    sampled_labels = (
        valid_labels.filter(f"pmod(xxhash64(doc_id), {sampling_modulus}) = 0")
        .groupBy("doc_id")
        .agg(*aliased(toxic="max(toxic)"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    min_hash = "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i - 1), get(words, i + 1))))"
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(*aliased(text="max(text)"))
        .withColumn("words", split("text", " "))
        .groupBy(*aliased(family=min_hash), "toxic")
        .agg(*aliased(text="max(text)"))
    )


def _select_discriminative_entries(
    examples: DataFrame, toxic_fraction: float, limit: int
) -> list[str]:
    """Return the top words and stems overrepresented in toxic examples, by descending log-likelihood ratio."""
    normalized_text = apply_text_udf("string", lambda: TextNormalizer(lower_letter))
    word_counts = (
        examples.select("toxic", normalized_text.alias("folded"))
        .selectExpr("toxic", "explode(array_distinct(split(folded, ' '))) AS word")
        .groupBy("word")
        .agg(*aliased(toxic="sum(toxic)", clean="sum(1 - toxic)"))
    )
    stems_expr = f"transform(filter(sequence{_STEM_LENGTHS}, n -> n <= length(word)), n -> left(word, n) || '*')"
    llr_expr = " + ".join(
        f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (toxic + clean) / {prior}D))"
        for count_col, prior in (
            ("toxic", toxic_fraction),
            ("clean", 1 - toxic_fraction),
        )
    )
    entries = (
        word_counts.selectExpr(
            f"explode(array_append({stems_expr}, word)) AS entry", "toxic", "clean"
        )
        .groupBy("entry")
        .agg(
            *aliased(
                toxic="sum(toxic)", clean="sum(clean)", forms="count_if(toxic > 0)"
            )
        )
        .filter(
            f"entry <> '' AND (forms >= {_MIN_STEM_FORMS} OR NOT endswith(entry, '*'))"
        )
        .filter(
            f"toxic / {toxic_fraction}D >= {_MIN_LIFT} * clean / {1 - toxic_fraction}D"
        )
        .select("entry", *aliased(evidence=llr_expr))
        .filter(f"evidence >= {_MIN_EVIDENCE}")
    )
    return [row.entry for row in entries.orderBy(desc("evidence"), "entry").take(limit)]


def _fit_weights(
    base: Lexicon, entries: Sequence[str], examples: Sequence[Row]
) -> Lexicon:
    """Fit a logistic regression by coordinate descent, with non-negative weights regularized toward those of `base`."""
    normalized_hits = defaultdict(dict)
    for row_index, example in enumerate(examples):
        for entry, count in example.hits.items():
            normalized_hits[entry][row_index] = count / _length_norm(example.n_words)
    features = {
        entry: (np.array(list(column)), np.array(list(column.values())))
        for entry in entries
        if (column := normalized_hits[entry])
    }
    labels = np.array([example.toxic for example in examples])
    weights = dict.fromkeys(features, 0.0) | dict(base.weights)
    bias = base.bias
    log_odds = np.full(len(examples), bias)
    for entry, (rows, values) in features.items():
        log_odds[rows] += weights[entry] * values
    for _ in range(_SWEEPS):
        for entry, (rows, values) in features.items():
            step = _newton_step(
                log_odds[rows],
                labels[rows],
                values,
                weights[entry] - base.weights.get(entry, 0),
            )
            step = max(step, -weights[entry])
            weights[entry] += step
            log_odds[rows] += step * values
        step = _newton_step(log_odds, labels, np.ones(len(labels)), bias - base.bias)
        bias += step
        log_odds += step
    return replace(
        base,
        weights={entry: weight for entry, weight in weights.items() if weight > 0},
        bias=bias,
    )


def _newton_step(
    log_odds: np.ndarray,
    labels: np.ndarray,
    feature_values: np.ndarray,
    deviation: float,
) -> float:
    """Return the elastic-net Newton step, clipped to [-1, 1], for a weight that is `deviation` from its base value."""
    probabilities = _logistic(log_odds)
    curvature = feature_values**2 @ (probabilities * (1 - probabilities))
    linear_term = curvature * deviation + feature_values @ (labels - probabilities)
    optimal_deviation = (
        np.sign(linear_term)
        * max(abs(linear_term) - _L1_PENALTY, 0)
        / (curvature + _L2_PENALTY)
    )
    return float(np.clip(optimal_deviation - deviation, -1, 1))
