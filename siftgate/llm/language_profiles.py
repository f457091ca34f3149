"""Per-language text likelihoods from a naive Bayes model over hashed character trigrams."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from siftgate.functions.sql import aliased
from siftgate.llm.batches import apply_text_udf, sanitize_text
from siftgate.llm.folding import TextNormalizer, code_points, lower_letter

# Together these limits cap the profiles at 64 MB, since they are collected to the driver and broadcast.
MAX_LANGUAGES = 256
BUCKETS = 2**16

# Weight of the uniform noise mixed into each language's distribution. A trigram unseen in training favours no language.
_NOISE = 0.01
# Each character appears in three trigrams, so log-likelihoods are divided by this to avoid triple counting.
_OVERLAP = 3
_TRIGRAMS_PER_BATCH = 2**14
_CHARACTER_REFERENCE = re.compile(r"&#?\w{1,32};")


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained trigram model. `log_probabilities` has one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def primary_language(tag: str) -> str:
    """Return SQL for the lowercase primary subtag of a language tag like "pt-BR" or "EN_us"; null if it has none."""
    return (
        rf"nullif(regexp_extract(lower({tag}), r'^\s*+([a-z]{{2,3}})(?![a-z])', 1), '')"
    )


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train profiles from the trigram counts of `text` per `lang`. Rows with no language tag or no letters are ignored.

    Counts are pre-aggregated within each partition, so a dominant language does not cause data skew.
    """
    labelled_df = docs.select(
        *aliased(lang=primary_language("lang")), sanitize_text().alias("text")
    ).dropna(subset="lang")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages.")
    counts = (
        labelled_df.mapInArrow(
            _count_trigrams, "lang string, bucket bigint, trigrams bigint"
        )
        .groupBy("lang", "bucket")
        .agg(*aliased(trigrams="sum(trigrams)"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        counts["lang"].to_numpy().astype("U3"), return_inverse=True
    )
    count_matrix = np.zeros((BUCKETS, len(languages)))
    count_matrix[counts["bucket"].to_numpy(), language_indices] = counts[
        "trigrams"
    ].to_numpy()
    probabilities = (1 - _NOISE) * count_matrix / count_matrix.sum(
        axis=0
    ) + _NOISE / BUCKETS
    return LanguageProfiles(
        tuple(languages.tolist()), np.log(probabilities).astype(np.float32)
    )


def text_likelihoods(profiles: LanguageProfiles, text: str | Column = "text") -> Column:
    """Return an array column of the text's likelihood per language, normalized to sum to 1; null if it has no letters.

    HTML character references such as `&eacute;` are decoded before scoring.
    """

    def make_scorer() -> Callable[[str], list | None]:
        normalize = TextNormalizer(_normalize_letter)

        def score_text(text: str) -> list | None:
            buckets = _hash_trigrams(
                normalize(
                    _CHARACTER_REFERENCE.sub(
                        lambda match: html.unescape(match[0]), text
                    )
                )
            )
            if not len(buckets) or not profiles.languages:
                return None
            batches = np.split(
                buckets, range(_TRIGRAMS_PER_BATCH, len(buckets), _TRIGRAMS_PER_BATCH)
            )
            log_probs = sum(
                np.ones(len(batch)) @ profiles.log_probabilities.take(batch, axis=0)
                for batch in batches
            )
            likelihoods = np.exp((log_probs - log_probs.max()) / _OVERLAP)
            return (likelihoods / likelihoods.sum()).tolist()

        return score_text

    return apply_text_udf("array<double>", make_scorer, text)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalize = TextNormalizer(_normalize_letter)
    counts_by_language = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            np.add.at(
                counts_by_language[language], _hash_trigrams(normalize(text.as_py())), 1
            )
    for language, counts in counts_by_language.items():
        if len(buckets := np.flatnonzero(counts)):
            yield pa.record_batch(
                {
                    "lang": [language] * len(buckets),
                    "bucket": buckets,
                    "trigrams": counts[buckets],
                }
            )


def _normalize_letter(character: str) -> str:
    return " " if character.isnumeric() else lower_letter(character)


def _hash_trigrams(words: str) -> np.ndarray:
    codes = code_points(f" {words} ")
    hashes = (
        (codes[:-2] * 0x01000193 + codes[1:-1]) * 0x85EBCA6B + codes[2:]
    ) * 0x9E3779B1
    return (hashes // (2**32 // BUCKETS)).astype(np.intp)
