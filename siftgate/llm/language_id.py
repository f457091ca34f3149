"""Identify the language of web pages by Bayesian fusion of their text, markup, URL and other pages on the same site.

    posterior ∝ P(text | language) · P(declared language | language) · P(language | host)

The host prior is smoothed hierarchically: corpus, top-level domain (TLD), registered domain, host. It starts as the
corpus language distribution times the likelihood of the TLD. Each level then adds its page counts, excluding those of
the level below, so no page is counted twice or contributes to its own prior. The reliability of declared languages is
estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from siftgate.functions.sql import array_of, is_in, let, literal, aliased
from siftgate.llm.language_profiles import (
    LanguageProfiles,
    primary_language,
    text_likelihoods,
)
from siftgate.operators.joins import salted_join
from siftgate.sources.scratch import materialize

# Country-code TLDs, keyed by a language that most of their sites are written in.
COUNTRY_SUFFIXES = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar bo cl cr cu ec es gt mx pe py uy ve",
    "fr": "be ca ch fr lu mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}
# How much more likely a page is to be under one of these TLDs if it is written in the corresponding language.
_SUFFIX_LIKELIHOOD_RATIO = 10

_HOST = r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[^.]++))$"
_LANGUAGE_DECLARATIONS = (
    r"(?i)<html(?=\s)[^<>]*?[\s:]lang\s*+=\s*+[\x22\x27]?([\w-]++)",
    r"(?i)<meta(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent\s*+=\s*+[\x22\x27]?([\w-]++)",
)
_BOILERPLATE = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)[\s>].*?(?:</\1\s*+>|\z)|[a-z/!?][^<>]*+>)"


def identify_languages(
    pages: DataFrame, profiles: LanguageProfiles, smoothing: float = 5.0
) -> DataFrame:
    """Return the most probable `language` and its `confidence` for each row of `pages` (`page_id`, `url`, `html`).

    The output also includes the page's `host`, its `declared_language`, the `text_language` and `host_language`
    predicted by the text alone and the prior alone, and the `probabilities` of all languages. `smoothing` is the
    pseudo-count, in pages, given to each level's prior at the level below.

    Null or unparseable signals are ignored, as is a declared language without a profile; a page with no signals falls
    back to the corpus distribution. Ties are broken alphabetically. Duplicate rows each count towards their host. If
    there are no profiles, no page is assigned a language. Pages are read in full, extra columns are ignored, and empty
    input returns no rows.
    """
    languages = profiles.languages
    features_df = materialize(_extract_page_features(pages, profiles))
    labels = _vector(map(literal, languages), "string")
    declared_idx = f"int(array_position({labels}, declared_language)) - 1"
    agreement = f"get(by_text, {declared_idx})"
    # Smooth with a prior that 9 out of 10 declared languages are correct.
    reliability = f"(coalesce(sum({agreement}), 0) + 9) / (count({agreement}) + 10)"
    corpus_stats = features_df.agg(
        *aliased(pages=_sum_vectors("by_text", languages), trust=reliability)
    ).first()
    error_prob = (1 - corpus_stats.trust) / max(len(languages) - 1, 1)
    markup_likelihood = f"transform({labels}, name -> if(name = declared_language, {corpus_stats.trust}D, {error_prob}D))"
    page_counts = f"coalesce(by_text, {_vector(['0'] * len(languages))})"
    text_likelihood = f"coalesce(by_text, {_vector(['1'] * len(languages))})"
    prior = f"if(host IS NULL, domain_prior, {_dirichlet_smooth('domain_prior', 'host_pages', page_counts, smoothing)})"

    def argmax_language(probs: str) -> str:
        return f"get({labels}, int(array_position({probs}, array_max({probs}))) - 1)"

    return (
        salted_join(
            features_df,
            _compute_host_stats(features_df, languages, corpus_stats.pages, smoothing),
            ["host"],
            "inner",
        )
        .select("*", *aliased(prior=prior))
        .select(
            "*",
            *aliased(
                posterior=_round_vector(
                    _normalise_vector(
                        _multiply_vectors(
                            _multiply_vectors("prior", text_likelihood),
                            markup_likelihood,
                        )
                    )
                )
            ),
        )
        .select(
            "page_id",
            *aliased(
                language=argmax_language("posterior"), confidence="array_max(posterior)"
            ),
            "host",
            "declared_language",
            *aliased(
                text_language=argmax_language("by_text"),
                host_language=argmax_language(_round_vector("prior")),
                probabilities=f"map_from_arrays({labels}, posterior)",
            ),
        )
    )


def _extract_page_features(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract each page's host, declared language and text likelihoods. This is the only pass over the HTML."""
    declarations = (
        primary_language(f"regexp_extract(html, r'{pattern}', 1)")
        for pattern in _LANGUAGE_DECLARATIONS
    )
    host = (
        f"nullif(trim(TRAILING '.' FROM regexp_extract(lower(url), r'{_HOST}', 1)), '')"
    )
    return pages.select(
        "page_id",
        *aliased(host=host, declared_language=f"coalesce({', '.join(declarations)})"),
        regexp_replace("html", _BOILERPLATE, " ").alias("text"),
    ).select(
        "page_id",
        "host",
        "declared_language",
        text_likelihoods(profiles).alias("by_text"),
    )


def _compute_host_stats(
    features_df: DataFrame,
    languages: Sequence[str],
    corpus_counts: Sequence[float],
    smoothing: float,
) -> DataFrame:
    """Return each `host`'s text-based page counts per language (`host_pages`) and its leave-one-out `domain_prior`."""
    hosts_df = materialize(
        features_df.groupBy("host")
        .agg(*aliased(host_pages=_sum_vectors("by_text", languages)))
        .select(
            "*",
            *aliased(
                domain=f"coalesce(nullif(regexp_extract(host, r'{_DOMAIN}', 1), ''), host)"
            ),
        )
        .select("*", *aliased(suffix="substring_index(host, '.', -1)"))
    )
    joined_df = hosts_df
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            *aliased(pages=_sum_vectors("host_pages", languages), _key_rows="count(*)")
        )
        joined_df = salted_join(
            joined_df,
            totals_df.withColumnRenamed("pages", f"{level}_pages"),
            [level],
            "inner",
        )
    suffix_matches = (
        is_in("suffix", COUNTRY_SUFFIXES.get(language, "").split())
        for language in languages
    )
    root_prior = _vector(
        f"{n + 1}D * if({match}, {_SUFFIX_LIKELIHOOD_RATIO}, 1)"
        for n, match in zip(corpus_counts, suffix_matches)
    )
    suffix_prior = _dirichlet_smooth(
        _normalise_vector(root_prior), "suffix_pages", "domain_pages", smoothing
    )
    domain_prior = _dirichlet_smooth(
        suffix_prior, "domain_pages", "host_pages", smoothing
    )
    return joined_df.select("host", "host_pages", *aliased(domain_prior=domain_prior))


def _vector(values: Iterable[str], element_type: str = "double") -> str:
    return f"cast({array_of(values)} AS array<{element_type}>)"


def _sum_vectors(vector_col: str, languages: Sequence[str]) -> str:
    return _vector(
        f"coalesce(sum({vector_col}[{i}]), 0)" for i in range(len(languages))
    )


def _multiply_vectors(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a * b)"


def _normalise_vector(vector: str) -> str:
    return let(
        "v",
        vector,
        "aggregate(v, 0D, (total, x) -> total + x, total -> transform(v, x -> x / total))",
    )


def _round_vector(vector: str) -> str:
    """Round each element so that ties do not depend on the floating-point summation order across tasks."""
    return f"transform({vector}, x -> round(x, 9))"


def _dirichlet_smooth(
    prior: str, counts: str, child_counts: str, smoothing: float
) -> str:
    """Return SQL for the Dirichlet posterior mean, given a level's page counts minus those of its child level."""
    sibling_counts = (
        f"zip_with({counts}, {child_counts}, (a, b) -> greatest(a - b, 0D))"
    )
    return _normalise_vector(
        f"zip_with({sibling_counts}, {prior}, (n, share) -> n + {smoothing}D * share)"
    )
