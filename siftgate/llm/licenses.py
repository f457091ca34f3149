"""Detect the license of every file in a collection of directory trees, using only DataFrame operations.

Passages from each file are compared with license templates by the cosine similarity of their sparse TF-IDF vectors. A
file without its own notice inherits from the license file in its nearest ancestor directory. Texts are read once, and
only passages that can reach the similarity threshold are materialized or shuffled.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, sort_array

from siftgate.functions.sql import is_in, literal, aliased
from siftgate.llm.license_templates import RIGHTS_RESERVED, license_templates
from siftgate.operators.joins import count_rows_per_key, salted_join
from siftgate.sources.scratch import materialize, materialize_with_metrics

# Caps the size of the broadcast term weights. The full SPDX license list is well below this limit.
MAX_TEMPLATE_TERMS = 1_000_000
UNRECOGNISED = "NOASSERTION"
# A rare term can dominate a short template's weight, but a line containing only "mit" is not a license notice.
MIN_SHARED_TERMS = 3

_LICENSE_FILE = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_](?:[\w-]|\.\d)*+)?(\.(txt|md|rst|lesser))?$"
)
# A line break not followed by a comment line, so that consecutive comment lines stay in one block.
_PASSAGE_END = r"\n(?![ \t]*+(?:[#*;%]|//|--))"
_SENTENCE_END = r"[.!?]\s"
_BLANK_LINE = r"\n\s*\n"
# A blank line, or a docstring or block comment delimiter.
_PARAGRAPH_END = _BLANK_LINE + r"|\x22{3}|\x27{3}|/\*|\*/|<!--|-->"
_EMPTY_COMMENT_LINE = r"\n[-#*;%/ \t\r]*+\n"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.75
) -> DataFrame:
    """Return the applicable license for each row of `files` (`doc_id`, `repository`, `path`, `text`).

    The output has `doc_id`, `repository` and `path`, plus `license`, its `similarity` to the closest of the `templates`
    (`license`, `text`), the `license_path` of the file that grants it, and its `origin`: "notice" for a match in the
    file's own text, "license_file" for a license file itself, or "inherited". All four are null if no license applies.

    Candidate passages are every line, sentence and paragraph, every run of paragraphs in the template vocabulary, and
    every comment and each of its paragraphs, anywhere in the file. For files named like LICENSE or COPYING, the full
    text is also a candidate. A license file that matches no template is NOASSERTION, which is inherited like any other
    license and still overrides parent directories. The best match wins, both within a file and among a directory's
    license files. Ties go to the longer template within a file, and to the last path within a directory.

    A null repository is treated as a separate repository, and a null path as a top-level file. Duplicate rows are each
    scanned. A null or empty text has no notice, extra columns are ignored, and empty input returns no rows.
    """
    weights, unseen_idf = _compute_template_weights(
        license_templates(files.sparkSession) if templates is None else templates
    )
    candidates_df = materialize(
        _extract_candidate_passages(
            files, _build_prefilter(weights, unseen_idf, threshold)
        )
    )
    matches_df = _find_best_matches(candidates_df, weights, unseen_idf, threshold)
    scanned_df = materialize(
        candidates_df.drop("passages").join(matches_df, "file", "left")
    )
    grant = f"struct(similarity, path AS license_path, coalesce(license, {literal(UNRECOGNISED)}) AS license)"
    directory_licenses_df = (
        scanned_df.filter("is_license_file")
        .groupBy("repository", *aliased(ancestor="directory"))
        .agg(*aliased(grant=f"max({grant})"))
    )
    directories_df = count_rows_per_key(scanned_df, ["repository", "directory"])
    ancestors = "posexplode(transform(split(directory, '/'), (_, depth) -> substring_index(directory, '/', depth + 1)))"
    ancestors_df = directories_df.selectExpr(
        "repository", "directory", f"{ancestors} AS (depth, ancestor)"
    )
    inherited_df = (
        salted_join(
            ancestors_df, directory_licenses_df, ["repository", "ancestor"], "inner"
        )
        .groupBy("repository", "directory")
        .agg(*aliased(inherited="max_by(grant, depth)"))
    )
    origin = """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'notice'
                     WHEN inherited IS NOT NULL THEN 'inherited' END"""
    return (
        salted_join(scanned_df, inherited_df, ["repository", "directory"])
        .select(
            "*",
            *aliased(
                origin=origin,
                grant=f"if(is_license_file OR license IS NOT NULL, {grant}, inherited)",
            ),
        )
        .select(
            "doc_id",
            "repository",
            "path",
            "grant.license",
            "grant.similarity",
            "grant.license_path",
            "origin",
        )
    )


def _extract_terms(text: str) -> str:
    """Return SQL that tokenizes `text` into lowercase words and numbers, keeping dots so that 2.0 differs from 2."""
    return rf"regexp_extract_all(replace(lower({text}), 'licence', 'license'), r'\p{{L}}++|\d++(?:\.\d++)?', 0)"


def _compute_template_weights(templates: DataFrame) -> tuple[DataFrame, str]:
    """Return each template's L2-normalized TF-IDF vector, one row per term, and SQL for the IDF of an unseen term.

    The templates are the collection being searched, so document frequencies are counted over their licenses. A file's
    score therefore never depends on the contents of other files.
    """
    term_counts_df, metrics = materialize_with_metrics(
        templates.select("license", "text")
        .dropna()
        .distinct()
        .selectExpr(
            "license",
            "xxhash64(license, text) AS template",
            f"explode({_extract_terms('text')}) AS term",
        )
        .groupBy("license", "template", "term")
        .count(),
        terms="count(*)",
        licenses="size(collect_set(license))",
    )
    if metrics["terms"] > MAX_TEMPLATE_TERMS:
        raise ValueError(
            f"The templates have {metrics['terms']} terms; at most {MAX_TEMPLATE_TERMS} can be broadcast."
        )
    unseen_idf = f"(1 + ln({metrics['licenses'] + 1}))"
    weights = (
        term_counts_df.select(
            "*",
            *aliased(
                idf=f"{unseen_idf} - ln(1 + size(collect_set(license) OVER (PARTITION BY term)))"
            ),
        )
        .select("*", *aliased(raw="(1 + ln(count)) * idf"))
        .select("*", *aliased(norm="sqrt(sum(raw * raw) OVER (PARTITION BY template))"))
        .select(
            "license", "template", "norm", "term", "idf", *aliased(weight="raw / norm")
        )
    )
    return materialize(weights.coalesce(1)), unseen_idf


def _build_prefilter(weights: DataFrame, unseen_idf: str, threshold: float) -> str:
    """Build a SQL predicate on a passage's `terms` that keeps every possible match and rejects ordinary prose.

    Out-of-vocabulary terms only increase the norm of a passage's vector, so its cosine similarity with any template is
    at most the ratio of its in-vocabulary norm to its total norm. The predicate uses an upper bound on that ratio,
    which needs no join.
    """
    vocabulary_df = weights.groupBy(*aliased(idf="ceil(2 * idf) / 2")).agg(
        sort_array(collect_set("term"))
    )
    terms_by_idf = dict(vocabulary_df.orderBy("idf").collect())
    is_known = is_in("term", chain(*terms_by_idf.values()))
    squared_idf = " ".join(
        f"WHEN {is_in('term', terms)} THEN {idf**2}D"
        for idf, terms in terms_by_idf.items()
    )
    # The squared TF weight of n occurrences, (1 + ln n)², is at least 1 and at most 4n / e.
    known_sq_norm = f"4 / e() * aggregate(terms, 0D, (sum, term) -> sum + CASE WHEN NOT {is_known} THEN 0 {squared_idf} END)"
    unknown_sq_norm = f"pow({unseen_idf}, 2) * size(array_distinct(filter(terms, term -> NOT {is_known})))"
    return f"size(terms) >= {MIN_SHARED_TERMS} AND {1 - threshold**2}D * {known_sq_norm} >= {threshold**2}D * {unknown_sq_norm}"


def _extract_candidate_passages(files: DataFrame, prefilter: str) -> DataFrame:
    """Return one row per file with its directory and the tokenized passages that pass `prefilter`."""
    path_parts = "filter(split(coalesce(path, ''), '/'), step -> step NOT IN ('', '.'))"
    blocks = f"split(text, r'{_PASSAGE_END}')"
    split_block = rf"concat(split(block, '\n'), split(block, r'{_EMPTY_COMMENT_LINE}'))"
    block_parts = rf"flatten(transform(filter(blocks, block -> contains(block, '\n')), block -> {split_block}))"
    paragraphs = f"if(is_license_file, array_append(split(text, r'{_BLANK_LINE}'), text), array())"
    sentences = f"flatten(transform(blocks, block -> split(block, r'{_SENTENCE_END}')))"
    # A notice can span paragraphs. Each one that passes the prefilter becomes a line; the rest become "|" separators.
    paragraph_terms = (
        f"transform(split(text, r'{_PARAGRAPH_END}'), part -> {_extract_terms('part')})"
    )
    filtered_text = rf"array_join(transform({paragraph_terms}, terms -> if({prefilter}, array_join(terms, ' '), '|')), '\n')"
    paragraph_runs = r"split(wording, '\n') || split(wording, '[|]')"
    passage_texts = f"array_distinct(blocks || {block_parts} || {sentences} || {paragraphs} || {paragraph_runs})"
    passages = f"transform({passage_texts}, part -> {_extract_terms('part')})"
    return (
        files.select(
            "doc_id",
            "repository",
            "path",
            *aliased(steps=path_parts, text="make_valid_utf8(coalesce(text, ''))"),
        )
        .select(
            "*",
            *aliased(
                is_license_file=f"coalesce(try_element_at(steps, -1), '') RLIKE r'{_LICENSE_FILE}'"
            ),
        )
        .select("*", *aliased(blocks=blocks, wording=filtered_text))
        .select(
            "doc_id",
            "repository",
            "path",
            "is_license_file",
            *aliased(
                file="monotonically_increasing_id()",
                directory="concat_ws('/', '', slice(steps, 1, greatest(size(steps) - 1, 0)))",
                passages=f"filter({passages}, terms -> {prefilter})",
            ),
        )
    )


def _find_best_matches(
    candidates_df: DataFrame, weights: DataFrame, unseen_idf: str, threshold: float
) -> DataFrame:
    """Return the best `license` and `similarity` for each `file` with a match. All steps share one shuffle by file."""
    vectors_df = (
        candidates_df.selectExpr("file", "posexplode(passages) AS (passage, terms)")
        .repartition("file")
        .selectExpr("file", "passage", "explode(terms) AS term")
        .groupBy("file", "passage", "term")
        .count()
        .join(broadcast(weights.select("term", "idf").distinct()), "term", "left")
        .select(
            "file",
            "passage",
            "term",
            *aliased(raw=f"(1 + ln(count)) * coalesce(idf, {unseen_idf})"),
        )
        .select(
            "*",
            *aliased(
                share="raw / sqrt(sum(raw * raw) OVER (PARTITION BY file, passage))"
            ),
        )
    )
    precedence = f"struct(match.license <> {literal(RIGHTS_RESERVED)}, match.similarity, match.norm, match)"
    return (
        vectors_df.join(broadcast(weights), "term")
        .groupBy("file", "passage", "template", "license", "norm")
        .agg(
            *aliased(
                similarity="round(sum(share * weight), 9)", shared_terms="count(*)"
            )
        )
        .filter(f"similarity >= {threshold} AND shared_terms >= {MIN_SHARED_TERMS}")
        .groupBy("file", "passage")
        .agg(*aliased(match="max(struct(similarity, license, round(norm, 9) AS norm))"))
        .groupBy("file")
        .agg(*aliased(match=f"max_by(match, {precedence})"))
        .select("file", "match.license", "match.similarity")
    )
