"""Corpus operators configured with production settings, ready to run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate.functions.sql import is_in, literal, aliased
from siftgate.llm.decontamination import find_leaks
from siftgate.llm.language_id import identify_languages
from siftgate.llm.language_profiles import train_profiles
from siftgate.llm.lexicon import Lexicon
from siftgate.llm.line_dedup import dedup_lines
from siftgate.llm.packing import pack_pieces
from siftgate.llm.pii import detect_pii
from siftgate.llm.pii_parsers import BASE_PII_TYPES
from siftgate.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from siftgate.llm.simhash import group_near_duplicates
from siftgate.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from siftgate.llm.toxicity import THRESHOLD, train_lexicon, score_toxicity
from siftgate.sources.datasets import read_dataset

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WINDOW = 4096

# Hold out a third of the labels from training for evaluation.
IS_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"

# Spark's default batch sizes assume short rows. These settings limit task memory when each row is a full document.
TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table of long texts, applying any `TEXT_BATCH_CONF` settings that the session has not already set."""
    for key, value in TEXT_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return read_dataset(spark, data_dir, table)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents outside the holdout set."""
    return train_lexicon(
        read_texts(spark, data_dir),
        read_dataset(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}"),
    )


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's position and a checksum of its token ids."""

    def add_checksum(chunks: DataFrame) -> DataFrame:
        with_checksum = chunks.select("*", *aliased(ids_crc32="crc32(ids)"))
        return with_checksum if with_ids else with_checksum.drop("ids")

    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, WINDOW
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pack_pieces(chunks, WINDOW, finish=add_checksum).select(
        *columns, *(["ids"] if with_ids else [])
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_texts(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        *aliased(
            held_out=IS_HOLDOUT, score="score", predicted=f"int(score >= {THRESHOLD}D)"
        ),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using trigram profiles trained on all documents."""
    return identify_languages(
        read_texts(spark, data_dir, "pages"),
        train_profiles(read_texts(spark, data_dir)),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or partial matches of benchmark items in each document, allowing one edit per ten characters."""
    return find_leaks(
        read_texts(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        *aliased(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_texts(spark, data_dir)
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents in training sequences, without the token ids."""
    return pack_documents(read_texts(spark, data_dir), with_ids=False)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, returning per-document line counts and a digest of the remaining text."""
    deduplicated = dedup_lines(read_texts(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", *aliased(kept_sha256="sha2(text, 256)")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII type, a digest of those spans, and all spans as `kind:start:end`."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_types = [pii_type.name for pii_type in BASE_PII_TYPES]
    count_exprs = {
        f"n_{name}": f"bigint(size(filter(spans, span -> span.kind = {literal(name)})))"
        for name in base_types
    }
    base_spans = format_spans(
        f"filter(spans, span -> {is_in('span.kind', base_types)})"
    )
    return detect_pii(read_texts(spark, data_dir)).select(
        "doc_id",
        *aliased(
            **count_exprs,
            base_sha256=f"sha2({base_spans}, 256)",
            spans=format_spans("spans"),
        ),
    )
