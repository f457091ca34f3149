"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All but the last preserve the columns of `docs`. Null and empty texts are treated as clean
documents, which the third stage deduplicates to a single row. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from siftgate.llm.decontamination import drop_leaks
from siftgate.llm.line_dedup import dedup_lines
from siftgate.llm.packing import assemble_sequences
from siftgate.llm.queries import (
    WINDOW,
    pack_documents,
    read_texts,
    train_toxicity_lexicon,
)
from siftgate.llm.simhash import drop_near_duplicates
from siftgate.llm.toxicity import drop_toxic
from siftgate.session import create_session
from siftgate.sources.datasets import read_dataset
from siftgate.sources.scratch import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`. No documents are dropped."""
    deduped_df = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, or lines from one with at least eight words."""
    return drop_leaks(docs, read_dataset(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run_pipeline(create_session("corpus-pipeline"), args.tables), WINDOW
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
