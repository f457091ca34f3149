"""Command-line entry point for the corpus queries: `python -m siftgate.llm --help`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from siftgate.llm import queries
from siftgate.session import create_session

QUERIES = {
    "toxicity": queries.toxicity_scores,
    "languages": queries.page_languages,
    "leaks": queries.benchmark_leaks,
    "near-duplicates": queries.near_duplicate_groups,
    "likelihood": queries.pseudo_likelihood_scores,
    "packing": queries.packed_pieces,
    "lines": queries.deduplicated_lines,
    "personal-data": queries.personal_data_spans,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="siftgate.llm",
        description="Apply a corpus operator to a folder of Parquet tables.",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
