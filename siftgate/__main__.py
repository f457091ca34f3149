"""Command-line entry point for the order jobs: `python -m siftgate --help`."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftgate.plans.catalog import set_up_catalog
from siftgate.plans.reports import daily_trend, quality_trend, region_ranking
from siftgate.plans.review import read_stored_table
from siftgate.plans.stages import STAGES, RetryPolicy, resume_run, run_stages
from siftgate.queries.index import QUERIES
from siftgate.session import create_session
from siftgate.sources.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse

REPORTS = {"regions": region_ranking, "daily": daily_trend, "quality": quality_trend}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = create_session()
    match args.command:
        case "run":
            print(_run_pipeline(_warehouse(spark, args), args))
        case "report":
            _output_result(REPORTS[args.name](_warehouse(spark, args)), args)
        case "tables":
            print(*_warehouse(spark, args).list_tables(), sep="\n")
        case "show":
            _output_result(read_stored_table(_warehouse(spark, args), args.name), args)
        case "query":
            _output_result(QUERIES[args.name](spark, args.tables), args)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.namespace:
        return CatalogWarehouse(spark, args.namespace, args.format)
    return FolderWarehouse(spark, args.folder, args.format)


def _run_pipeline(warehouse: Warehouse, args: Namespace) -> str:
    if isinstance(warehouse, CatalogWarehouse):
        set_up_catalog(warehouse)
    retry_policy = RetryPolicy(args.retries, args.retry_pause)
    if args.only:
        return run_stages(warehouse, args.input, [args.only], args.run_id, retry_policy)
    return resume_run(warehouse, args.start_at, args.run_id, args.input, retry_policy)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    storage_parser = ArgumentParser(add_help=False)
    location_group = storage_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--folder", help="warehouse folder that holds one folder per table"
    )
    location_group.add_argument(
        "--namespace", help="catalog namespace that holds the tables"
    )
    storage_parser.add_argument(
        "--format",
        default="parquet",
        help="storage format of the tables (default: parquet)",
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print (default: 50)"
    )
    output_parser.add_argument(
        "--output", help="write all rows as Parquet to this new folder instead"
    )

    parser = ArgumentParser(
        prog="siftgate", description="Gate order files and publish what passes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[storage_parser], help="run the batch job and print its run id"
    )
    run_parser.add_argument(
        "--input",
        help="folder that holds orders/*.json; only the bronze stage needs it",
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument("--only", choices=STAGES, help="run this stage alone")
    stage_group.add_argument(
        "--start-at",
        choices=STAGES,
        default=STAGES[0],
        help="skip the stages before this one",
    )
    run_parser.add_argument(
        "--run-id",
        default="",
        help="stamped on quarantine and metrics (default: the UTC time)",
    )
    run_parser.add_argument(
        "--retries",
        type=int,
        default=RetryPolicy.limit,
        help="further tries of a failed stage (default: 2)",
    )
    run_parser.add_argument(
        "--retry-pause",
        type=float,
        default=120,
        help="seconds to wait before each (default: 120)",
    )

    report_parser = subparsers.add_parser(
        "report",
        parents=[storage_parser, output_parser],
        help="report on the stored tables",
    )
    report_parser.add_argument("name", choices=REPORTS)

    subparsers.add_parser(
        "tables", parents=[storage_parser], help="list the stored tables"
    )

    show_parser = subparsers.add_parser(
        "show", parents=[storage_parser, output_parser], help="show a stored table"
    )
    show_parser.add_argument(
        "name",
        help="such as quarantine_orders, quality_metrics_summary or gold_revenue_by_region",
    )

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run an audit, model or other query"
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    return parser


if __name__ == "__main__":
    main()
