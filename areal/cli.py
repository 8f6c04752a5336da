"""Command-line interface to ingest landing files, run a query or run the full refresh."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from areal import plans, streaming
from areal.jobs import log
from areal.plans.gather import ingest_sources
from areal.plans.refresh import refresh
from areal.session import build_session
from areal.sources.storage import write_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions by name, excluding the `load_` helpers."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith(
                    ("_", "load")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areal", description="Neighborhood analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it returns")

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir", help="the folder of source tables")
    query_parser.add_argument(
        "--output", help="overwrite this Parquet table instead of showing some rows"
    )
    query_parser.add_argument(
        "--state", help="where a stream keeps its tables, to go on from next time"
    )

    gather_parser = subparsers.add_parser(
        "gather", help="turn folders of landed files into source tables"
    )
    gather_parser.add_argument(
        "landing", help="has one folder of files per source table"
    )
    gather_parser.add_argument("data_dir", help="the folder of source tables to write")

    refresh_parser = subparsers.add_parser(
        "refresh", help="build all layers, or resume a run that stopped"
    )
    refresh_parser.add_argument("data_dir", help="the folder of source tables")
    refresh_parser.add_argument(
        "output", help="the root of the raw, transformed and serving folders"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a source has no usable data."""
    queries = discover_queries()
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    if args.command == "query" and args.state and not args.name.startswith("stream_"):
        parser.error("--state applies to streams only")
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    if args.command == "refresh":
        stages = refresh(spark, args.data_dir, args.output).figures
        return int(any(stage["outcome"] != "complete" for stage in stages.values()))

    if args.command == "gather":
        outcomes = ingest_sources(spark, args.landing, args.data_dir)
        return int(any(outcome.failure for outcome in outcomes.values()))

    state_kwargs = {"folder": args.state} if args.state else {}
    result_df = queries[args.name](spark, args.data_dir, **state_kwargs)
    if args.output:
        write_table(result_df, args.output).report(args.name)
    else:
        result_df.show()
    return 0
