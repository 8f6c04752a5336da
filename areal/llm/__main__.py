"""CLI for the corpus queries: `python -m areal.llm QUERY DATA [--output OUT]`."""

import argparse
import inspect
from collections.abc import Sequence

from areal.llm import queries
from areal.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(
        prog="areal.llm", description="Prepare a training corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument(
        "--output", help="write this new Parquet table instead of showing rows"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
