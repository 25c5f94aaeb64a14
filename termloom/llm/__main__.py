"""Run one of the training-data queries: `python -m termloom.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from termloom.llm import queries
from termloom.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("termloom.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("--input", required=True, help="the data folder")
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    getattr(queries, args.query)(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
