"""Run one report on a corpus folder and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daytally.llm.reports import REPORTS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = ArgumentParser(prog="python -m daytally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--corpus", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that does not exist yet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"daytally {args.name}").getOrCreate()
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
