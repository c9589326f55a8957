"""CLI for the corpus jobs: ``python -m reachmill.llm JOB --tables IN --save OUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reachmill.llm import queries

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and "folder" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "reachmill.llm", description="Prepares a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"reachmill {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
