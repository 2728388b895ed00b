"""Run one operator on a corpus directory and write the results as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.jobs import get_module_jobs
from martwright.llm import jobs
from martwright.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="martwright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_jobs(jobs).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("--source", required=True, help="the corpus folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(spark or build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
