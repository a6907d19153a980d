"""Run one corpus job. It reads a directory of Parquet tables and writes Parquet, or reads and writes WARC files."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import queries
from logweir.llm.derivatives import write_derivatives
from logweir.llm.repeats import remove_repeats
from logweir.llm.warc import read_records
from logweir.session import build_session


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings within and across documents, keeping the first occurrence."""
    return remove_repeats(queries.read_table(spark, data_dir, "documents"))


_TABLE_JOBS: tuple[Callable[[SparkSession, str], DataFrame], ...] = (
    queries.language_predictions,
    queries.perplexity_quality,
    queries.pseudo_likelihoods,
    queries.toxicity_severities,
    queries.texts_without_boilerplate,
    queries.repeated_passages,
    texts_without_repeats,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the job. Each job function's name and docstring become its subcommand and help text."""
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input", help="the folder of the tables, or the WARC files")
    io_parser.add_argument("output", help="a new folder for the result")
    parser = argparse.ArgumentParser(prog="logweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    subparsers.add_parser(
        "warc-derivatives",
        parents=[io_parser],
        help="Metadata and plain-text records of archived responses.",
    )
    for job in _TABLE_JOBS:
        subparsers.add_parser(
            job.__name__.replace("_", "-"), parents=[io_parser], help=job.__doc__
        ).set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = build_session("logweir-corpus")
    if "job" in args:
        args.job(spark, args.input).write.parquet(args.output)
    else:
        write_derivatives(read_records(spark, args.input), args.output)


if __name__ == "__main__":
    main()
