"""`python -m quayflow.llm JOB ...`: run one corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayflow.llm import queries
from quayflow.llm.fixity import audit_replicas, build_merkle_trees
from quayflow.llm.warc import read_archives
from quayflow.session import build_session

TABLE_JOBS = (
    queries.benchmark_leaks,
    queries.document_languages,
    queries.document_secrets,
    queries.exact_copies,
    queries.near_copies,
    queries.quality_scores,
    queries.repeated_passages,
    queries.source_mix,
    queries.toxicity_scores,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the table jobs and the archive fixity audit."""
    parser = argparse.ArgumentParser(
        prog="python -m quayflow.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in TABLE_JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the Parquet tables"
        )
        subparser.set_defaults(
            job=lambda spark, arguments, job=job: job(spark, arguments.input)
        )
    audit_parser = subparsers.add_parser(
        "archive_fixity", help=_audit.__doc__, description=_audit.__doc__
    )
    audit_parser.add_argument(
        "replicas",
        nargs="+",
        metavar="FOLDER",
        help="one folder of WARC files per replica",
    )
    audit_parser.add_argument(
        "--trusted",
        metavar="FOLDER",
        help="the replica that is right (default: the majority)",
    )
    audit_parser.set_defaults(job=_audit)
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments and write its result as Parquet."""
    arguments.job(spark, arguments).write.parquet(arguments.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    arguments = build_parser().parse_args(argv)
    run_job(build_session("quayflow corpus job"), arguments)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Compare replicas of web archives, and locate the records in which they differ."""
    archives = read_archives(
        spark, {directory: directory for directory in arguments.replicas}
    )
    return audit_replicas(build_merkle_trees(archives), arguments.trusted)


if __name__ == "__main__":
    main()
