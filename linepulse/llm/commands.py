"""Apply a corpus operator to a directory of Parquet tables and write the result to a new directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linepulse.llm import queries

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.substring_dedup,
    queries.line_dedup,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.secret_scan,
    queries.toxicity_scores,
    queries.byte_pair_round_trip,
    queries.embedding_neighbours,
    queries.shuffled_shards,
    queries.fingerprint_components,
    queries.tokenizer_alignment,
    queries.infilling_examples,
)


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description, description=description
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its result as Parquet."""
    args.job(spark, args.tables).write.parquet(args.output)


def main(jobs: Sequence[Job] = JOBS) -> None:
    """Parse the command line and run the job in a new session. Exceptions propagate, so a failed job exits non-zero."""
    args = build_parser(jobs).parse_args()
    builder = SparkSession.builder.appName(f"linepulse {args.job.__name__}")
    with builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate() as spark:
        run(spark, args)
