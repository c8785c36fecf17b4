"""Command-line interface for the corpus jobs and queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from timepoint.catalog import get_public_functions
from timepoint.cli import add_command, run_command
from timepoint.llm import jobs, queries


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, or run an operator on a data directory with its production settings."""
    parser = argparse.ArgumentParser(
        "timepoint.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in (
        get_public_functions(jobs) | get_public_functions(queries)
    ).items():
        add_command(subparsers, name.replace("_", "-"), function)
    run_command(parser.parse_args(argv), spark)
