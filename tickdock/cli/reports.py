"""The ``run`` command, which runs a built-in job on the datasets in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tickdock.cli import options as shared
from tickdock.cli.options import Subparsers, Options
from tickdock.plans.catalog import Job, get_description, get_builtin_jobs


def _run_report(job: Job, spark: SparkSession, options: Options) -> None:
    shared.output_result(job(spark, options.data), options)


def add_commands(subparsers: Subparsers) -> None:
    """Register a ``run`` subcommand for each built-in job."""
    job_parsers = shared.add_command_group(
        subparsers, "run", "Run a ready-made job on a data folder."
    )
    for name, job in get_builtin_jobs().items():
        command = shared.add_command(
            job_parsers, name, get_description(job), partial(_run_report, job)
        )
        command.add_argument("--data", required=True, help="folder of Parquet datasets")
        shared.add_output_options(command)
