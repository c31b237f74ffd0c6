"""Land a market-quote feed in tables, keep the tables right, and report on them."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tickdock.cli import deriving, landing, publishing, reports, upkeep
from tickdock.cli.options import UsageError
from tickdock.session import build_session
from tickdock.streaming.jobs import JobsFailedError
from tickdock.streaming.policies import IngestionHaltedError

_LOG = logging.getLogger("tickdock")


def build_parser() -> ArgumentParser:
    """Return the parser. Each command sets ``action``, a function of session and options."""
    parser = ArgumentParser(prog="tickdock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in (landing, publishing, upkeep, deriving, reports):
        group.add_commands(commands)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if its job failed or halted at a bad record."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _LOG.setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except UsageError as error:
        parser.error(str(error))
    except (IngestionHaltedError, JobsFailedError, StreamingQueryException) as failure:
        _LOG.error("%s", failure)
        return 1
    return 0
