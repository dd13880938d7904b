"""Run a fleet telemetry job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from odoflow.cli import batch, streams
from odoflow.cli.options import OPTIONS

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="odoflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        description = inspect.getdoc(command.described_by or command.run)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status, which is 1 if the job failed."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("odoflow").setLevel(logging.INFO)
    try:
        spark = SparkSession.builder.appName(
            f"odoflow {arguments.command}"
        ).getOrCreate()
        arguments.run(spark, arguments)
    except Exception:
        log.exception("%s failed", arguments.command)
        return 1
    log.info("%s finished", arguments.command)
    return 0
