"""The command line. Each command runs one job and prints what it reports as a line of JSON."""

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripledger.cli.commands import COMMANDS
from tripledger.cli.options import OPTIONS, Given
from tripledger.errors import LoadError
from tripledger.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    context = _build_parser().parse_args(argv, Given())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripledger").setLevel(logging.INFO)
    context.spark = spark or build_session(f"tripledger {context.command}")
    try:
        result = COMMANDS[context.command].run(context.spark, context)
    except LoadError as error:
        print(f"tripledger: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, default=dataclasses.asdict))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        if command.choices:
            subparser.add_argument(
                "name",
                choices=command.choices,
                metavar="name",
                help="one of %(choices)s",
            )
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    return parser
