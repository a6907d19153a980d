"""Load, maintain and report on the warehouse of a web-hosting fleet's logs."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from logweir.cli import loads, reports, streams, upkeep
from logweir.cli.arguments import SESSION_OPTIONS, Call
from logweir.plans.incremental import HourFailedError
from logweir.session import build_session
from logweir.sinks.cursor import CursorError
from logweir.sources import MissingFolderError

log = logging.getLogger("logweir")

COMMANDS = (*loads.COMMANDS, *upkeep.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand takes its name and help text from its handler's name and docstring."""
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, options in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_option in (*options, *SESSION_OPTIONS):
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result as a JSON line. Return the exit code (0 on success) for scheduler alerting."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"logweir {args.run.__name__}", dict(args.conf))
    try:
        result = args.run(Call(spark, args))
    except (CursorError, HourFailedError, MissingFolderError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result:
        print(json.dumps(result))
    return 0
