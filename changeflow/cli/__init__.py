"""Run the change data capture, cleansing and maintenance jobs."""

import argparse
import logging
from collections.abc import Sequence

from changeflow.cli import queries, streams, tables


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, tables, queries):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("changeflow").setLevel(logging.INFO)
    options.run(options)
