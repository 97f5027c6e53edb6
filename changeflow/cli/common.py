"""Shared helpers for CLI commands."""

import argparse
import inspect
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.runtime.session import open_session
from changeflow.sources.workspace import Workspace

Options = argparse.Namespace
Parser = argparse.ArgumentParser

SHOWN_ROWS = 20


def add_command(
    subparsers, run: Callable[[Options], None], *option_groups: Callable[[Parser], None]
) -> Parser:
    """Add a subcommand with the given option groups, using the name and docstring of ``run``."""
    description = inspect.getdoc(run)
    command = subparsers.add_parser(
        run.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    command.set_defaults(run=run)
    for add_options in option_groups:
        add_options(command)
    return command


def workspace_options(command: Parser) -> None:
    """Add the options for table and checkpoint locations."""
    command.add_argument(
        "--workspace", required=True, help="folder of the tables and checkpoints"
    )
    command.add_argument(
        "--path",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="keep one entry, such as silver_orders or checkpoints/bronze, somewhere else",
    )


def get_spark_session(options: Options) -> SparkSession:
    """Return the Spark session, with the application named after the command."""
    return open_session(f"changeflow {options.run.__name__}")


def get_workspace(options: Options) -> Workspace:
    """Build the workspace from the CLI options."""
    return Workspace(get_spark_session(options), options.workspace, dict(options.path))


def show(rows: DataFrame) -> None:
    """Print the first ``SHOWN_ROWS`` rows without truncating values."""
    rows.show(SHOWN_ROWS, truncate=False)


def hours(text: str) -> timedelta:
    """Parse a number of hours as a timedelta."""
    return timedelta(hours=float(text))


def utc_time(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
