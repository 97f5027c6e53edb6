"""CLI commands for listing and running the built-in queries."""

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import pandas as pd

from changeflow.cli.common import (
    Options,
    add_command,
    get_spark_session,
    show,
    utc_time,
)
from changeflow.plans.catalog import QUERIES


def query(options: Options) -> None:
    """Run a built-in query against a directory of input tables."""
    run = QUERIES[options.name]
    kwargs = _parse_query_arguments(run, options.set)
    if "output" in inspect.signature(run).parameters:
        kwargs["output"] = options.workspace
    result_df = run(get_spark_session(options), options.data, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        show(result_df)


def queries(options: Options) -> None:
    """List the built-in queries, or describe one."""
    if options.name is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    print(inspect.getdoc(QUERIES[options.name]))
    for name, default in _get_default_params(QUERIES[options.name]).items():
        values = default if isinstance(default, tuple) else [default]
        print(f"  {name}: {','.join(map(str, values))}")


def register(subparsers) -> None:
    """Register the query subcommands."""
    command = add_command(subparsers, query)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--workspace", help="folder for the tables that the query stores"
    )
    command.add_argument(
        "--save", help="new folder for the whole result, instead of showing it"
    )
    command.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="a number, a text, an ISO-8601 time, a duration like 90min, or a list with commas",
    )
    add_command(subparsers, queries).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="NAME"
    )


def _get_default_params(run: Callable) -> dict[str, object]:
    """Return a query's configurable parameters and their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(run).parameters.items()
        if name not in ("spark", "data_dir", "output")
    }


def _parse_query_arguments(
    run: Callable, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    defaults, kwargs = _get_default_params(run), {}
    for name, text in overrides:
        if name not in defaults:
            raise SystemExit(
                f"{run.__name__} has no parameter {name}; it has {list(defaults)}"
            )
        try:
            kwargs[name] = _parse_as_type_of(defaults[name], text)
        except (TypeError, ValueError) as error:
            raise SystemExit(f"cannot set {name} to {text!r}: {error}") from error
    return kwargs


def _parse_as_type_of(default: object, text: str) -> object:
    """Parse ``text`` as a value of the same type as ``default``."""
    match default:
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], part) for part in text.split(",")
            )
        case datetime():
            return utc_time(text)
        case timedelta():
            if text.isdigit():
                raise ValueError("a duration needs a unit")
            return pd.Timedelta(text).to_pytimedelta()
        case _:
            return type(default)(text)
