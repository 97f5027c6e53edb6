"""CLI commands for loading, maintaining and inspecting tables."""

from datetime import UTC, datetime

from changeflow import orders
from changeflow.cli.common import (
    Options,
    Parser,
    add_command,
    hours,
    show,
    utc_time,
    get_workspace,
    workspace_options,
)
from changeflow.functions.times import instant
from changeflow.jobs import maintenance
from changeflow.jobs.silver import load_rows
from changeflow.jobs.verification import summarize_layer_health
from changeflow.jobs.webhooks import load_silver
from changeflow.operators.inventory import TARGET_FILE_BYTES
from changeflow.runtime.settings import RETENTION_HOURS
from changeflow.sources.layers import OrderTables, WebhookTables
from changeflow.sources.plain import TableExport
from changeflow.sources.tables import Table

TABLES = {
    "bronze_orders": lambda workspace: OrderTables.within(workspace).bronze,
    "silver_orders": lambda workspace: OrderTables.within(workspace).silver,
    "rejected_orders": lambda workspace: OrderTables.within(workspace).rejected,
    "bronze_webhooks": lambda workspace: WebhookTables.within(workspace).raw,
    "silver_webhooks": lambda workspace: WebhookTables.within(workspace).silver,
}


def backfill(options: Options) -> None:
    """Backfill the Silver and rejected tables from all of Bronze, once per Bronze version.

    Stop the Silver stream first, as tables do not support concurrent writers.
    """
    tables = OrderTables.within(get_workspace(options))
    version = _require_existing_table(tables.bronze).segments()[-1].version
    validated_df = orders.validate_latest_orders(tables.bronze.read(version))
    timestamped_df = validated_df.withColumn("ingested_at", instant(options.run_time))
    load_rows(
        tables.silver, tables.rejected, timestamped_df, f"backfill-of-version-{version}"
    )


def webhook_load(options: Options) -> None:
    """Append raw event files to the Silver events table, skipping files already loaded."""
    silver = WebhookTables.within(get_workspace(options)).silver
    load_silver(silver, options.events, instant(options.run_time))


def maintain(options: Options) -> None:
    """Compact and cluster the order tables, and print the expired directories of all tables.

    These directories are no longer in use and can be deleted.
    """
    workspace = get_workspace(options)
    retention = options.retention_hours
    layouts = OrderTables.within(workspace).layouts()
    maintenance.maintain_all(
        layouts, target_bytes=options.target_bytes, retention=retention
    )
    for path in maintenance.expire_all(workspace, retention):
        print(path)


def vacuum(options: Options) -> None:
    """Compact a table's expired versions into one, and print the unreferenced directories."""
    report = maintenance.vacuum(
        _get_table(options), options.retention_hours, options.run_time
    )
    for path in report.left_to_remove if report else ():
        print(path)


def publish(options: Options) -> None:
    """Refresh a plain Parquet export of a table at a stable path."""
    TableExport(_require_existing_table(_get_table(options)), options.folder).refresh()


def verify(options: Options) -> None:
    """Show sample rows and health check results for the order tables."""
    tables = OrderTables.within(get_workspace(options))
    layers = {
        name: getattr(tables, name).read() for name in ("bronze", "silver", "rejected")
    }
    for name, df in layers.items():
        print(name)
        show(df)
    show(summarize_layer_health(**layers))


def history(options: Options) -> None:
    """List the latest commits to a table."""
    for commit in _require_existing_table(_get_table(options)).history()[
        : options.count
    ]:
        timestamp = commit.written_at.isoformat(timespec="seconds")
        print(f"{commit.version:>8}  {timestamp}  {commit.operation:8}  {commit.tag}")


def import_table(options: Options) -> None:
    """Create a table from existing files, filling missing columns with nulls."""
    table = _get_table(options)
    if table.exists():
        raise SystemExit(f"there is a table at {table.path} already")
    df = table.spark.read.format(options.format).load(options.files)
    if unknown_columns := sorted(set(df.columns) - set(table.schema.names)):
        raise SystemExit(f"{options.table} has no columns {', '.join(unknown_columns)}")
    table.create(df.to(table.schema))


def export_table(options: Options) -> None:
    """Export the current or an earlier version of a table to a new directory for other tools."""
    df = _require_existing_table(_get_table(options)).read(options.version)
    df.write.format(options.format).save(options.files)


def register(subparsers) -> None:
    """Register the table subcommands."""
    add_command(subparsers, backfill, workspace_options, _run_time_option)
    command = add_command(subparsers, webhook_load, workspace_options, _run_time_option)
    command.add_argument(
        "--events", required=True, help="Parquet file or folder of raw events"
    )

    command = add_command(subparsers, maintain, workspace_options)
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s per file",
    )
    command.add_argument(
        "--retention-hours",
        type=hours,
        help=f"how long replaced files stay readable; default: {RETENTION_HOURS.default}",
    )
    command = add_command(
        subparsers, vacuum, workspace_options, _table_option, _run_time_option
    )
    default_hours = str(RETENTION_HOURS.default)
    command.add_argument(
        "--retention-hours",
        type=hours,
        default=default_hours,
        help=f"default: {default_hours}",
    )
    command = add_command(subparsers, publish, workspace_options, _table_option)
    command.add_argument("folder", help="where other tools read the table")

    add_command(subparsers, verify, workspace_options)
    command = add_command(subparsers, history, workspace_options, _table_option)
    command.add_argument("--count", type=int, default=3, help="default: %(default)s")

    add_command(
        subparsers, import_table, workspace_options, _table_option, _file_options
    )
    command = add_command(
        subparsers, export_table, workspace_options, _table_option, _file_options
    )
    command.add_argument("--version", type=int, help="default: the latest")


def _run_time_option(command: Parser) -> None:
    command.add_argument(
        "--run-time",
        type=utc_time,
        default=datetime.now(UTC),
        help="ISO-8601; default: now",
    )


def _table_option(command: Parser) -> None:
    command.add_argument("table", choices=TABLES)


def _file_options(command: Parser) -> None:
    command.add_argument("files", help="folder of the files")
    command.add_argument(
        "--format", default="parquet", help="any format that Spark has loaded"
    )


def _get_table(options: Options) -> Table:
    return TABLES[options.table](get_workspace(options))


def _require_existing_table(table: Table) -> Table:
    if not table.exists():
        raise SystemExit(f"there is no table at {table.path}")
    return table
