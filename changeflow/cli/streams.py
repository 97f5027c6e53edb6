"""CLI commands for running streaming jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack, nullcontext
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changeflow.cli.common import (
    Options,
    Parser,
    add_command,
    get_spark_session,
    show,
    get_workspace,
    workspace_options,
)
from changeflow.jobs import maintenance
from changeflow.operators.envelope import parse_changes
from changeflow.operators.webhooks import explode_requests
from changeflow.orders import KEYS
from changeflow.schemas import ORDER_CHANGE, RAW_ORDER
from changeflow.sources.files import read_parquet_stream
from changeflow.sources.layers import OrderTables
from changeflow.sources.messages import read_message_stream, read_messages
from changeflow.sources.segments import to_path_safe_tag
from changeflow.streaming import contact_views, order_views, traffic
from changeflow.streaming.bronze import CatalogJob
from changeflow.streaming.flows import OrderPipeline, WebhookPipeline
from changeflow.streaming.freshness import FreshnessMonitor
from changeflow.streaming.job import DEFAULT_TRIGGER, running
from changeflow.streaming.silver import SilverJob

# Starts a streaming query with a trigger interval. Given None, the query processes the
# available data and stops.
QueryStarter = Callable[[str | None], StreamingQuery]


def _read_message_stream(options: Options) -> DataFrame:
    return read_message_stream(
        get_spark_session(options), options.source, options.batch_limit
    )


def _read_event_stream(options: Options) -> DataFrame:
    return explode_requests(_read_message_stream(options))


def _read_change_log_stream(options: Options, uncut: bool = False) -> DataFrame:
    spark = get_spark_session(options)
    return read_parquet_stream(
        spark, options.source, ORDER_CHANGE, options.batch_limit, uncut
    )


# Maps each view name to its job class and source reader.
VIEWS = {
    "change-rate": (traffic.ChangeRate, _read_message_stream),
    "dead-letters": (traffic.DeadLetterQueue, _read_message_stream),
    "reject-alerts": (traffic.RejectAlerts, _read_change_log_stream),
    "late-quarantine": (
        traffic.LateDataQuarantine,
        partial(_read_change_log_stream, uncut=True),
    ),
    "status-totals": (order_views.StatusTotals, _read_change_log_stream),
    "stuck-orders": (order_views.StuckOrders, _read_change_log_stream),
    "order-history": (order_views.OrderHistory, _read_change_log_stream),
    "unique-events": (contact_views.EventDeduplicator, _read_event_stream),
    "contact-properties": (contact_views.ContactProperties, _read_event_stream),
    "edit-sessions": (contact_views.ContactSessions, _read_event_stream),
    "creation-followups": (contact_views.CreationFollowups, _read_event_stream),
}


def bronze(options: Options) -> None:
    """Stream CDC messages into the Bronze orders table."""
    with _maintenance_context(options):
        _run(
            options,
            partial(
                _build_order_flow(options).start_bronze, _read_message_stream(options)
            ),
        )


def silver(options: Options) -> None:
    """Cleanse changes from Bronze or a change log into the Silver and rejected tables."""
    pipeline = _build_order_flow(options)
    start_query = pipeline.start_silver
    if options.change_log:
        checkpoint = get_workspace(options).checkpoint("silver_log")
        change_log = read_parquet_stream(
            get_spark_session(options), options.change_log, ORDER_CHANGE, uncut=True
        )
        start_query = partial(
            SilverJob(
                pipeline.tables.silver, pipeline.tables.rejected, checkpoint
            ).start,
            change_log,
        )
    with _maintenance_context(options):
        _run(options, start_query)


def orders(options: Options) -> None:
    """Run the Bronze and Silver order streams together."""
    pipeline = _build_order_flow(options)
    with _maintenance_context(options):
        _run(
            options,
            partial(pipeline.start_bronze, _read_message_stream(options)),
            pipeline.start_silver,
        )


def merge_into(options: Options) -> None:
    """Stream raw order changes into a catalog table whose format supports MERGE INTO."""
    checkpoint = get_workspace(options).checkpoint(
        f"merge_into_{to_path_safe_tag(options.table)}"
    )
    job = CatalogJob(options.table, KEYS, checkpoint)
    _run(
        options,
        partial(job.start, parse_changes(_read_message_stream(options), RAW_ORDER)),
    )


def webhook_bronze(options: Options) -> None:
    """Explode webhook requests into events and append them to the raw table."""
    _run(
        options,
        partial(
            WebhookPipeline(get_workspace(options)).start_bronze,
            _read_message_stream(options),
        ),
    )


def webhook_silver(options: Options) -> None:
    """Stream webhook events from the raw table into Silver."""
    _run(options, WebhookPipeline(get_workspace(options)).start_silver)


def webhooks(options: Options) -> None:
    """Run the Bronze and Silver webhook streams together."""
    pipeline = WebhookPipeline(get_workspace(options))
    _run(
        options,
        partial(pipeline.start_bronze, _read_message_stream(options)),
        pipeline.start_silver,
    )


def watch(options: Options) -> None:
    """Maintain a streaming view and show its report when the stream terminates.

    change-rate and dead-letters read CDC messages. The other order views read a change log
    directory, and the contact views read webhook requests.
    """
    view_cls, read_source = VIEWS[options.view]
    view = view_cls(get_workspace(options))
    _run(options, partial(view.start, read_source(options)))
    show(view.report())


def freshness(options: Options) -> None:
    """Show backlog, throughput and latency for the latest triggers of monitored order streams."""
    messages = read_messages(get_spark_session(options), options.source)
    trigger_metrics = FreshnessMonitor(get_workspace(options)).report(messages)
    show(trigger_metrics.orderBy("committed_at", ascending=False))


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    stream_options = (workspace_options, _add_trigger_options)
    ingest_options = (*stream_options, _source_option, _add_batch_limit_option)
    add_command(subparsers, orders, *ingest_options, _order_options)
    add_command(subparsers, bronze, *ingest_options, _order_options)
    command = add_command(subparsers, silver, *stream_options, _order_options)
    command.add_argument(
        "--change-log", help="folder of flat change rows to read instead"
    )
    add_command(subparsers, merge_into, *ingest_options).add_argument(
        "table", help="its name in SQL"
    )
    add_command(subparsers, webhooks, *ingest_options)
    add_command(subparsers, webhook_bronze, *ingest_options)
    add_command(subparsers, webhook_silver, *stream_options)
    add_command(subparsers, watch, *ingest_options).add_argument("view", choices=VIEWS)
    add_command(subparsers, freshness, workspace_options, _source_option)


def _source_option(command: Parser) -> None:
    command.add_argument(
        "--source", required=True, help="kafka://host:port/topic or a folder"
    )


def _add_batch_limit_option(command: Parser) -> None:
    command.add_argument(
        "--batch-limit", type=int, help="most records or files per micro-batch"
    )


def _add_trigger_options(command: Parser) -> None:
    command.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help="default: %(default)s"
    )
    command.add_argument("--once", action="store_true", help="catch up, then stop")


def _order_options(command: Parser) -> None:
    command.add_argument("--monitor", action="store_true", help="record every trigger")
    command.add_argument(
        "--maintain-every",
        type=float,
        metavar="MINUTES",
        help="run table upkeep alongside",
    )


def _run(options: Options, *starters: QueryStarter) -> None:
    """Run the queries concurrently until one terminates.

    With ``--once``, run them sequentially, each until it has processed the available data.
    """
    if options.once:
        for start_query in starters:
            start_query(None).awaitTermination()
        return
    query_manager = get_spark_session(options).streams
    query_manager.resetTerminated()
    with ExitStack() as stack:
        for start_query in starters:
            stack.enter_context(running(start_query(options.trigger)))
        query_manager.awaitAnyTermination()


def _build_order_flow(options: Options) -> OrderPipeline:
    workspace = get_workspace(options)
    observer = FreshnessMonitor(workspace).observe if options.monitor else nullcontext
    return OrderPipeline(workspace, observer)


def _maintenance_context(options: Options) -> AbstractContextManager:
    if options.maintain_every is None:
        return nullcontext()
    layouts = OrderTables.within(get_workspace(options)).layouts()
    return maintenance.maintained(layouts, timedelta(minutes=options.maintain_every))
