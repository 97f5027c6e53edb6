"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than planning the micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming readers list a table's segments on every trigger, by default one task per segment.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A trigger needs more than the default 100 generated classes, and with artifact isolation each
    # stream would compile its own copy of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session where ``settings`` override defaults. ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
