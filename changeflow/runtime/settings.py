"""Spark session settings read by the library. None of them affects query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden with ``--conf key=value``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of the broadcast side of a join.
MAX_BROADCAST_BYTES = IntSetting("spark.changeflow.maxBroadcastBytes", 32 * 1024 * 1024)
# Minimum number of rows of a hot key that justifies a separate task.
MIN_SLICE_ROWS = IntSetting("spark.changeflow.minSliceRows", 25_000)
# Maximum bytes read from an archive per micro-batch, so that long backfills commit incrementally.
MAX_BATCH_BYTES = IntSetting("spark.changeflow.maxBatchBytes", 256 * 1024**3)
# How long files replaced by a compaction or overwrite remain readable.
RETENTION_HOURS = IntSetting("spark.changeflow.retentionHours", 168)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
