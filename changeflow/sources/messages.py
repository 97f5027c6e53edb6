"""Read messages from a Kafka topic or a directory of archived records."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow import schemas
from changeflow.sources.files import read_parquet_stream

# Spark's minimum split size for file scans. Even a small fraction of it takes a second to parse.
MIN_SCAN_BYTES = 4 * 1024 * 1024
BYTES_PER_PARSING_TASK = 256 * 1024
# All messages for a hot key share a Kafka partition, which a single task would otherwise read.
RECORDS_PER_TASK = 100_000

# Maps message schema columns to their names in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}


def read_message_stream(
    spark: SparkSession, source: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream messages from the earliest offset.

    ``source`` is ``kafka://host:port[,host:port]/topic`` or a directory of Parquet files.
    ``batch_limit`` caps the micro-batch size, in records for a topic or files for a directory.
    """
    if not _is_kafka_source(source):
        return read_parquet_stream(spark, source, schemas.MESSAGE, batch_limit)
    options = build_kafka_options(source, batch_limit, RECORDS_PER_TASK)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read all messages currently in a topic or directory as a batch."""
    if not _is_kafka_source(source):
        return spark.read.schema(schemas.MESSAGE).parquet(source)
    options = build_kafka_options(source, records_per_task=RECORDS_PER_TASK)
    return from_kafka_records(spark.read.format("kafka").options(**options).load())


def repartition_for_parsing(messages_df: DataFrame, archive_bytes: int) -> DataFrame:
    """Repartition an archive if its scan would leave cores idle. Larger ones are not shuffled."""
    cores = messages_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, archive_bytes // BYTES_PER_PARSING_TASK)
    if num_partitions < 2 or archive_bytes // MIN_SCAN_BYTES >= cores // 2:
        return messages_df
    return messages_df.repartition(num_partitions, "msg_partition", "msg_offset")


def build_kafka_options(
    source: str,
    records_per_batch: int | None = None,
    records_per_task: int | None = None,
) -> dict[str, str]:
    """Build Spark Kafka source options from a ``kafka://brokers/topic`` URL.

    Extra options, such as authentication settings, can be appended as ``?name=value&name=value``.
    ``records_per_task`` splits large Kafka partitions across multiple tasks.
    """
    url = urlsplit(source)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(
            f"expected kafka://host:port/topic, got {source.partition('?')[0]!r}"
        )
    options = {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": records_per_batch,
        "maxRecordsPerPartition": records_per_task,
        **dict(parse_qsl(url.query)),
    }
    return {name: str(value) for name, value in options.items() if value}


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the message schema."""
    return df.select(
        *(col(kafka_name).alias(name) for name, kafka_name in _KAFKA_COLUMNS.items())
    )


def _is_kafka_source(source: str) -> bool:
    return urlsplit(source).scheme == "kafka"
