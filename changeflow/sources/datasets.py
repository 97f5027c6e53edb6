"""Readers for input datasets at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from changeflow import schemas
from changeflow.runtime.folders import Folder
from changeflow.sources.files import read_parquet_stream
from changeflow.sources.messages import repartition_for_parsing

SCHEMAS = {
    "order_messages": schemas.MESSAGE,
    "order_change_log": schemas.ORDER_CHANGE,
    "source_orders": schemas.SOURCE_ORDER,
    "bronze_orders": schemas.RAW_ORDER,
    "silver_orders": schemas.SILVER_ORDER,
    "rejected_orders": schemas.REJECTED_ORDER,
    "webhook_messages": schemas.MESSAGE,
    "bronze_webhooks": schemas.WEBHOOK_DELIVERY,
    "table_commits": schemas.TABLE_COMMIT,
    "table_files": schemas.TABLE_FILE,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input dataset."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_dataset_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, uncut: bool = False
) -> DataFrame:
    """Stream a dataset from the beginning, limiting micro-batch size unless ``uncut`` is set."""
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name], uncut=uncut
    )


def stream_change_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log without splitting batches, for jobs that process by ``batch_id``."""
    return read_stream(spark, data_dir, "order_change_log", uncut=True)


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read archived messages, repartitioning them for parsing if needed."""
    return repartition_for_parsing(
        read(spark, data_dir, name), size_bytes(spark, data_dir, name)
    )


def stream_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream archived messages, repartitioning them for parsing if needed."""
    return repartition_for_parsing(
        read_stream(spark, data_dir, name), size_bytes(spark, data_dir, name)
    )


def size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a dataset's files in bytes."""
    return Folder(spark, get_dataset_path(data_dir, name)).size_bytes()
