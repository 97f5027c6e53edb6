"""Shared helpers for all file-based streaming reads in the library."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeflow.runtime.folders import Folder
from changeflow.runtime.settings import MAX_BATCH_BYTES


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    uncut: bool = False,
    **options: str,
) -> DataFrame:
    """Stream all Parquet files in a directory, oldest first, in size-limited micro-batches.

    With ``uncut``, each trigger reads all available files. Use this for jobs that need related
    rows in the same micro-batch and split the backlog themselves.
    """
    # By default, Spark ignores late files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not uncut:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))
    return reader.parquet(folder)


def read_committed_files(checkpoint: Folder) -> DataFrame:
    """Return the ``path`` of each file in a single-source stream's committed micro-batches."""
    committed_batch_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdigit()
    ]
    if not committed_batch_ids:
        return checkpoint.spark.createDataFrame([], "path string")
    offset = json.loads(
        (checkpoint / f"offsets/{max(committed_batch_ids)}")
        .read_bytes()
        .splitlines()[-1]
    )
    source_log_df = checkpoint.spark.read.json(
        f"{checkpoint.path}/sources/0", "path string, batchId long"
    )
    return (
        source_log_df.where(col("batchId") <= offset["logOffset"])
        .select("path")
        .distinct()
    )
