"""Idempotent incremental loads that process only new rows or files."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from changeflow.jobs.maintenance import tidy
from changeflow.runtime.folders import Folder
from changeflow.schemas import select_fields
from changeflow.sources.tables import Table

# Writes a DataFrame, using the given idempotency tag for every write.
Loader = Callable[[DataFrame, str], object]


def load_once(
    target: Table, load_name: str, df: DataFrame, keys: Sequence[str], loader: Loader
) -> None:
    """Call ``loader`` with the rows not yet loaded into ``target`` under ``load_name``.

    Rows are identified by ``keys``, which must be non-null. The keys are recorded in a write-ahead
    ledger next to the target, so an interrupted load is retried with its original rows before any
    new rows are loaded.
    """
    ledger = Table(
        target.spark,
        f"{target.path}_loaded_{load_name}",
        select_fields(df.schema, keys),
    )
    marker_dir = Folder(target.spark, ledger.path) / "_finished"
    load_count = ledger.next_version()
    previous_tag = f"{load_name}-load-{load_count - 1}"
    tag = f"{load_name}-load-{load_count}"

    def load_and_mark_complete(batch_df: DataFrame, batch_tag: str) -> None:
        loader(batch_df.select(*df.columns), batch_tag)
        (marker_dir / batch_tag).write_bytes(b"")

    if load_count and not (marker_dir / previous_tag).exists():
        load_and_mark_complete(
            df.join(ledger.written(previous_tag), list(keys), "left_semi"), previous_tag
        )
    new_df = df.join(ledger.read(), list(keys), "left_anti") if load_count else df
    if ledger.append(new_df, tag):
        load_and_mark_complete(new_df, tag)
        tidy(ledger)


def load_new_files(
    target: Table, path: str, schema: StructType, loader: Loader
) -> None:
    """Call ``loader`` with the rows of new or modified Parquet files at ``path``."""
    spark = target.spark
    input_paths = list(
        map(unquote, spark.read.schema(schema).parquet(path).inputFiles())
    )
    metadata_df = spark.read.format("binaryFile").load(input_paths).drop("content")

    def read_and_load(files_df: DataFrame, tag: str) -> None:
        # Collecting is safe: Spark keeps a scan's file paths on the driver anyway.
        batch_paths = [row.path for row in files_df.select("path").collect()]
        loader(spark.read.schema(schema).parquet(*batch_paths), tag)

    load_once(target, "files", metadata_df, metadata_df.columns, read_and_load)
