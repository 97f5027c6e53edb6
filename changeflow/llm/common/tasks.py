"""Apply Python functions to a text column in size-limited chunks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm.common.arrays import chunk_by_size
from changeflow.runtime.scratch import new_scratch_dir

# Intermediate arrays take dozens of bytes per character, so small chunks limit worker memory.
CHUNK_BYTES = 1024 * 1024
# Spark's default batches would hold 10,000 texts, both off-heap and again in the Python worker.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Iterable]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized ``text`` for processing in Python."""
    return documents.select(col("doc_id").cast("bigint"), sanitize_text("text"))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Map each chunk of rows to output columns with ``func``. A long text gets its own chunk."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, sized_by)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Like :func:`map_chunks`, for functions that keep state across the chunks of a partition."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in _chunk_slices(batch[sized_by])
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def filter_by_text(
    documents: DataFrame, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Keep rows whose ``text`` passes ``predicate``, applied per chunk. Null text counts as empty.

    This needs one scan and no join. Only the text is sent to Python; the rows are not modified.
    """
    _prepare_workers(documents.sparkSession)

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        mask = np.empty(len(texts), bool)
        for chunk in _chunk_slices(texts):
            mask[chunk] = predicate(texts[chunk].to_pylist())
        return pa.array(mask)

    return documents.where(is_accepted(sanitize_text("text")))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("changeflow"), "changeflow"):
            archive.writestr(name, source)
    folder = new_scratch_dir(spark, "code")
    zip_path = folder / f"changeflow-{uuid.uuid4().hex}.zip"
    zip_path.write_bytes(buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(zip_path.uri())
    _contexts_with_package.add(spark.sparkContext)


def _prepare_workers(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, 8 * CHUNK_BYTES)


def _chunk_slices(texts: pa.Array) -> Iterable[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
