"""Scratch space on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from changeflow.runtime.folders import Folder
from changeflow.runtime.settings import overridden
from changeflow.runtime.sizes import Sized, size_aggregates

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Let AQE coalesce cached shuffles. Otherwise, even a tiny batch costs one task and one file per
# shuffle partition.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Scratch directories written by the innermost ``short_lived`` block.
_scoped_scratch_dirs: ContextVar[list[Folder] | None] = ContextVar(
    "block_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_dir(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the scratch root."""
    return get_scratch_root(spark) / f"changeflow-{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, codec: str | None = None, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage, and the result survives executor loss. The files are deleted when the
    enclosing :func:`short_lived` block exits or, if there is none, when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "scratch")
    rows.write.parquet(scratch_dir.path, partitionBy=partition_by, compression=codec)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_with_stats(rows: DataFrame) -> Sized:
    """Materialize a DataFrame and collect its row count and size in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *size_aggregates(rows.schema))
    )
    return Sized(materialized_df, **observation.get)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's materialized data on exit, so long-running streams don't fill the disk."""
    scoped_dirs: list[Folder] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across the block's actions. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with overridden(rows.sparkSession, _CACHE_COALESCE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
