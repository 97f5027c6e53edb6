"""Shared Spark session and directory fixtures."""

import inspect
import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from changeflow.plans.catalog import QUERIES
from changeflow.runtime.session import SESSION_DEFAULTS
from changeflow.runtime.settings import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, overridden
from changeflow.sources.datasets import SCHEMAS
from changeflow.sources.workspace import Workspace
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import make_arrow_table, collect_sorted_rows

# Hadoop's local file system spawns a process for many file operations. This config reduces them.
FAST_LOCAL_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_DEFAULTS | FAST_LOCAL_FS_CONF)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return EdgeCaseTableGenerator(1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return EdgeCaseTableGenerator(1).write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def small_slices(spark):
    """Treat keys as skewed even in tiny inputs, to exercise slicing and salting."""
    with overridden(spark, {MIN_SLICE_ROWS.key: "1", MAX_BROADCAST_BYTES.key: "0"}):
        yield


@pytest.fixture
def inputs(tmp_path) -> Path:
    """Create a directory of empty input tables."""
    for name in SCHEMAS:
        (tmp_path / "inputs" / f"{name}.parquet").mkdir(parents=True)
    return tmp_path / "inputs"


@pytest.fixture
def add(inputs):
    """Return a function that writes rows as a Parquet file to a table in ``inputs``."""

    def write_rows(name, *rows, file=None):
        path = inputs / f"{name}.parquet" / f"{file or uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], list(rows)), path)
        return path

    return write_rows


@pytest.fixture
def query(spark, inputs, workspace):
    """Return a function that runs and collects a query on ``inputs``, reusing one workspace."""

    def run_query(name, *columns):
        accepts_output = "output" in inspect.signature(QUERIES[name]).parameters
        options = {"output": workspace.root} if accepts_output else {}
        return collect_sorted_rows(
            QUERIES[name](spark, str(inputs), **options), *columns
        )

    return run_query
