"""Tests that Spark task retries do not affect table contents or row counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from changeflow import orders
from changeflow.jobs.bronze import apply_batch
from changeflow.operators.changes import LOG_POSITION, count_ops
from changeflow.operators.history import build_scd2_history
from changeflow.runtime.scratch import materialize_with_stats
from changeflow.schemas import ORDER_CHANGE, RAW_ORDER
from changeflow.sources.datasets import read
from tests.support import SQL_CHECKS, assert_same_rows, run_sql


@pytest.fixture
def log(spark, odd_dir):
    return read(spark, str(odd_dir), "order_change_log")


@pytest.fixture
def unreliable_log(log):
    """Return a change log whose tasks each fail on the first attempt, after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return log.repartition(3, col("seq")).mapInArrow(fail_first_attempt, log.schema)


def test_task_retries_write_and_count_rows_exactly_once(workspace, log, unreliable_log):
    archive = workspace.table("archive", ORDER_CHANGE)
    assert (
        archive.append(unreliable_log)
        == materialize_with_stats(unreliable_log).row_count
        == log.count()
    )
    assert_same_rows(archive.read(), log)


def test_task_retries_apply_and_count_batch_exactly_once(
    workspace, odd_dir, log, unreliable_log
):
    bronze = workspace.table("bronze", RAW_ORDER, orders.KEYS)
    counts = vars(apply_batch(bronze, unreliable_log, LOG_POSITION))
    assert counts == count_ops(log).select(*counts).first().asDict()
    assert_same_rows(bronze.read(), run_sql(odd_dir, SQL_CHECKS["table_bootstrap"]))


def test_hot_key_splitting_is_deterministic_across_task_retries(
    odd_dir, unreliable_log, small_slices
):
    history_df = build_scd2_history(unreliable_log, orders.KEYS, orders.VALUES)
    assert_same_rows(history_df, run_sql(odd_dir, SQL_CHECKS["order_history_scd2"]))
