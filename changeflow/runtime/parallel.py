"""Run independent Spark jobs concurrently, so that straggler tasks do not idle the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run all actions concurrently in the caller's job group, and return their results in order.

    If one fails, the others still finish before its error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
