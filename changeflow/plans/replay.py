"""Helpers for replaying an archived feed in chunks to simulate incremental arrival."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.sources.tables import Table


def split_into_chunks(
    df: DataFrame, order_col: Column, num_chunks: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_chunks`` equal ranges of the integer ``order_col``, oldest first."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return [df] * num_chunks
    bounds = [low + (high - low + 1) * i // num_chunks for i in range(num_chunks + 1)]
    return [
        df.where(order_col.between(start, end - 1)) for start, end in pairwise(bounds)
    ]


def append_new_rows(target: Table, df: DataFrame, position_cols: Sequence[str]) -> int:
    """Append the rows whose position is not yet in ``target`` and return the number appended."""
    if target.exists():
        df = df.join(target.read(), list(position_cols), "left_anti")
    return target.append(df)
