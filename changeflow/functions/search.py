"""Binary search in a sorted array, as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_leading(
    array: Column, max_length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements matching ``predicate``. The matches must form a prefix of the array."""
    strides = [2**bit for bit in reversed(range(max(1, max_length).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return when(predicate(get(array, candidate - 1)), candidate).otherwise(count)

    return aggregate(lit(strides), lit(0), advance)
