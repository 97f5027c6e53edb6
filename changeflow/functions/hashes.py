"""Row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the given columns."""
    # Spark's hash skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
