"""Null checks."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))
