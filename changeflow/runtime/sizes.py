"""DataFrame size measurement, used for all broadcast join decisions.

Spark's own estimates are based on compressed file sizes and are unreliable after an aggregation.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from changeflow.runtime.settings import MAX_BROADCAST_BYTES

_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Sized:
    """A materialized or cached DataFrame with its row count and in-memory size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Sized":
        """Scan a DataFrame to measure its row count and size."""
        return cls(df, *df.agg(*size_aggregates(df.schema)).first())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.size_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    def renamed(self, *names: str) -> "Sized":
        """Return a copy with the columns renamed to ``names``."""
        return replace(self, rows=self.rows.toDF(*names))

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the threshold."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def size_aggregates(schema: StructType) -> list[Column]:
    """Build the ``row_count`` and ``size_bytes`` aggregate expressions for a schema."""
    field_sizes = (
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in schema
    )
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD}L", *field_sizes])
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS size_bytes"),
    ]


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    terms = [str(_BYTES_PER_FIELD)]
    if isinstance(data_type, StructType):
        terms += [
            _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        terms += [f"coalesce(octet_length(CAST({expr} AS STRING)), 0)"]
    return " + ".join(terms)
