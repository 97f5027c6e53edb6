"""Data profiling: key health metrics and column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import total
from changeflow.operators.quality import Cleanser


def compute_table_health(df: DataFrame, cleanser: Cleanser) -> DataFrame:
    """Summarize null keys, duplicate keys, invalid rows and the latest version in one row."""
    key_stats = (
        cleanser.standardize(df)
        .groupBy(*cleanser.keys)
        .agg(
            F.count("*").alias("rows"),
            F.count(cleanser.reject_reason()).alias("invalid"),
            F.max(cleanser.version[0]).alias("newest"),
        )
    )
    has_key = all_not_null(cleanser.keys)
    return key_stats.agg(
        total("rows").alias("row_count"),
        total(when(~has_key, col("rows"))).alias("null_ids"),
        count_if(has_key).alias("distinct_ids"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_ids"),
        total("invalid").alias("invalid_rows"),
        F.max("newest").alias("newest_update"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return null counts, distinct counts and string metrics for each column in a single scan."""
    unpivoted = df.select(*(_as_text(field) for field in df.schema)).unpivot(
        [], df.columns, "column_name", "value"
    )
    # Zero-count placeholders keep every column in the report when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]

    def restrict_to_strings(metric: Column) -> Column:
        return when(col("column_name").isin(string_cols), metric)

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            restrict_to_strings(total(when(trim(value) == "", count))).alias(
                "blank_count"
            ),
            restrict_to_strings(total(when(trim(value) != value, count))).alias(
                "padded_count"
            ),
            restrict_to_strings(F.max(length(value)).cast("bigint")).alias(
                "max_length"
            ),
            restrict_to_strings(most_frequent["value"]).alias("top_value"),
            restrict_to_strings(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def _as_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + 0.0  # Normalize -0.0 to 0.0 so they count as the same value.
    return value.cast("string").alias(field.name)
