"""Reconciliation between a table and its source, and across layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)

from changeflow.functions.hashes import row_hash
from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import floor_div, zero_if_null
from changeflow.functions.text import differing_fields
from changeflow.operators.changes import CREATE, DELETE, UPDATE
from changeflow.operators.quality import Cleanser
from changeflow.operators.stacking import union_with_label


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the changes from ``old`` to ``new``. Keys must be unique in both snapshots.

    Deletes contain the old row's values, and updates list their ``changed_columns``.
    """
    value_cols = [name for name in new.columns if name not in keys]
    joined = _pack_as_struct(old, keys, value_cols, "old").join(
        _pack_as_struct(new, keys, value_cols, "new"), list(keys), "full"
    )
    before, after = col("old"), col("new")
    op = when(before.isNull(), CREATE).when(after.isNull(), DELETE).otherwise(UPDATE)
    return joined.where(~before.eqNullSafe(after)).select(
        op.alias("op"),
        *keys,
        *(coalesce(after, before)[name].alias(name) for name in value_cols),
        when(op == UPDATE, differing_fields(before, after, value_cols)).alias(
            "changed_columns"
        ),
    )


def find_replica_mismatches(
    replica: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key with a mismatch between a replica and its source."""
    replica_by_key = (
        replica.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("replica_rows"), F.max(struct(*compare_cols)).alias("copy")
        )
    )
    replica_row = col("copy")
    source_row = col("original")
    finding = (
        when(replica_row.isNull(), "missing_in_replica")
        .when(source_row.isNull(), "missing_in_source")
        .when(col("replica_rows") > 1, "repeated_in_replica")
        .when(replica_row != source_row, "values_differ")
    )
    changed_cols = when(
        finding == "values_differ",
        differing_fields(replica_row, source_row, compare_cols),
    )
    return (
        replica_by_key.join(
            _pack_as_struct(source, keys, compare_cols, "original"), list(keys), "full"
        )
        .where(finding.isNotNull())
        .select(
            *keys,
            finding.alias("finding"),
            zero_if_null("replica_rows").alias("replica_rows"),
            changed_cols.alias("changed_columns"),
        )
    )


def compare_range_checksums(
    replica: DataFrame,
    source: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    keys_per_range: int,
) -> DataFrame:
    """Compare replica and source checksums for each range of an integer key.

    Each task sums its row hashes, so only partial sums are shuffled and no join is needed.
    ``same_keys`` indicates whether a range has the same keys with the same counts on both sides,
    and ``same_rows`` whether ``compare_cols`` also match.
    """
    columns = [key, *compare_cols]
    combined = union_with_label(
        "side", source=source.select(columns), replica=replica.select(columns)
    )
    in_source = col("side") == "source"

    def checksums_match(hash_cols: Sequence[str]) -> Column:
        digest = row_hash(hash_cols).cast("decimal(20,0)")
        return F.sum(when(in_source, digest).otherwise(-digest)) == 0

    return (
        combined.where(isnotnull(key))
        .groupBy(floor_div(col(key), keys_per_range).alias("range_no"))
        .agg(
            F.min(key).alias(f"min_{key}"),
            F.max(key).alias(f"max_{key}"),
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("replica_rows"),
            checksums_match([key]).alias("same_keys"),
            checksums_match(columns).alias("same_rows"),
        )
    )


def reconcile_layers(
    validated_bronze: DataFrame,
    silver: DataFrame,
    rejected: DataFrame,
    cleanser: Cleanser,
) -> DataFrame:
    """Check whether the cleansed tables reflect the latest raw row of each Bronze or Silver key."""
    keys = list(cleanser.keys)
    value_cols = [name for name in cleanser.schema.names if name not in keys]
    expected = validated_bronze.where(all_not_null(keys)).select(
        *keys,
        struct(*value_cols).alias("raw"),
        col("reject_reason").alias("bronze_reason"),
    )
    # Only reasons from the current rules can match. Filtering on them also bounds the set size.
    recorded_reasons = (
        rejected.where(
            col("reject_reason").isin([rule.reason for rule in cleanser.rules])
        )
        .groupBy(*keys)
        .agg(collect_set("reject_reason").alias("recorded"))
    )
    bronze_row = col("raw")
    silver_row = col("clean")
    reason = col("bronze_reason")
    finding = (
        when(bronze_row.isNull(), "orphan")
        .when(array_contains("recorded", reason), "rejected")
        .when(reason.isNotNull(), "reject_unrecorded")
        .when(silver_row.isNull(), "missing")
        .when(bronze_row == silver_row, "in_sync")
        .otherwise("stale")
    )
    return (
        expected.join(recorded_reasons, keys, "left")
        .join(_pack_as_struct(silver, keys, value_cols, "clean"), keys, "full")
        .select(
            *keys,
            finding.alias("finding"),
            reason,
            silver_row.isNotNull().alias("in_silver"),
        )
    )


def _pack_as_struct(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Pack ``value_cols`` into a struct, which is null after an outer join only if unmatched."""
    return df.select(*keys, struct(*value_cols).alias(output_col))
