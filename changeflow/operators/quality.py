"""Data quality: standardization, deduplication and validation against ordered rules."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampType

from changeflow.functions.numbers import total
from changeflow.functions.times import parse_instant
from changeflow.operators.changes import (
    DELETE,
    filter_applicable_changes,
    is_delete,
    is_upsert,
    get_net_changes,
    dedup_key_columns,
)
from changeflow.operators.keyed import get_max_row_per_group, get_latest_per_key
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats


@dataclass(frozen=True)
class Rule:
    """A row is rejected for ``reason`` if the SQL condition ``fails_when`` is true. Null passes."""

    reason: str
    fails_when: str

    def fails(self) -> Column:
        """Return a non-null predicate that is true for rows violating this rule."""
        return expr(f"({self.fails_when}) IS TRUE")


@dataclass(frozen=True)
class Cleanser:
    """Standardizes, deduplicates and validates the rows of a table.

    ``schema`` defines the target types and ``trimmed`` lists the string columns to trim.
    Among rows with the same ``keys``, the one with the highest ``version`` is the latest.
    ``rules`` are evaluated in order on the standardized values.
    """

    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    rules: Sequence[Rule]
    trimmed: Sequence[str] = ()

    def standardize(self, df: DataFrame) -> DataFrame:
        """Cast to the target types and trim. Values that cannot be cast become null."""
        input_schema = df.schema
        columns = {}
        for field in self.schema:
            value = col(field.name)
            input_type = input_schema[field.name].dataType
            if isinstance(input_type, StringType) and isinstance(
                field.dataType, TimestampType
            ):
                value = parse_instant(value)
            elif input_type != field.dataType:
                value = value.try_cast(field.dataType)
            columns[field.name] = trim(value) if field.name in self.trimmed else value
        return df.withColumns(columns)

    def deduplicate(self, df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
        """Keep the latest row for each key, plus all rows with a null key."""
        return get_latest_per_key(df, self.keys, [*self.version, *tie_breakers])

    def reject_reason(self) -> Column:
        """Return the reason for the first rule a standardized row fails, or null if it is valid."""
        failures = [when(rule.fails(), rule.reason) for rule in self.rules]
        return coalesce(*failures, lit(None).cast("string"))

    def judge(self, df: DataFrame) -> DataFrame:
        """Validate standardized rows, adding a ``reject_reason`` column."""
        return df.withColumn("reject_reason", self.reject_reason())


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reject_reason`` column."""
    return validated_df.where(col("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reject_reason``."""
    return validated_df.where(col("reject_reason").isNotNull())


def newest_versions(
    changes: DataFrame, cleanser: Cleanser, position: Sequence[str]
) -> DataFrame:
    """Reduce each batch to its net changes for a cleansed table, ordering upserts by row version.

    Keep the last delete and the latest subsequent upsert for each ``batch_id`` and key. Validation
    runs after deduplication, so an invalid latest version supersedes a valid older one.
    """
    group_keys = ["batch_id", *cleanser.keys]
    applicable = filter_applicable_changes(cleanser.standardize(changes), cleanser.keys)
    log_position = struct(*position)
    deleted_at = col("_deleted_at")
    last_deletes = materialize_with_stats(
        applicable.where(is_delete())
        .groupBy(*group_keys)
        .agg(F.max(log_position).alias("_deleted_at"))
    )
    active_upserts = (
        join_many_to_one(applicable.where(is_upsert()), last_deletes, group_keys)
        .where(isnull(deleted_at) | (log_position > deleted_at))
        .drop("_deleted_at")
    )
    latest_upserts = get_max_row_per_group(
        active_upserts,
        ["batch_id", *dedup_key_columns(cleanser.keys, position)],
        [*cleanser.version, *position],
    )
    deletes = last_deletes.rows.select(
        *group_keys, "_deleted_at.*", lit(DELETE).alias("op")
    )
    return cleanser.judge(latest_upserts).unionByName(deletes, allowMissingColumns=True)


def last_versions(
    changes: DataFrame, cleanser: Cleanser, position: Sequence[str]
) -> DataFrame:
    """Keep the last change per batch and key, matching the raw table, and validate the upserts."""
    net_changes = get_net_changes(changes, cleanser.keys, position, per=["batch_id"])
    reason = when(is_upsert(), cleanser.reject_reason())
    return cleanser.standardize(net_changes).withColumn("reject_reason", reason)


def get_latest_with_version_counts(
    df: DataFrame, keys: Sequence[str], version: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Return the latest row per ``batch_id`` and key, with a count of distinct ``versions``."""
    order_by = [*version, *position]
    struct_cols = [*order_by, *(name for name in df.columns if name not in order_by)]
    return (
        df.distinct()
        .groupBy("batch_id", *dedup_key_columns(keys, position))
        .agg(F.max(struct(*struct_cols)).alias("newest"), count("*").alias("versions"))
        .select(*(col("newest")[name].alias(name) for name in df.columns), "versions")
    )


def count_validation_results(validated_changes: DataFrame) -> DataFrame:
    """Count the valid and rejected upserts in each batch."""
    return validated_changes.groupBy("batch_id").agg(
        count_if(is_upsert() & col("reject_reason").isNull()).alias("valid_rows"),
        count("reject_reason").alias("rejected_rows"),
    )


def count_batch_outcomes(
    changes: DataFrame, cleanser: Cleanser, position: Sequence[str]
) -> DataFrame:
    """Break down each batch's upserts into superseded, valid and rejected counts."""
    input_counts = changes.groupBy("batch_id").agg(
        count_distinct(*(when(is_upsert(), col(name)) for name in position)).alias(
            "rows"
        )
    )
    validation_counts = count_validation_results(
        newest_versions(changes, cleanser, position)
    )
    num_input = total("rows")
    num_valid = total("valid_rows")
    num_rejected = total("rejected_rows")
    return (
        input_counts.unionByName(validation_counts, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            num_input.alias("input_rows"),
            (num_input - num_valid - num_rejected).alias("superseded_rows"),
            num_valid.alias("valid_rows"),
            num_rejected.alias("rejected_rows"),
        )
    )


def count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], per: Sequence[str]
) -> DataFrame:
    """Count failures per group and rule: in total, as a row's first, and as a row's only one."""
    flags = [f"_fails_{index}" for index in range(len(rules))]
    pattern_counts = df.groupBy(
        *per, *(r.fails().alias(f) for r, f in zip(rules, flags))
    ).count()
    failures = array(*flags)
    outcomes = pattern_counts.select(
        *per,
        "count",
        array_position(failures, True).alias("first_failure"),
        size(array_remove(failures, False)).alias("failure_count"),
        posexplode(failures).alias("index", "fails"),
    )
    rule_no = col("index") + 1
    fails = col("fails")
    reason = get(lit([rule.reason for rule in rules]), "index")

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        outcomes.groupBy(*per, rule_no.alias("rule_no"), reason.alias("reject_reason"))
        .agg(
            F.sum("count").alias("checked"),
            count_where(fails).alias("failed"),
            count_where(col("first_failure") == rule_no).alias("failed_first"),
            count_where(fails & (col("failure_count") == 1)).alias("failed_only"),
        )
        .withColumn("failure_rate", col("failed") / col("checked"))
    )


def compute_rule_impact(
    df: DataFrame, cleanser: Cleanser, proposed_rules: Sequence[Rule]
) -> DataFrame:
    """Count standardized rows by validation result under the current rules and ``proposed_rules``.

    ``effect`` is ``unchanged``, ``newly_rejected``, ``newly_valid`` or ``other_reason``.
    """
    current_reason = col("current_reason")
    proposed_reason = col("proposed_reason")
    effect = (
        when(current_reason.eqNullSafe(proposed_reason), "unchanged")
        .when(current_reason.isNull(), "newly_rejected")
        .when(proposed_reason.isNull(), "newly_valid")
        .otherwise("other_reason")
    )
    example_keys = [F.min(key).alias(f"lowest_{key}") for key in cleanser.keys]
    return (
        df.groupBy(
            cleanser.reject_reason().alias("current_reason"),
            replace(cleanser, rules=proposed_rules)
            .reject_reason()
            .alias("proposed_reason"),
        )
        .agg(count("*").alias("row_count"), *example_keys)
        .withColumn("effect", effect)
    )
