"""Suggest replacements for invalid status values based on past corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, struct, try_divide, when

from changeflow import orders
from changeflow.functions.numbers import total
from changeflow.operators.changes import (
    LOG_POSITION,
    UPDATE,
    has_op,
    is_upsert,
    filter_keyed_changes,
)
from changeflow.operators.timeline import Timeline, following


def learn_repairs(log: DataFrame) -> DataFrame:
    """Map each invalid status to the valid one that most often replaced it in the next update."""
    is_valid = col("status").isin(*orders.STATUSES)
    changes = filter_keyed_changes(log, orders.KEYS).selectExpr(
        "id", "seq", "op", "trim(status) AS status"
    )
    history = Timeline.with_copies(changes, orders.KEYS, LOG_POSITION).measure(
        next=following(
            "seq", when(has_op(UPDATE) & is_valid, col("status")).alias("fix")
        )
    )
    is_last_occurrence = ~equal_null("seq", "next.seq")
    fix_counts = (
        history.rows.where(is_last_occurrence & is_upsert() & ~is_valid)
        .groupBy(col("status").alias("bad_status"), col("next.fix").alias("fix"))
        .count()
    )
    has_fix = isnotnull("fix")
    corrections = total(when(has_fix, col("count")))
    top_fix = F.min(when(has_fix, struct((-col("count")).alias("rarity"), "fix")))
    return fix_counts.groupBy("bad_status").agg(
        F.sum("count").alias("occurrences"),
        corrections.alias("corrections"),
        top_fix["fix"].alias("suggested_status"),
        try_divide(-top_fix["rarity"], corrections).alias("confidence"),
    )
