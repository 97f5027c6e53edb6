"""Lifecycle funnel conversion and time to stage for weekly contact cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    date_sub,
    explode,
    lit,
    posexplode,
    sequence,
    timestamp_millis,
    weekday,
)

from changeflow.functions.numbers import zero_if_null
from changeflow.functions.times import SECONDS_PER_HOUR, utc_day
from changeflow.operators.contacts import (
    CREATION,
    PROPERTY_CHANGE,
    has_type,
    filter_valid_events,
)
from changeflow.operators.medians import median_by
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

# Values of the lifecyclestage property, in funnel order.
STAGES = ("lead", "qualified", "opportunity", "customer")

_LAST_MS_OF_YEAR_9999 = 253_402_300_799_999


def build_lifecycle_funnel(
    events: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return cohort size, conversions and median hours to convert per creation week and stage.

    Reaching a stage also counts as reaching all earlier stages. Only the earliest times are used,
    so duplicate events do not affect the result.
    """
    event_time = col("occurred_at")
    stage_names = lit(list(stages)).cast("array<string>")
    valid_events = filter_valid_events(events).where(
        event_time.between(0, _LAST_MS_OF_YEAR_9999)
    )
    creation_date = utc_day(timestamp_millis(F.min(event_time)))
    cohort_week = date_sub(creation_date, weekday(creation_date)).alias("cohort_week")
    creations_by_contact = valid_events.where(has_type(CREATION)).groupBy("object_id")
    contact_cohorts = materialize_with_stats(
        creations_by_contact.agg(F.min(event_time).alias("created_at"), cohort_week)
    )

    stage_changes = valid_events.where(
        has_type(PROPERTY_CHANGE) & (col("property_name") == "lifecyclestage")
    )
    stage_changes = stage_changes.where(
        array_contains(stage_names, col("property_value"))
    )
    reached_stage_no = array_position(stage_names, col("property_value")).cast("int")
    group_cols = ["cohort_week", "stage_no"]
    conversions = materialize(
        join_many_to_one(stage_changes, contact_cohorts, ["object_id"], "inner")
        .where(event_time >= col("created_at"))
        .withColumn("stage_no", explode(sequence(lit(1), reached_stage_no)))
        .groupBy(*group_cols, "object_id")
        .agg(
            (F.min(event_time - col("created_at")) / (1000 * SECONDS_PER_HOUR)).alias(
                "hours"
            )
        )
    )

    cohort_sizes = contact_cohorts.rows.groupBy("cohort_week").agg(
        count("*").alias("contacts")
    )
    return (
        cohort_sizes.select("*", posexplode(stage_names).alias("index", "stage"))
        .withColumn("stage_no", col("index") + 1)
        .join(conversions.groupBy(*group_cols).count(), group_cols, "left")
        .join(
            median_by(conversions, group_cols, "hours", "median_hours"),
            group_cols,
            "left",
        )
        .select(
            *group_cols,
            "stage",
            "contacts",
            zero_if_null("count").alias("reached"),
            "median_hours",
        )
    )
