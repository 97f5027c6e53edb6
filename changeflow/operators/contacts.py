"""Build contact state and history from webhook events, ordered by event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    struct,
    trim,
    when,
)

from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import zero_if_null
from changeflow.functions.text import folded, null_if_empty
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.skew import join_many_to_one
from changeflow.operators.timeline import Timeline, following, previous
from changeflow.runtime.scratch import materialize, materialize_with_stats
from changeflow.runtime.sizes import Sized

# The subscription types of contact events.
CREATION = "contact.creation"
PROPERTY_CHANGE = "contact.propertyChange"
DELETION = "contact.deletion"

PROFILE_PROPERTIES = (
    "email",
    "firstname",
    "lastname",
    "phone",
    "company",
    "lifecyclestage",
)
PROPERTY_KEYS = ("object_id", "property_name")
# Sort key that orders a property's changes from earliest to latest.
EVENT_ORDER = ("occurred_at", "event_id", "property_value")


def has_type(*types: str) -> Column:
    """Return whether the event has one of the given subscription types."""
    return col("subscription_type").isin(*types)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null contact ID and event time."""
    return events.where(all_not_null(["object_id", "occurred_at"]))


def filter_property_changes(events: DataFrame) -> DataFrame:
    """Return valid property change events with a non-null property name."""
    changes = filter_valid_events(events).where(
        has_type(PROPERTY_CHANGE) & all_not_null(PROPERTY_KEYS)
    )
    return changes.select(*PROPERTY_KEYS, *EVENT_ORDER)


def get_latest_deletions(events: DataFrame) -> DataFrame:
    """Return the latest deletion time of each deleted contact as ``deleted_at``."""
    deletions = filter_valid_events(events).where(has_type(DELETION))
    return deletions.groupBy("object_id").agg(F.max("occurred_at").alias("deleted_at"))


def build_current_state(
    events: DataFrame, properties: Sequence[str] = PROFILE_PROPERTIES
) -> DataFrame:
    """Return one row per live contact, with a column for the latest value of each property.

    A deletion discards all earlier values. If a property's latest change precedes the deletion,
    so do all its other changes, so a single aggregation is enough.
    """
    property_name = col("property_name")
    event_time = col("occurred_at")
    change = when(
        has_type(PROPERTY_CHANGE) & property_name.isin(*properties),
        struct(*EVENT_ORDER),
    )
    latest = (
        filter_valid_events(events)
        .select(
            "object_id",
            "subscription_type",
            property_name,
            event_time,
            change.alias("change"),
        )
        .groupBy("object_id")
        .agg(
            F.max(when(has_type(DELETION), event_time)).alias("deleted_at"),
            F.max(when(has_type(CREATION, PROPERTY_CHANGE), event_time)).alias(
                "last_occurred_at"
            ),
            *(
                F.max(when(property_name == prop, col("change"))).alias(prop)
                for prop in properties
            ),
        )
    )

    def get_current_value(prop: str) -> Column:
        latest_change = latest[prop]
        return when(
            is_after_deletion(latest_change["occurred_at"]),
            latest_change["property_value"],
        ).alias(prop)

    live_contacts = latest.where(is_after_deletion(col("last_occurred_at")))
    return live_contacts.select(
        "object_id", *map(get_current_value, properties), "last_occurred_at"
    )


def is_after_deletion(event_time: Column) -> Column:
    """Return whether ``event_time`` is non-null and later than the row's ``deleted_at``, if any."""
    return event_time.isNotNull() & coalesce(event_time > col("deleted_at"), lit(True))


def build_property_history(events: DataFrame) -> DataFrame:
    """Return every version of each contact property with its validity interval."""
    changes = filter_property_changes(events)
    deduplicated = get_max_row_per_group(
        changes, [*PROPERTY_KEYS, "occurred_at"], EVENT_ORDER
    )
    # Wrap the value in a struct to distinguish a null value from a missing row.
    value = struct("property_value")
    versions = (
        Timeline.of(deduplicated, PROPERTY_KEYS, ["occurred_at"], sized_by=changes)
        .measure(replaced=previous("property_value"))
        .where(~value.eqNullSafe(col("replaced")))
        .measure(next=following("occurred_at"), prior=previous("replaced"))
    )
    return versions.rows.select(
        *PROPERTY_KEYS,
        col("occurred_at").alias("valid_from"),
        col("next.occurred_at").alias("valid_to"),
        "property_value",
        value.eqNullSafe(col("prior.replaced")).alias("is_revert"),
    )


def erase_deleted(events: DataFrame, deletions: Sized) -> DataFrame:
    """Null out property values up to each contact's deletion and flag those rows as ``erased``."""
    is_erased = col("deleted_at").isNotNull() & ~is_after_deletion(col("occurred_at"))
    return (
        join_many_to_one(events, deletions, ["object_id"])
        .withColumns(
            {
                "erased": is_erased,
                "property_value": when(~is_erased, col("property_value")),
            }
        )
        .select(*events.columns, "erased")
    )


def match_orders(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order totals for each contact's full name and the number of contacts sharing it.

    Both sides are aggregated by name before the join, so common names cannot cause fan-out.
    """
    first_name, last_name = (
        null_if_empty(trim(col_name)) for col_name in ("firstname", "lastname")
    )
    contact_names = materialize(
        contacts.select(
            "object_id",
            lower(concat(first_name, lit(" "), last_name)).alias("match_name"),
        )
    )
    normalized_orders = orders.select(
        folded(col("customer_name")).alias("match_name"), "amount"
    )
    totals_by_name = materialize_with_stats(
        contact_names.unionByName(normalized_orders, allowMissingColumns=True)
        .groupBy("match_name")
        .agg(
            count("object_id").alias("namesakes"),
            count_if(col("object_id").isNull()).alias("order_count"),
            F.sum("amount").alias("total_amount"),
        )
        .where(col("namesakes") > 0)
    )
    metrics = [
        zero_if_null(name).alias(name)
        for name in ("namesakes", "order_count", "total_amount")
    ]
    return join_many_to_one(contact_names, totals_by_name, ["match_name"]).select(
        "object_id", "match_name", *metrics
    )
