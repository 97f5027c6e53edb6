"""Queries for contact state, history, identity resolution and activity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.jobs.webhooks import erase_contacts
from changeflow.operators import contacts, funnel, identity
from changeflow.operators.webhooks import explode_requests
from changeflow.sources.datasets import read, read_stream, read_topic, stream_topic
from changeflow.sources.workspace import Workspace
from changeflow.streaming.contact_views import (
    ContactProperties,
    CreationFollowups,
    ContactSessions,
)


def contact_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate events into one row per non-deleted contact, with a column per property.

    Events are ordered by event time, not arrival time. A deletion clears all earlier state, and a
    later event recreates the contact. Writes and returns ``contacts``.
    """
    state = contacts.build_current_state(read(spark, data_dir, "bronze_webhooks"))
    return Workspace.at(spark, output).publish("contacts", state)


def contact_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical value of a contact property with its validity interval.

    Timestamps are epoch milliseconds. ``is_revert`` flags a change back to the prior value
    (A -> B -> A), which often indicates two systems overwriting each other.
    """
    return contacts.build_property_history(read(spark, data_dir, "bronze_webhooks"))


def contact_lifecycle_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stages: Sequence[str] = funnel.STAGES,
) -> DataFrame:
    """Report how many contacts in each weekly cohort reach each lifecycle stage, and how quickly.

    ``median_hours`` is measured from creation to the first transition to that stage or a later
    one. A stage still counts as reached if the contact later regresses or is deleted. Writes and
    returns ``contact_funnel``.
    """
    report = funnel.build_lifecycle_funnel(
        read(spark, data_dir, "bronze_webhooks"), stages
    )
    return Workspace.at(spark, output).publish("contact_funnel", report)


def contact_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase the personal data of deleted contacts from the stored events, keeping the rows.

    Deletions still pending in the topic are included. Values set after a contact's deletion are
    retained. Rewrites ``bronze_webhooks`` and returns its main columns with an ``erased`` flag.
    """
    pending_events = explode_requests(read_topic(spark, data_dir, "webhook_messages"))
    workspace = Workspace.at(spark, output)
    events_table = workspace.seeded(
        "bronze_webhooks", read(spark, data_dir, "bronze_webhooks")
    )
    latest_deletions = contacts.get_latest_deletions(
        events_table.read().unionByName(pending_events)
    )
    deletions = erase_contacts(workspace, latest_deletions)
    return contacts.erase_deleted(events_table.read(), deletions).select(
        *("event_id", "object_id", "occurred_at", "subscription_type"),
        *("property_name", "property_value", "received_at", "erased"),
    )


def contact_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contacts to orders on full name, the only field the two feeds share.

    Returns the order count and total for each non-deleted contact, matching case-insensitively.
    ``namesakes`` is the number of contacts with that name and shows how ambiguous the match is.
    """
    events = read(spark, data_dir, "bronze_webhooks")
    contact_names = contacts.build_current_state(events, ("firstname", "lastname"))
    return contacts.match_orders(contact_names, read(spark, data_dir, "source_orders"))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts linked directly or transitively by shared emails or phone numbers.

    Matching uses all current and historical identifiers within an account. Returns each contact's
    ``cluster_id`` (the lowest contact id in the cluster) and ``cluster_size``.
    """
    return identity.build_identity_clusters(read(spark, data_dir, "bronze_webhooks"))


def contact_golden_records(
    spark: SparkSession, data_dir: str, output: str | None = None, max_holders: int = 5
) -> DataFrame:
    """Merge each group of duplicate, non-deleted contacts into a golden record.

    Contacts are matched on their current email or phone, ignoring values shared by more than
    ``max_holders`` contacts. Writes the records to ``golden_contacts`` and the contact-to-record
    mapping to ``golden_ids``, and returns the records.
    """
    workspace = Workspace.at(spark, output)
    state = contacts.build_current_state(
        read(spark, data_dir, "bronze_webhooks"), identity.GOLDEN_FIELDS
    )
    members = identity.assign_golden_ids(state, max_holders)
    workspace.publish("golden_ids", members.select("object_id", "golden_id"))
    return workspace.publish("golden_contacts", identity.build_golden_records(members))


def stream_contact_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each contact's latest property values from a stream of out-of-order requests.

    A late event neither overwrites a newer value nor restores a deleted contact. Writes and
    returns ``contact_properties``, with one row per contact and property.
    """
    job = ContactProperties(Workspace.at(spark, output))
    job.drain(explode_requests(stream_topic(spark, data_dir, "webhook_messages")))
    return job.report()


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each contact's event stream, ending a session after ``max_gap`` of inactivity.

    Retries are deduplicated, and a late event may merge two sessions. Writes ``edit_sessions`` and
    returns each session's time range, event count and property count.
    """
    job = ContactSessions(Workspace.at(spark, output), max_gap)
    job.drain(read_stream(spark, data_dir, "bronze_webhooks"))
    return job.report()


def stream_creation_followup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each streamed contact creation to the first email address set shortly afterwards.

    The events may arrive in either order. ``email`` is null if no address was set during the
    ``within`` interval. Writes and returns ``creation_followups``.
    """
    job = CreationFollowups(Workspace.at(spark, output), within)
    job.drain(read_stream(spark, data_dir, "bronze_webhooks"))
    return job.report()
