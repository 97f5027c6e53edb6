"""Materialized views of contacts, updated incrementally from webhook events.

Late, out-of-order and duplicate events are handled without data loss. Spark's session windows and
stream-stream joins require a watermark and shuffle all of a contact's events to one task, so these
jobs store their state in tables and recompute only the rows that a micro-batch can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import ArrayType

from changeflow.functions.numbers import floor_div
from changeflow.functions.text import null_if_empty
from changeflow.functions.times import to_milliseconds
from changeflow.jobs.webhooks import find_new_events
from changeflow.operators import contacts
from changeflow.operators.contacts import (
    EVENT_ORDER,
    PROPERTY_KEYS,
    has_type,
    filter_valid_events,
)
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.timeline import Timeline, min_after
from changeflow.operators.webhooks import EVENT_IDENTITY_COLUMNS
from changeflow.runtime.scratch import cached
from changeflow.schemas import (
    BOOLEAN,
    LONG,
    TEXT,
    WEBHOOK_DELIVERY,
    select_fields,
    build_schema,
)
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, MaterializedView


class EventDeduplicator(MaterializedView):
    """Deduplicates events and quarantines deliveries with a null event id."""

    def __init__(self, workspace: Workspace):
        self.events = workspace.table("unique_events", WEBHOOK_DELIVERY)
        self.quarantine = workspace.table("unidentified_events", WEBHOOK_DELIVERY)
        super().__init__(
            "dedup", workspace.checkpoint("dedup"), self.events, self.quarantine
        )

    def process(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as deliveries:
            missing_id_df = deliveries.where(isnull("event_id"))
            self.quarantine.append(missing_id_df.hint("rebalance"), batch.tag)
            self.events.append(find_new_events(self.events, deliveries), batch.tag)

    def report(self) -> DataFrame:
        """Return the deduplicated events without delivery metadata."""
        return self.events.read().select(*EVENT_IDENTITY_COLUMNS)


class ContactProperties(MaterializedView):
    """Tracks the latest value of each contact property set since the contact's last deletion."""

    def __init__(self, workspace: Workspace):
        self.properties = workspace.table(
            "contact_properties",
            build_schema(
                object_id=LONG,
                property_name=TEXT,
                property_value=TEXT,
                occurred_at=LONG,
                event_id=LONG,
            ),
            PROPERTY_KEYS,
        )
        self.deletions = workspace.table(
            "contact_deletions",
            build_schema(object_id=LONG, deleted_at=LONG),
            keys=["object_id"],
            order=["deleted_at"],
        )
        checkpoint = workspace.checkpoint("contact_properties")
        super().__init__("properties", checkpoint, self.properties, self.deletions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_events(stream).where(
            has_type(contacts.PROPERTY_CHANGE, contacts.DELETION)
        )
        return events.select("subscription_type", *PROPERTY_KEYS, *EVENT_ORDER)

    def process(self, batch: MicroBatch) -> None:
        latest_events = get_max_row_per_group(
            batch.rows, ["subscription_type", *PROPERTY_KEYS], EVENT_ORDER
        )
        with cached(latest_events):
            self.deletions.merge(
                contacts.get_latest_deletions(latest_events), batch.tag
            )
            affected_ids = latest_events.select("object_id")
            existing_properties = self.properties.lookup(affected_ids)
            candidates = contacts.filter_property_changes(latest_events).unionByName(
                existing_properties
            )
            latest_properties = get_max_row_per_group(
                candidates, PROPERTY_KEYS, EVENT_ORDER
            ).join(self.deletions.lookup(affected_ids), "object_id", "left")
            is_deleted = ~contacts.is_after_deletion(col("occurred_at"))
            self.properties.merge(latest_properties, batch.tag, deleted=is_deleted)

    def report(self) -> DataFrame:
        """Return one row per contact and property."""
        return self.properties.read()


class ContactSessions(MaterializedView):
    """Groups each contact's events into sessions that end after ``max_gap`` of inactivity.

    New events are merged into stored session aggregates without re-aggregating earlier events, so
    the cost of extending a session is independent of its length. Each session stores the names of
    its edited properties, a set bounded by the number of contact fields.
    """

    _EDIT = ("object_id", "occurred_at", "event_id")

    def __init__(
        self, workspace: Workspace, max_gap: timedelta = timedelta(minutes=30)
    ):
        self.sessions = workspace.table(
            "edit_sessions",
            build_schema(
                object_id=LONG,
                first_occurred_at=LONG,
                last_occurred_at=LONG,
                event_count=LONG,
                property_names=ArrayType(TEXT),
            ),
            ["object_id", "first_occurred_at"],
        )
        self.counted = workspace.table(
            "counted_edits", select_fields(WEBHOOK_DELIVERY, self._EDIT)
        )
        checkpoint = workspace.checkpoint("edit_sessions")
        super().__init__("sessions", checkpoint, self.sessions, self.counted)
        self.gap_ms = to_milliseconds(max_gap)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).select(*self._EDIT, "property_name")

    def process(self, batch: MicroBatch) -> None:
        edits = batch.rows.groupBy(*self._EDIT).agg(
            collect_set("property_name").alias("names")
        )
        edit_key = struct(*self._EDIT)
        with cached(edits):
            counted_edits = self.counted.lookup(
                edits.select("object_id", "occurred_at")
            )
            flagged_edits = edits.join(
                counted_edits.select(edit_key.alias("known")),
                edit_key == col("known"),
                "left",
            )
            flagged_edits = flagged_edits.withColumn("is_new", isnull("known"))
            with cached(self._fragments(flagged_edits)) as partial_sessions:
                stored_sessions = self.sessions.lookup(
                    partial_sessions.select("object_id")
                )
                updates = self._join_up(
                    partial_sessions,
                    stored_sessions.where(self._within_reach(partial_sessions)),
                )
                self.sessions.merge(
                    updates, batch.tag, deleted=isnull("last_occurred_at")
                )
            self.counted.append(
                flagged_edits.where("is_new").hint("rebalance"), batch.tag
            )

    def report(self) -> DataFrame:
        """Return all sessions, including open ones, with a count of edited ``properties``."""
        property_count = array_size("property_names").cast("bigint")
        return (
            self.sessions.read()
            .withColumn("properties", property_count)
            .drop("property_names")
        )

    def _fragments(self, edits: DataFrame) -> DataFrame:
        """Pre-aggregate edits into gap-sized time buckets, each belonging to a single session."""
        bucket = floor_div(col("occurred_at"), self.gap_ms + 1)
        exploded_df = edits.select(
            "*", posexplode_outer("names").alias("index", "name")
        )
        return exploded_df.groupBy("object_id", bucket.alias("slot")).agg(
            F.min("occurred_at").alias("first_occurred_at"),
            F.max("occurred_at").alias("last_occurred_at"),
            count_if(col("is_new") & (coalesce("index", lit(0)) == 0)).alias(
                "event_count"
            ),
            collect_set("name").alias("property_names"),
        )

    def _within_reach(self, partial_sessions: DataFrame) -> Column:
        """Build a predicate for stored sessions within ``max_gap`` of the batch's time range."""
        start, end = partial_sessions.agg(
            F.min("first_occurred_at"), F.max("last_occurred_at")
        ).first()
        too_early = try_subtract(lit(start), "last_occurred_at") > self.gap_ms
        too_late = try_subtract("first_occurred_at", lit(end)) > self.gap_ms
        return ~(too_early | too_late).eqNullSafe(True)

    def _join_up(
        self, partial_sessions: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Merge partial and stored sessions into upserts, plus tombstones for superseded sessions.

        Skew is limited because each contact has at most two rows per time bucket here.
        """
        first_at = col("first_occurred_at")
        last_at = col("last_occurred_at")
        is_stored = isnull("slot")
        property_names = array_distinct(flatten(collect_set("property_names")))
        window = Window.partitionBy("object_id").orderBy(first_at)
        max_previous_end = F.max(last_at).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = (
            try_subtract(first_at, max_previous_end) <= self.gap_ms
        ).eqNullSafe(True)
        merged_sessions = (
            partial_sessions.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("opens_at", when(~is_same_session, first_at))
            .withColumn("start", F.max("opens_at").over(window))
            .groupBy("object_id", "start")
            .agg(
                F.max(last_at).alias("last_occurred_at"),
                F.sum("event_count").alias("event_count"),
                property_names.alias("property_names"),
                collect_set(when(is_stored, first_at).otherwise(col("start"))).alias(
                    "starts"
                ),
                bool_and(is_stored).alias("unchanged"),
            )
        )
        return (
            merged_sessions.where(~col("unchanged"))
            .withColumn("first_occurred_at", explode("starts"))
            .withColumn("last_occurred_at", when(first_at == col("start"), last_at))
        )


class CreationFollowups(MaterializedView):
    """Matches each contact creation to the first email address set at most ``within`` after it."""

    def __init__(self, workspace: Workspace, within: timedelta = timedelta(hours=1)):
        self.followups = workspace.table(
            "creation_followups",
            build_schema(object_id=LONG, created_at=LONG, email=TEXT, delay_ms=LONG),
            ["object_id", "created_at"],
        )
        self.moments = workspace.table(
            "followup_moments",
            build_schema(
                object_id=LONG, slot=LONG, occurred_at=LONG, created=BOOLEAN, email=TEXT
            ),
        )
        checkpoint = workspace.checkpoint("creation_followups")
        super().__init__("followups", checkpoint, self.followups, self.moments)
        self.within_ms = to_milliseconds(within)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_email_change = has_type(contacts.PROPERTY_CHANGE) & (
            col("property_name") == "email"
        )
        events = filter_valid_events(stream).select(
            "object_id",
            floor_div(col("occurred_at"), self.within_ms + 1).alias("slot"),
            "occurred_at",
            has_type(contacts.CREATION).alias("created"),
            when(is_email_change, null_if_empty(col("property_value"))).alias("email"),
        )
        return events.where(col("created") | isnotnull("email"))

    def process(self, batch: MicroBatch) -> None:
        with cached(self._one_per_moment(batch.rows)) as batch_events:

            def get_buckets(*offsets: int) -> DataFrame:
                bucket = explode(array(*(col("slot") + offset for offset in offsets)))
                return batch_events.select("object_id", bucket.alias("slot")).distinct()

            # An email change can match creations in its own time bucket or the previous one.
            # Recomputing those matches also requires the email changes in the next bucket.
            nearby_events = batch_events.unionByName(
                self.moments.lookup(get_buckets(-1, 0, 1))
            )
            updates = self._pair(nearby_events).join(
                get_buckets(-1, 0), ["object_id", "slot"], "left_semi"
            )
            self.followups.merge(updates, batch.tag)
            self.moments.append(batch_events.hint("rebalance"), batch.tag)

    def report(self) -> DataFrame:
        """Return all contact creations, including those with no matching email address."""
        return self.followups.read()

    def _pair(self, events: DataFrame) -> DataFrame:
        """Match each creation to the contact's next email change, if within the time limit."""
        event_time = col("occurred_at")
        email_change = when(isnotnull("email"), struct(event_time, "email"))
        timeline = Timeline.of(
            self._one_per_moment(events),
            ["object_id"],
            ["occurred_at"],
            sized_by=events,
        ).measure(later=min_after(email_change))
        first_change = coalesce(email_change, "later")
        delay_ms = try_subtract(first_change["occurred_at"], event_time)
        return timeline.rows.where("created").select(
            "object_id",
            "slot",
            event_time.alias("created_at"),
            when(delay_ms <= self.within_ms, first_change["email"]).alias("email"),
            when(delay_ms <= self.within_ms, delay_ms).alias("delay_ms"),
        )

    @staticmethod
    def _one_per_moment(events: DataFrame) -> DataFrame:
        return events.groupBy("object_id", "slot", "occurred_at").agg(
            bool_or("created").alias("created"), F.min("email").alias("email")
        )
