"""Table definitions and default workspace locations for the order and webhook pipelines."""

from dataclasses import dataclass

from changeflow import orders, schemas
from changeflow.operators.changes import MESSAGE_POSITION
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace

# Merges look up rows by id, while rejected records are mostly queried by time.
CLUSTER_COLUMNS = {
    "bronze_orders": "id",
    "silver_orders": "id",
    "rejected_orders": "ingested_at",
}


@dataclass(frozen=True)
class OrderTables:
    """Tables used by the order pipeline.

    ``bronze`` holds the raw current state, with each row's source partition and offset.
    ``changes`` is the Bronze change feed for downstream jobs. ``silver`` holds valid orders, and
    ``rejected`` holds the full history of rejected records.
    """

    bronze: Table
    changes: Table
    silver: Table
    rejected: Table

    @classmethod
    def within(cls, workspace: Workspace) -> "OrderTables":
        """Return the workspace's order tables, which may not exist yet."""
        table = workspace.table
        return cls(
            bronze=table(
                "bronze_orders", schemas.BRONZE_ORDER, orders.KEYS, MESSAGE_POSITION
            ),
            changes=table("bronze_changes", schemas.BRONZE_CHANGE),
            silver=table("silver_orders", schemas.SILVER_ORDER, orders.KEYS),
            rejected=table("rejected_orders", schemas.REJECTED_ORDER),
        )

    def layouts(self) -> list[tuple[Table, str]]:
        """Return the Bronze, Silver and rejected tables, each with its clustering column."""
        return list(
            zip((self.bronze, self.silver, self.rejected), CLUSTER_COLUMNS.values())
        )


@dataclass(frozen=True)
class WebhookTables:
    """Tables used by the webhook pipeline.

    ``raw`` and ``silver`` are append-only, with one row per event delivery. ``erasures`` tracks
    contacts whose values were erased, so that later deliveries cannot restore them.
    """

    raw: Table
    silver: Table
    erasures: Table

    @classmethod
    def within(cls, workspace: Workspace) -> "WebhookTables":
        """Return the workspace's webhook tables, which may not exist yet."""
        return cls(
            raw=workspace.table("bronze_webhooks", schemas.WEBHOOK_DELIVERY),
            silver=workspace.table("silver_webhooks", schemas.SILVER_EVENT),
            erasures=workspace.table(
                "erasures", schemas.ERASURE, ["object_id"], ["deleted_at"]
            ),
        )
