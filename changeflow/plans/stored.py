"""Working copies of the stored order tables, so that queries never modify their inputs."""

from functools import partial

from changeflow import orders
from changeflow.runtime.parallel import in_parallel
from changeflow.sources.datasets import read
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace

ORDER_TABLE_KEYS = {
    "bronze_orders": orders.KEYS,
    "silver_orders": orders.KEYS,
    "rejected_orders": (),
}


def working_copy(workspace: Workspace, data_dir: str, name: str) -> Table:
    """Return the named workspace table, seeding it from the input table if it does not exist."""
    return workspace.seeded(
        name, read(workspace.spark, data_dir, name), ORDER_TABLE_KEYS[name]
    )


def copy_silver_and_rejected(workspace: Workspace, data_dir: str) -> list[Table]:
    """Return working copies of the Silver and rejected tables, seeding them in parallel."""
    table_names = ("silver_orders", "rejected_orders")
    copy_tasks = [
        partial(working_copy, workspace, data_dir, name) for name in table_names
    ]
    return in_parallel(workspace.spark, *copy_tasks)
