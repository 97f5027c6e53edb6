"""A root directory for the tables and streaming checkpoints of related jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.runtime.folders import Folder
from changeflow.runtime.scratch import new_scratch_dir
from changeflow.schemas import build_schema
from changeflow.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """Stores tables at ``<root>/<name>`` and checkpoints at ``<root>/checkpoints/<name>``.

    ``elsewhere`` overrides any of these relative paths with a location outside the root.
    """

    spark: SparkSession
    root: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Workspace":
        """Return the workspace at ``root``, defaulting to a new shared scratch directory."""
        if not root:
            root = new_scratch_dir(spark, "run").path
            logger.info("storing tables in %s", root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Resolve a workspace-relative name to its full path."""
        return self.elsewhere.get(name, f"{self.root.rstrip('/')}/{name}")

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), schema, keys, order, partition_by)

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one commit."""
        names = sorted({*Folder(self.spark, self.root).names(), *self.elsewhere})
        return [name for name in names if self.table(name, build_schema()).history()]

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path(f"checkpoints/{name}")

    def seeded(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> Table:
        """Return the named table, creating it from ``df`` if it does not exist."""
        table = self.table(name, build_schema(df.schema), keys)
        if not table.exists():
            table.create(df)
        return table

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read back the stored rows."""
        table = self.table(name, build_schema(df.schema))
        table.overwrite(df)
        return table.read()
