"""Streaming jobs for change logs whose source-assigned batches must each be applied in full.

Such a log cannot be rate-limited by size at the source, so a trigger may deliver an arbitrarily
large backlog. The backlog is split into size-bounded ranges of complete batches, and each range
is committed separately.
"""

import json
import logging
import uuid
from abc import abstractmethod
from collections import deque
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.operators.changes import iter_batch_stats
from changeflow.runtime.folders import Folder
from changeflow.runtime.scratch import materialize, short_lived
from changeflow.runtime.settings import MAX_BATCH_BYTES
from changeflow.schemas import build_schema
from changeflow.sources.tables import Table
from changeflow.streaming.job import MicroBatch, StreamJob

# Estimated size of a log row, so that ranges can be sized from row counts alone.
BYTES_PER_ROW = 256
_MAX_RETAINED_PLANS = 100

logger = logging.getLogger(__name__)


@dataclass
class _TriggerPlan:
    """The batch ranges for one trigger, persisted up front so that a replay uses the same ones."""

    applied_before: int | None
    resent_rows: int = 0
    ranges: list[list[int]] = field(default_factory=list)

    @property
    def applied_after(self) -> int | None:
        return self.ranges[-1][1] if self.ranges else self.applied_before


class ChangeLogJob(StreamJob):
    """Applies each batch exactly once, in ascending ``batch_id`` order.

    Rows at or below the highest ``batch_id`` applied by an earlier trigger are not applied. They
    are quarantined in a table named after the job's first table, with a ``_resent`` suffix.
    """

    needs_whole_appends = True
    max_batches_per_range = 1000
    # Set to True if batch_id only groups rows within a trigger and may repeat in later triggers.
    batches_recur = False

    def __init__(self, name: str, checkpoint: str, *tables: Table):
        super().__init__(name, checkpoint, *tables)
        self._own_plans: deque[Folder] = deque()

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Write one range of complete batches."""

    def process(self, batch: MicroBatch) -> None:
        plan, df = self._plan(batch), batch.rows
        if plan.resent_rows:
            path = f"{self.tables[0].path}_resent"
            resent_table = Table(df.sparkSession, path, build_schema(df.schema))
            resent_table.append(
                df.where(col("batch_id") <= plan.applied_before), batch.tag
            )
            logger.warning(
                "%d rows of past batches are set aside in %s", plan.resent_rows, path
            )
        if len(plan.ranges) > 1:
            df = materialize(df, partition_by=["batch_id"])
        for part, (first_id, last_id) in enumerate(plan.ranges):
            with short_lived():
                range_df = df.where(col("batch_id").between(first_id, last_id))
                self.apply(replace(batch, rows=range_df, part=part))
            self.tidy_tables()

    def _plan(self, batch: MicroBatch) -> _TriggerPlan:
        plans_dir = Folder(batch.rows.sparkSession, self.checkpoint) / "ranges"

        def load_plan(batch_number: int) -> _TriggerPlan | None:
            file = plans_dir / str(batch_number)
            return (
                _TriggerPlan(**json.loads(file.read_bytes())) if file.exists() else None
            )

        if plan := load_plan(batch.number):
            return plan
        previous_plan = None if self.batches_recur else load_plan(batch.number - 1)
        plan = self._cut(batch.rows, previous_plan and previous_plan.applied_after)
        temp_file = plans_dir / f"_{uuid.uuid4().hex}"
        temp_file.write_bytes(json.dumps(asdict(plan)).encode())
        temp_file.rename_to(plans_dir / str(batch.number))
        self._own_plans.append(plans_dir / str(batch.number))
        if len(self._own_plans) > _MAX_RETAINED_PLANS:
            self._own_plans.popleft().remove()
        return plan

    def _cut(self, df: DataFrame, applied_before: int | None) -> _TriggerPlan:
        plan = _TriggerPlan(applied_before)
        max_rows = MAX_BATCH_BYTES.of(df.sparkSession) // BYTES_PER_ROW
        rows_left = batches_left = 0
        for batch_id, row_count in iter_batch_stats(df):
            if applied_before is not None and batch_id <= applied_before:
                plan.resent_rows += row_count
                continue
            if row_count > rows_left or not batches_left:
                plan.ranges.append([batch_id, batch_id])
                rows_left = max_rows
                batches_left = self.max_batches_per_range
            plan.ranges[-1][1] = batch_id
            rows_left = rows_left - row_count
            batches_left = batches_left - 1
        return plan
