"""Streaming job that updates the order tables and refreshes their exports after each batch."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, isnull, lit

from changeflow.functions.numbers import finite_or_null, total
from changeflow.jobs.bronze import apply_batch
from changeflow.jobs.silver import load_batches
from changeflow.operators.changes import LOG_POSITION
from changeflow.operators.keysets import distinct_count
from changeflow.operators.quality import newest_versions
from changeflow.operators.stacking import union_with_label
from changeflow.orders import CLEANSER
from changeflow.runtime.parallel import in_parallel
from changeflow.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from changeflow.sources.plain import TableExport
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, MaterializedView
from changeflow.streaming.ranges import ChangeLogJob

_QUALITY_METRICS_SCHEMA = build_schema(
    batch_id=LONG,
    layer=TEXT,
    row_count=LONG,
    null_ids=LONG,
    distinct_ids=LONG,
    invalid_rows=LONG,
    newest_update=TIME,
    total_amount=DOUBLE,
)


class PublishingJob(ChangeLogJob, MaterializedView):
    """Applies each change log batch, exports the tables and records each export's quality metrics.

    ``exports`` is keyed by layer: ``bronze``, ``silver`` and ``rejected``.
    """

    max_batches_per_range = 1

    def __init__(self, workspace: Workspace, exports: Mapping[str, TableExport]):
        self.copies = exports
        self.readings = workspace.table("published_readings", _QUALITY_METRICS_SCHEMA)
        tables = (export.table for export in exports.values())
        super().__init__(
            "publish", workspace.checkpoint("publish"), self.readings, *tables
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("ingested_at", current_timestamp())

    def apply(self, batch: MicroBatch) -> None:
        if self.readings.has_write(batch.tag):
            return
        bronze, silver, rejected = (
            self.copies[layer] for layer in ("bronze", "silver", "rejected")
        )
        run_parallel = partial(in_parallel, self.readings.spark)

        def publish_bronze() -> None:
            apply_batch(bronze.table, batch.rows, LOG_POSITION, batch.tag)
            bronze.refresh()

        def publish_silver_and_rejected() -> None:
            latest_versions = newest_versions(batch.rows, CLEANSER, LOG_POSITION)
            load_batches(
                silver.table, rejected.table, latest_versions, LOG_POSITION, batch.tag
            )
            run_parallel(silver.refresh, rejected.refresh)

        (batch_id,), *_ = run_parallel(
            batch.rows.select("batch_id").first,
            publish_bronze,
            publish_silver_and_rejected,
        )
        metrics_df = union_with_label(
            **{
                layer: _compute_quality_metrics(export.read())
                for layer, export in self.copies.items()
            }
        )
        self.readings.append(
            metrics_df.withColumn("batch_id", lit(batch_id)), batch.tag
        )

    def report(self) -> DataFrame:
        """Return the data quality metrics for each export after each batch."""
        return self.readings.read()


def _compute_quality_metrics(df: DataFrame) -> DataFrame:
    metrics_df = CLEANSER.standardize(df).agg(
        count("*").alias("row_count"),
        count_if(isnull("id")).alias("null_ids"),
        count(CLEANSER.reject_reason()).alias("invalid_rows"),
        F.max("updated_at").alias("newest_update"),
        total(finite_or_null(col("amount"))).alias("total_amount"),
    )
    return metrics_df.withColumn("distinct_ids", distinct_count(df, "id").scalar())
