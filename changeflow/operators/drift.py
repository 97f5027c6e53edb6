"""Detect distribution drift between each batch and the batches before it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    ln,
    struct,
    when,
)

# Conventional population stability index (PSI) threshold for a shift worth investigating.
DRIFT_THRESHOLD = 0.1
# Additive smoothing for bin counts, so that empty bins have a non-zero proportion.
_SMOOTHING = 0.5
_OTHER_BIN = "other"


@dataclass(frozen=True)
class Feature:
    """A binned feature with one bin per entry in ``labels`` and a catch-all bin."""

    label: Column
    labels: Sequence[str]

    @classmethod
    def banded(cls, value: Column, upper_bounds: Sequence[float]) -> "Feature":
        """Bin ``value`` by inclusive ``upper_bounds``, which must be in ascending order."""
        labels = [f"up to {bound}" for bound in upper_bounds]
        bin_exprs = (
            when(value <= bound, label) for bound, label in zip(upper_bounds, labels)
        )
        return cls(coalesce(*bin_exprs), labels)

    def counts(self) -> dict[str, Column]:
        """Return a row count aggregate for each bin, keyed by label."""
        other_count = F.count("*") - count_if(self.label.isin(*self.labels))
        return {label: count_if(self.label == label) for label in self.labels} | {
            _OTHER_BIN: other_count
        }


def compute_batch_drift(
    df: DataFrame, features: Mapping[str, Feature], threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute the PSI of each feature per ``batch_id`` against all earlier batches combined.

    ``stability_index`` is 0 for identical distributions and grows as they diverge. ``rising_bin``
    is the bin whose proportion increased most. The first batch has no baseline and is omitted.
    """
    bin_structs = [
        struct(lit(name).alias("feature"), lit(label).alias("bin"), count.alias("now"))
        for name, feature in features.items()
        for label, count in feature.counts().items()
    ]
    # After this aggregation, the windows only process one row per batch and bin.
    bin_counts = df.groupBy("batch_id").agg(array(*bin_structs).alias("cells"))
    bin_window = Window.partitionBy("feature", "bin").orderBy("batch_id")
    batch_window = Window.partitionBy("batch_id", "feature")

    def compute_proportion(count_col: str) -> Column:
        return (col(count_col) + _SMOOTHING) / F.sum(col(count_col) + _SMOOTHING).over(
            batch_window
        )

    max_gain_bin = F.min(struct((-col("gain")).alias("loss"), "bin"))["bin"]
    return (
        bin_counts.select("batch_id", inline("cells"))
        .withColumn("earlier", F.sum("now").over(bin_window) - col("now"))
        .withColumn("gain", compute_proportion("now") - compute_proportion("earlier"))
        .withColumn("ratio", compute_proportion("now") / compute_proportion("earlier"))
        .groupBy("batch_id", "feature")
        .agg(
            F.sum("now").alias("batch_rows"),
            F.sum("earlier").alias("earlier_rows"),
            F.sum(col("gain") * ln("ratio")).alias("stability_index"),
            max_gain_bin.alias("rising_bin"),
        )
        .where(col("earlier_rows") > 0)
        .withColumn("drifted", col("stability_index") >= threshold)
    )
