"""Size-limited training samples and the optimizer shared by the neural networks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from changeflow.llm.common.ordering import hash_to_fraction
from changeflow.llm.common.tasks import sanitize_text

MAX_LABELS = 1000

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a classifier's training sample: texts per label and total bytes."""

    texts_per_label: int
    total_bytes: int


def sample_texts(
    df: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[list[str], list]:
    """Return a stratified sample of distinct, untruncated texts and their labels.

    Sampling is hash-based, so it does not depend on partitioning. Each label gets an equal byte
    quota. Rows without a label or text are excluded, as are texts larger than a tenth of the quota.
    """
    labeled_df = df.select(col(label_col).alias("label"), sanitize_text("text"))
    labeled_df = labeled_df.where(isnotnull("label") & (col("text") != "")).withColumns(
        {"draw": hash_to_fraction(xxhash64("text")), "size": octet_length("text")}
    )
    counts = (
        labeled_df.groupBy("label")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values")
    if not counts:
        return [], []

    # Downsample to just above the target, so that applying the exact limits below sorts few rows.
    rates = {label: 1.25 * limits.texts_per_label / count for label, count in counts}
    rate = create_map(*(lit(part) for entry in rates.items() for part in entry))[
        col("label")
    ]
    quota = limits.total_bytes // len(counts)
    candidates = labeled_df.where(
        (col("draw") < rate) & (col("size") <= quota // 10)
    ).distinct()
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    within_limits = (row_number().over(label_window) <= limits.texts_per_label) & (
        F.sum("size").over(label_window) <= quota
    )
    sample_df = (
        candidates.withColumn("fits", within_limits)
        .where("fits")
        .select("draw", "text", "label")
    )
    sample = sorted(sample_df.collect())
    return [row.text for row in sample], [row.label for row in sample]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self.square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights named in ``gradients``."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.mean[name]
            second_moment = self.square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
