"""Detect order amounts that pass validation but are outliers for their customer."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ln, percentile_approx, sqrt, trim

from changeflow.functions.numbers import finite_or_null, zero_if_null
from changeflow.operators.skew import join_many_to_one
from changeflow.operators.timeline import Timeline, sum_before
from changeflow.runtime.scratch import materialize
from changeflow.runtime.sizes import Sized
from changeflow.schemas import DOUBLE, LONG, TEXT, build_schema
from changeflow.sources.workspace import Workspace

# The interquartile range of a normal distribution, in standard deviations.
IQR_TO_STDDEV_RATIO = 1.349
MIN_ORDERS_FOR_SPREAD = 5
MIN_VARIANCE = 0.01


class AmountAnomalyModel:
    """Hierarchical model of log amounts, with per-customer levels centred on a global level.

    Levels are medians and variances come from the interquartile range, so both are robust to entry
    errors in the training data. Customers with few orders are shrunk towards the global level. The
    model is persisted in the workspace, so a later application can score without retraining.
    """

    def __init__(self, workspace: Workspace):
        self.customers = workspace.table(
            "amount_levels",
            build_schema(customer=TEXT, orders=LONG, level=DOUBLE, variance=DOUBLE),
        )
        self.parameters = workspace.table(
            "amount_parameters",
            build_schema(level=DOUBLE, within=DOUBLE, between=DOUBLE),
        )

    def fit(self, valid_orders: DataFrame) -> None:
        """Estimate and persist the per-customer and global log-amount statistics."""
        quartiles = percentile_approx(_log_amount(), [0.25, 0.5, 0.75], 1000)
        level = quartiles[1].alias("level")
        variance = (((quartiles[2] - quartiles[0]) / IQR_TO_STDDEV_RATIO) ** 2).alias(
            "variance"
        )
        self.customers.overwrite(
            valid_orders.groupBy(trim("customer_name").alias("customer")).agg(
                count(_log_amount()).alias("orders"), level, variance
            )
        )
        frequent_customers = self.customers.read().where(
            col("orders") >= MIN_ORDERS_FOR_SPREAD
        )
        median_variance = frequent_customers.agg(
            percentile_approx("variance", 0.5)
        ).first()[0]
        global_stats = valid_orders.agg(level, variance).fillna(0.0).first()
        within_var = max(median_variance or global_stats.variance / 2, MIN_VARIANCE)
        between_var = max(global_stats.variance - within_var, MIN_VARIANCE)
        self.parameters.overwrite(
            self.parameters.row(global_stats.level, within_var, between_var)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, the log amount's absolute z-score, to rows with positive amounts."""
        params = self.parameters.read().first()
        if params is None:
            raise ValueError(f"no model has been fitted at {self.parameters.path}")
        scaled_between_var = zero_if_null("orders") * params.between
        customer_weight = scaled_between_var / (scaled_between_var + params.within)
        expected = (
            customer_weight * zero_if_null("level")
            + (1 - customer_weight) * params.level
        )
        stddev = sqrt(params.within + (1 - customer_weight) * params.between)
        with_join_key = df.withColumn("customer", trim("customer_name"))
        return join_many_to_one(
            with_join_key, Sized.of(self.customers.read()), ["customer"]
        ).select(
            *df.columns,
            (F.abs(_log_amount() - expected) / stddev).alias("anomaly_score"),
        )


def flag_top_scores(scored: DataFrame, fraction: Fraction) -> DataFrame:
    """Mark this fraction of rows (rounded down) ``flagged``: highest score, then lowest ``seq``."""
    materialized = materialize(scored)
    flag_count = math.floor(materialized.count() * fraction)
    with_sort_key = materialized.withColumn("_usualness", -col("anomaly_score"))
    ranked = Timeline.of(with_sort_key, [], ["_usualness", "seq"]).measure(
        _ahead=sum_before(lit(1))
    )
    return ranked.rows.select(
        *scored.columns, (col("_ahead") < flag_count).alias("flagged")
    )


def _log_amount() -> Column:
    return ln(finite_or_null(col("amount")))
