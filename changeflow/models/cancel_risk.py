"""Predict an order's cancellation probability at creation time."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    pmod,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from changeflow import orders
from changeflow.functions.numbers import finite_or_null, zero_if_null
from changeflow.functions.text import folded
from changeflow.functions.times import epoch_hour
from changeflow.operators.changes import LOG_POSITION, is_upsert
from changeflow.operators.keyed import get_min_row_per_group
from changeflow.operators.lifecycle import get_first_creates
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize
from changeflow.runtime.sizes import Sized
from changeflow.schemas import DOUBLE, LONG, TEXT, build_schema
from changeflow.sources.workspace import Workspace

# Number of orders at which a customer's own history has the same weight as the base rate.
PRIOR_ORDERS = 10
HOURS_PER_BLOCK = 3


def get_order_outcomes(log: DataFrame) -> DataFrame:
    """Return the first terminal status of each settled order as its ``outcome``."""
    settled = (
        log.where(is_upsert() & isnotnull("id"))
        .select("id", "seq", trim("status").alias("outcome"))
        .where(col("outcome").isin(orders.COMPLETED, orders.CANCELLED))
    )
    return get_min_row_per_group(settled, orders.KEYS, LOG_POSITION).drop("seq")


class CancelRiskModel:
    """A logistic regression on amount, time of day, initial status and customer history.

    The model is persisted in the workspace, so a later application can score without retraining.
    """

    def __init__(self, workspace: Workspace):
        self.customers = workspace.table(
            "cancel_risk_customers",
            build_schema(customer=TEXT, settled=LONG, cancelled=LONG),
        )
        self.parameters = workspace.table(
            "cancel_risk_parameters",
            build_schema(
                base_rate=DOUBLE,
                max_log_amount=DOUBLE,
                intercept=DOUBLE,
                weights=ArrayType(DOUBLE),
            ),
        )

    def fit(self, log: DataFrame) -> None:
        """Train on the orders that were both created and settled within the log."""
        label = (col("outcome") == orders.CANCELLED).cast("int").alias("label")
        labels = get_order_outcomes(log).select("id", label)
        examples = materialize(
            _build_features(get_first_creates(log)).join(labels, "id")
        )
        self.customers.overwrite(
            examples.where(isnotnull("customer"))
            .groupBy("customer")
            .agg(count("*").alias("settled"), F.sum("label").alias("cancelled"))
        )
        settled_count, cancelled_count, max_log_amount = examples.agg(
            count("*"),
            count_if(col("label") == 1),
            percentile_approx("log_amount", 0.99),
        ).first()
        base_rate = (cancelled_count + 1) / (settled_count + 2)

        features = _features(base_rate, max_log_amount, own_label=col("label"))
        intercept = math.log(base_rate / (1 - base_rate))
        weights = [0.0] * len(features)
        if 0 < cancelled_count < settled_count:
            training = self._with_record(examples).select(
                array_to_vector(array(*features)).alias("features"), "label"
            )
            model = LogisticRegression(regParam=0.005, tol=1e-4, maxIter=50).fit(
                training
            )
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        params = self.parameters.row(base_rate, max_log_amount, intercept, weights)
        self.parameters.overwrite(params)

    def score(self, create_events: DataFrame) -> DataFrame:
        """Return the ``cancel_probability`` of each create event, even if it has null fields."""
        params = self.parameters.read().first()
        if params is None:
            raise ValueError(f"no model has been fitted at {self.parameters.path}")
        features = _features(
            params.base_rate, params.max_log_amount, own_label=lit(None)
        )
        log_odds = sum(
            (w * x for w, x in zip(params.weights, features)), lit(params.intercept)
        )
        return self._with_record(_build_features(create_events)).select(
            "id", (1 / (1 + exp(-log_odds))).alias("cancel_probability")
        )

    def _with_record(self, df: DataFrame) -> DataFrame:
        """Join each row to its customer's ``settled`` and ``cancelled`` order counts."""
        return join_many_to_one(df, Sized.of(self.customers.read()), ["customer"])


def _build_features(create_events: DataFrame) -> DataFrame:
    return create_events.select(
        "id",
        folded(col("customer_name")).alias("customer"),
        ln(finite_or_null(col("amount"))).alias("log_amount"),
        trim("status").alias("status"),
        floor(pmod(epoch_hour("captured_at"), lit(24)) / HOURS_PER_BLOCK).alias(
            "block"
        ),
    )


def _features(
    base_rate: float, max_log_amount: float | None, own_label: Column
) -> list[Column]:
    """Build the feature columns. In training, the customer's cancellation rate is leave-one-out."""
    # The very largest amounts are mostly decimal point errors and carry no signal.
    log_amount = when(col("log_amount") <= lit(max_log_amount), col("log_amount"))
    other_settled = zero_if_null(col("settled") - own_label.isNotNull().cast("int"))
    other_cancelled = zero_if_null(col("cancelled") - zero_if_null(own_label))
    cancel_rate = (other_cancelled + PRIOR_ORDERS * base_rate) / (
        other_settled + PRIOR_ORDERS
    )
    features = [
        log_amount,
        log_amount.isNull(),
        ln(cancel_rate / (1 - cancel_rate)),
        *(col("status") == status for status in (orders.COMPLETED, orders.CANCELLED)),
        *(col("block") == block for block in range(24 // HOURS_PER_BLOCK)),
    ]
    return [zero_if_null(feature.cast("double")) for feature in features]
