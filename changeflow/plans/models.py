"""Model training and scoring."""

from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from changeflow.functions.numbers import finite_or_null
from changeflow.functions.times import instant
from changeflow.models.amount_anomaly import AmountAnomalyModel, flag_top_scores
from changeflow.models.cancel_risk import CancelRiskModel, get_order_outcomes
from changeflow.models.change_volume import forecast_hours
from changeflow.models.status_repair import learn_repairs
from changeflow.operators.changes import CREATE, has_op
from changeflow.operators.lifecycle import get_first_creates
from changeflow.sources.datasets import read
from changeflow.sources.workspace import Workspace


def cancel_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learn_until: datetime = datetime(2025, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Train a cancellation risk model and score later orders as of their creation.

    Trains only on changes captured before ``learn_until`` and saves the model. Returns each order
    created at or after that cutoff with its ``cancel_probability`` and, for evaluation, its
    ``outcome`` if known.
    """
    log = read(spark, data_dir, "order_change_log")
    is_train = col("captured_at") < instant(learn_until)
    model = CancelRiskModel(Workspace.at(spark, output))
    model.fit(log.where(is_train))
    return model.score(get_first_creates(log).where(~is_train)).join(
        get_order_outcomes(log), "id", "left"
    )


def amount_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    flagged_share: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Fit per-customer order amount baselines on Silver and flag outliers among new orders.

    Catches errors that validation rules miss, such as a misplaced decimal point. Saves the model
    and returns every create with a positive amount along with its ``anomaly_score``. The top
    ``flagged_share`` of scores is marked ``flagged``.
    """
    model = AmountAnomalyModel(Workspace.at(spark, output))
    model.fit(read(spark, data_dir, "silver_orders"))
    new_orders = (
        read(spark, data_dir, "order_change_log")
        .where(has_op(CREATE) & isnotnull("id") & (finite_or_null(col("amount")) > 0))
        .select("seq", "id", "amount", "customer_name")
        .distinct()
    )
    return flag_top_scores(model.score(new_orders).drop("customer_name"), flagged_share)


def change_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 24, tzinfo=UTC),
) -> DataFrame:
    """Forecast a week of hourly change volume to size the cluster and identify off-peak hours.

    Returns one row per hour from ``start``, with the ``actual`` count and the ``forecast``.
    """
    return forecast_hours(read(spark, data_dir, "order_change_log"), start)


def status_repair_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn a mapping from each invalid status to its most likely allowed status.

    Suggestions are based on the corrections users made in each order's next update. Writes and
    returns ``status_repairs``, with the ``confidence`` of each suggestion.
    """
    repairs = learn_repairs(read(spark, data_dir, "order_change_log"))
    return Workspace.at(spark, output).publish("status_repairs", repairs)
