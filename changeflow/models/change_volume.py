"""Forecast hourly change volume from its weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    least,
    lit,
    median,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from changeflow.functions.numbers import floor_div, zero_if_null
from changeflow.functions.times import SECONDS_PER_HOUR, epoch_hour
from changeflow.operators.changes import CREATE, DELETE, UPDATE, has_op
from changeflow.runtime.scratch import materialize

HOURS_PER_WEEK = 168


def forecast_hours(
    log: DataFrame, start: datetime, hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` change counts for each hour from ``start``.

    An hour's forecast is the mean count for that hour of day on weekdays or on weekends, scaled by
    a day-of-week factor. Historical spikes are capped first, as a bulk edit does not repeat a week
    later. The training data is all changes before ``start``. Weeks without any changes are treated
    as feed outages and excluded rather than counted as zero volume.
    """
    start_hour = -(-int(start.timestamp()) // SECONDS_PER_HOUR)
    end_hour, hour = start_hour + hours, col("hour")
    changes = log.where(
        has_op(CREATE, UPDATE, DELETE)
        & (col("captured_at") < _epoch_hour_to_timestamp(end_hour))
    )
    # From here on there is one row per hour.
    by_hour = changes.groupBy(epoch_hour("captured_at").alias("hour"))
    active_hours = materialize(by_hour.agg(count_distinct("seq").alias("actual")))
    earliest_hour = active_hours.agg(least(F.min("hour"), lit(start_hour))).first()[0]
    weeks = active_hours.select(
        (hour - pmod(hour - start_hour, lit(HOURS_PER_WEEK))).alias("hour")
    )
    history_hours = weeks.distinct().select(
        explode(sequence(hour, hour + HOURS_PER_WEEK - 1))
    )
    history_hours = history_hours.toDF("hour").where(
        hour.between(earliest_hour, start_hour - 1)
    )
    calendar = history_hours.union(log.sparkSession.range(start_hour, end_hour))
    counts = calendar.join(active_hours, "hour", "left").fillna(0, ["actual"])
    weekday = F.weekday(date_from_unix_date(floor_div(hour, 24).cast("int")))
    hour_of_day_window = Window.partitionBy(pmod(hour, lit(24)), weekday >= 5)
    weekday_window = Window.partitionBy(weekday)
    observed = col("seen")
    capped = col("trimmed")
    baseline = col("usual")
    weekday_scale = try_divide(
        F.sum(capped).over(weekday_window),
        F.sum(when(observed.isNotNull(), baseline)).over(weekday_window),
    )
    outlier_cap = 1.5 * median(observed).over(hour_of_day_window) + 5
    return (
        counts.withColumn("seen", when(hour < start_hour, col("actual")))
        .withColumn("trimmed", when(observed.isNotNull(), least(observed, outlier_cap)))
        .withColumn("usual", avg(capped).over(hour_of_day_window))
        .withColumn(
            "forecast", zero_if_null(baseline * coalesce(weekday_scale, lit(1)))
        )
        .where(hour >= start_hour)
        .select(
            _epoch_hour_to_timestamp(hour).alias("hour_start"), "forecast", "actual"
        )
    )


def _epoch_hour_to_timestamp(hour: Column | int) -> Column:
    return timestamp_seconds(lit(hour * SECONDS_PER_HOUR))
