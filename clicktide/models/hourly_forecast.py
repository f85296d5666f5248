"""Forecast hourly page views for the next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import to_epoch_day, hour_key, period_index, weekday
from clicktide.models.learning import ModelResult
from clicktide.operators.tallies import filter_user_events
from clicktide.runtime import checkpoint

# Days below this fraction of a typical day's views are treated as bad timestamps, not low traffic.
_OUTLIER_DAY_FRACTION = 0.1
_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_views(events: DataFrame, cutoff: date) -> ModelResult:
    """Forecast the 168 hours starting at ``cutoff`` as (hour, pv, last_week_pv, forecast).

    The forecast is the weekday's typical total multiplied by the hour of day's typical share. Both
    are medians over all prior days, so one-off sales or outages do not distort the forecast.
    """
    first_hour = to_epoch_day(cutoff) * 24
    hour_no = F.col("hour_no")
    pv = F.col("pv")
    hourly_views = checkpoint(
        filter_user_events(events).groupBy("hour_no").agg(F.sum("views").alias("pv"))
    )
    history = (
        _filter_outlier_days(hourly_views.filter(hour_no < first_hour))
        .withColumn(
            "hour_no", F.expr("explode(sequence(day_no * 24, day_no * 24 + 23))")
        )
        .join(hourly_views, "hour_no", "left")
        .fillna(0)
        .withColumns(_weekly_seasonality_columns())
        .withColumn("level", F.median("day_pv").over(Window.partitionBy("weekday")))
    )
    weekday_levels = history.groupBy("weekday").agg(F.max("level").alias("level"))
    hourly_shares = history.groupBy("hour_of_day").agg(
        F.median(pv / F.col("level")).alias("share"),
        F.median("day_pv").alias("any_day_level"),
    )
    forecast = F.coalesce("level", "any_day_level") * F.col("share")
    lagged_views = hourly_views.select(
        (hour_no + _HOURS_PER_WEEK).alias("hour_no"), pv.alias("last_week_pv")
    )
    predictions = checkpoint(
        events.sparkSession.range(first_hour, first_hour + _HOURS_PER_WEEK)
        .toDF("hour_no")
        .withColumns(_weekly_seasonality_columns())
        .join(hourly_views, "hour_no", "left")
        .join(lagged_views, "hour_no", "left")
        .join(weekday_levels, "weekday", "left")
        .join(hourly_shares, "hour_of_day", "left")
        .select(
            hour_key(hour_no).alias("hour"),
            "pv",
            "last_week_pv",
            forecast.alias("forecast"),
        )
        .fillna(0)
    )
    metrics = predictions.agg(
        F.avg(F.abs(F.col("forecast") - pv)).alias("absolute_error"),
        F.avg(F.abs(F.col("last_week_pv") - pv)).alias("last_week_absolute_error"),
    )
    return ModelResult(predictions, metrics.first().asDict())


def _filter_outlier_days(hourly_views: DataFrame) -> DataFrame:
    """Return (day_no, day_pv), excluding low-volume dates caused by clock skew.

    Such dates may outnumber the real ones, so the baseline is the view-weighted median daily total.
    """
    day_no = period_index(F.col("hour_no"), 24).alias("day_no")
    daily_views = hourly_views.groupBy(day_no).agg(F.sum("pv").alias("day_pv"))
    weighted_median = (
        daily_views.agg(F.percentile("day_pv", 0.5, F.col("day_pv"))).first()[0] or 0
    )
    return daily_views.filter(F.col("day_pv") > weighted_median * _OUTLIER_DAY_FRACTION)


def _weekly_seasonality_columns() -> dict[str, Column]:
    hour_no = F.col("hour_no")
    return {
        "weekday": weekday(period_index(hour_no, 24)),
        "hour_of_day": F.pmod(hour_no, 24),
    }
