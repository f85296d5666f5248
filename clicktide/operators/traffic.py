"""Page views (pv) and exact unique visitors (uv) over time, computed from enriched events.

Unique visitor counts are not additive, so each metric is computed from user-level rows. Spark
deduplicates (period, user) before counting per period, which spreads a busy day across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions import times
from clicktide.functions.times import day_key, hour_key, period_index
from clicktide.operators.tallies import (
    DWELL_PARTS,
    condense,
    mean_duration,
    filter_user_events,
)

# Time zone rules before 1900 are unreliable, and local timestamps must not go past year 9999.
_TIME_ZONE_DATE_RANGE = (date(1900, 1, 1), date(9998, 12, 31))


def daily_stats(events: DataFrame) -> DataFrame:
    """Compute page views, unique visitors, mean dwell time and total events per day."""
    return (
        filter_user_events(events)
        .groupBy("day_no")
        .agg(
            F.sum("views").alias("pv"),
            F.count_distinct("user_id").alias("uv"),
            mean_duration(),
            F.sum("events").alias("total_events"),
        )
        .select(
            day_key(F.col("day_no")).alias("day"),
            "pv",
            "uv",
            "avg_duration",
            "total_events",
        )
    )


def hourly_stats(events: DataFrame) -> DataFrame:
    """Compute page views, unique visitors and total events for each hour that has events."""
    hour = hour_key(F.col("hour_no"))
    return hourly_totals(events).select(
        hour.alias("hour"),
        F.substring(hour, 1, 8).alias("day"),
        "pv",
        "uv",
        "total_events",
    )


def hourly_totals(events: DataFrame) -> DataFrame:
    """Compute the :func:`hourly_stats` metrics keyed by ``hour_no``."""
    return (
        filter_user_events(events)
        .groupBy("hour_no")
        .agg(
            F.sum("views").alias("pv"),
            F.count_distinct("user_id").alias("uv"),
            F.sum("events").alias("total_events"),
        )
    )


def event_type_stats(events: DataFrame) -> DataFrame:
    """Compute events, users, mean dwell time and share of daily events per day and event type."""
    type_stats = (
        filter_user_events(events)
        .groupBy(
            "day_no", F.coalesce("event_type", F.lit("(none)")).alias("event_type")
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            mean_duration(),
        )
    )
    # Event types are client-defined with unbounded cardinality, so use a join instead of a window.
    daily_totals = type_stats.groupBy("day_no").agg(
        F.sum("events").alias("total_events")
    )
    return type_stats.join(daily_totals, "day_no").select(
        day_key(F.col("day_no")).alias("day"),
        "event_type",
        "events",
        "users",
        "avg_duration",
        "total_events",
        (F.col("events") / F.col("total_events")).alias("share"),
    )


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Roll up pv, uv and mean dwell time by hour, day, week, month and overall in one scan."""
    measures = ["views", *DWELL_PARTS, "dwell_count"]
    day_no = period_index(F.col("hour_no"), 24)
    periods = {
        "hour": F.col("hour_no"),
        "day": day_no,
        "week": day_no - times.weekday(day_no),
        "month": times.month_start(day_no),
        "all": F.lit(0).cast("bigint"),
    }
    grains = [
        F.struct(F.lit(name).alias("grain"), period.alias("period"))
        for name, period in periods.items()
    ]
    # Partition by user so that per-user aggregation at every grain needs no further shuffle.
    user_hours = condense(
        filter_user_events(events), ["user_id", "hour_no"], measures
    ).repartition("user_id")
    user_periods = condense(
        user_hours.select("*", F.inline(F.array(*grains))),
        ["user_id", "grain", "period"],
        measures,
    )
    grain, period = F.col("grain"), F.col("period")
    bucket = (
        F.when(grain == "hour", hour_key(period))
        .when(grain == "month", F.substring(day_key(period), 1, 6))
        .when(grain == "all", "all")
        .otherwise(day_key(period))
    )
    return (
        user_periods.groupBy("grain", "period")
        .agg(F.sum("views").alias("pv"), F.count("*").alias("uv"), mean_duration())
        .select("grain", bucket.alias("bucket"), "pv", "uv", "avg_duration")
    )


def traffic_by_time_zone(events: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute page views and unique visitors per local day and hour for each zone in one scan.

    The hour that repeats when daylight saving time ends is counted as one bucket.
    """
    ts_ms = F.col("ts_ms")
    hour_columns = {zone: f"hour_{index}" for index, zone in enumerate(zones)}
    local_hours = [
        period_index(times.to_local_time_ms(ts_ms, zone), times.HOUR_MS).alias(column)
        for zone, column in hour_columns.items()
    ]
    buckets = [
        F.struct(
            F.lit(zone).alias("time_zone"),
            F.lit(grain).alias("grain"),
            period_no.alias("period"),
        )
        for zone, column in hour_columns.items()
        for grain, period_no in (
            ("hour", F.col(column)),
            ("day", period_index(F.col(column), 24)),
        )
    ]
    period = F.col("period")
    bucket = F.when(F.col("grain") == "hour", hour_key(period)).otherwise(
        day_key(period)
    )
    return (
        filter_user_events(events)
        .filter(times.is_in_date_range(ts_ms, *_TIME_ZONE_DATE_RANGE))
        .groupBy("user_id", *local_hours)
        .agg(F.sum("views").alias("pv"))
        .repartition("user_id")
        .select("user_id", "pv", F.inline(F.array(*buckets)))
        .groupBy("time_zone", "grain", "period")
        .agg(F.sum("pv").alias("pv"), F.count_distinct("user_id").alias("uv"))
        .select("time_zone", "grain", bucket.alias("bucket"), "pv", "uv")
    )


def hourly_alerts(
    events: DataFrame, history_days: int = 7, factor: int = 3, min_baseline: int = 10
) -> DataFrame:
    """Flag all 24 hours of each day with events as ``drop``, ``spike`` or ``none``.

    The baseline is the median page views for the same hour over the previous ``history_days`` days,
    excluding days without events. An hour is flagged when its page views are more than ``factor``
    times below or above a baseline of at least ``min_baseline``.
    """
    hour_no = F.col("hour_no")
    map_entry = F.struct(hour_no, F.struct("pv", "uv"))
    hour_metrics = F.try_element_at("by_hour", hour_no)
    all_hours = (
        hourly_totals(events)
        .groupBy(period_index(hour_no, 24).alias("day_no"))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_hour"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_no", F.col("day_no") * 24 + F.col("hour_of_day"))
        .withColumns(
            {name: F.coalesce(hour_metrics[name], F.lit(0)) for name in ("pv", "uv")}
        )
    )
    history_window = (
        Window.partitionBy("hour_of_day")
        .orderBy("day_no")
        .rangeBetween(-history_days, -1)
    )
    pv, baseline = F.col("pv"), F.col("baseline")
    alert = (
        F.when(baseline.isNull() | (baseline < min_baseline), "none")
        .when(pv * factor < baseline, "drop")
        .when(pv > baseline * factor, "spike")
        .otherwise("none")
    )
    return all_hours.withColumn(
        "baseline", F.percentile("pv", 0.5).over(history_window)
    ).select(
        hour_key(hour_no).alias("hour"), "pv", "uv", "baseline", alert.alias("alert")
    )
