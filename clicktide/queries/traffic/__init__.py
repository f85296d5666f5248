"""Queries for page views and unique visitors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import traffic
from clicktide.queries.shared import read_shop_events

REPORTING_ZONES = ("UTC", "Asia/Shanghai", "Asia/Kolkata", "America/New_York")


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, visitors and mean dwell time from events, without writing any tables."""
    return traffic.daily_stats(read_shop_events(spark, data_dir))


def event_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by day and type, separating page views from clicks and purchases."""
    return traffic.event_type_stats(read_shop_events(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and exact unique visitors by hour, day, week, month and overall."""
    return traffic.traffic_rollup(read_shop_events(spark, data_dir))


def traffic_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and hourly views and visitors in each reporting time zone."""
    return traffic.traffic_by_time_zone(
        read_shop_events(spark, data_dir), REPORTING_ZONES
    )


def hourly_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hours, including empty ones, flagging outages and spikes versus the prior week."""
    return traffic.hourly_alerts(read_shop_events(spark, data_dir))
