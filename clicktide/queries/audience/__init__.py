"""Audience and retention queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import retention, users
from clicktide.queries.shared import read_shop_events
from clicktide.sources.dataset import read_table

BASE_DATE = date(2025, 11, 3)


def user_active_days(
    spark: SparkSession,
    data_dir: str,
    base_date: date = BASE_DATE,
    lookback_days: int = 14,
) -> DataFrame:
    """Return each user's active days from ``lookback_days`` before the base date to 7 after."""
    return retention.active_days_around(
        read_shop_events(spark, data_dir), base_date, lookback_days
    )


def first_seen_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each new-user cohort over the seven days after its first visit."""
    return retention.cohort_retention(read_shop_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness for each day."""
    return retention.rolling_active_users(read_shop_events(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per day."""
    return retention.user_lifecycle(read_shop_events(spark, data_dir))


def retention_by_funnel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down retention by the deepest funnel step that users reached."""
    return retention.retention_by_depth(read_shop_events(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last visit, active days, longest streak, purchases and top page per user."""
    return users.user_summary(read_shop_events(spark, data_dir))


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's busiest minute, to help detect scrapers and shared IDs."""
    return users.peak_rates(read_shop_events(spark, data_dir))


def linked_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs by shared devices to measure how much visitor counts overstate households."""
    return users.linked_visitors(read_table(spark, data_dir, "log_events"))
