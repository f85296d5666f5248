"""Point and range lookups on the result tables. Each reads only the requested days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import day_key, day_key_to_epoch_day, format_day
from clicktide.operators.answers import DEFAULT_LIMIT
from clicktide.operators.funnels import with_conversion_rate
from clicktide.runtime import run_in_parallel
from clicktide.settings import FUNNEL_STEPS
from clicktide.sources.day_tables import TableLayout
from clicktide.sources.result_store import (
    DAILY_STATS,
    FUNNEL_STATS,
    HOURLY_STATS,
    PAGE_STATS,
    RESULT_LAYOUTS,
    USER_RETENTION,
    ResultStore,
)


class ResultReader:
    """Read access to a result store. Looking up a day with no data returns an empty DataFrame."""

    def __init__(self, store: ResultStore) -> None:
        self._store = store

    def daily(self, day: date) -> DataFrame:
        """Return page views, unique visitors, mean dwell time and event count for one day."""
        return self._of_day(DAILY_STATS, day)

    def daily_range(self, start: date, end: date) -> DataFrame:
        """Return the daily stats from ``start`` to ``end`` inclusive, ordered by day."""
        table = self._store.table(DAILY_STATS)
        days = [
            day for day in table.days() if format_day(start) <= day <= format_day(end)
        ]
        return table.figures(days).orderBy("day")

    def top_pages(self, day: date, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """Return a day's most viewed pages, breaking ties by URL."""
        if limit < 0:
            raise ValueError("limit must not be negative")
        return self._of_day(PAGE_STATS, day).orderBy(F.desc("pv"), "url").limit(limit)

    def page_detail(self, day: date, url: str) -> DataFrame:
        """Return the metrics for one page on one day. The URL must match exactly."""
        return self._of_day(PAGE_STATS, day).filter(F.col("url") == url)

    def hourly(self, day: date) -> DataFrame:
        """Return a day's hourly stats, ordered by hour. Hours with no events are omitted."""
        return self._of_day(HOURLY_STATS, day).orderBy("hour")

    def retention(self, day: date) -> DataFrame:
        """Return how many of a day's users were active on that day and on the following days."""
        return self._of_day(USER_RETENTION, day).orderBy("active_day")

    def funnel(self, day: date) -> DataFrame:
        """Return a day's funnel steps, each with its conversion rate from the previous step."""
        return with_conversion_rate(self._of_day(FUNNEL_STATS, day)).orderBy("step")

    def overview(self, last_step: int = len(FUNNEL_STEPS) - 1) -> DataFrame:
        """Return one row per stored day with the key metrics from all five result tables."""
        readers = [self._store.table(layout).figures for layout in RESULT_LAYOUTS]
        daily, pages, hourly, retention, funnel = run_in_parallel(
            self._store.folder.spark, readers
        )
        next_day_retention = retention.filter(
            F.col("active_day") == day_key(day_key_to_epoch_day(F.col("base_day")) + 1)
        ).select(F.col("base_day").alias("day"), F.col("users").alias("next_day_users"))
        funnel_summary = funnel.groupBy("day").agg(
            F.max(F.when(F.col("step") == 0, F.col("users"))).alias("funnel_users"),
            F.max(F.when(F.col("step") == last_step, F.col("users"))).alias(
                "checkout_users"
            ),
        )
        return (
            daily.select("day", "pv", "uv")
            .join(_top_by_views_per_day(hourly, "hour", "peak_hour"), "day", "left")
            .join(_top_by_views_per_day(pages, "url", "top_url"), "day", "left")
            .join(next_day_retention, "day", "left")
            .join(funnel_summary, "day", "left")
            .fillna(0)
        )

    def _of_day(self, layout: TableLayout, day: date) -> DataFrame:
        return self._store.table(layout).figures([format_day(day)])


def _top_by_views_per_day(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.groupBy("day").agg(
        F.min(F.struct(-F.col("pv"), column))[column].alias(alias)
    )
