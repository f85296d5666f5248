"""Page-level metrics. URLs are compared exactly and never normalised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.measures import exact_sum, floor_mean, split_bigint
from clicktide.functions.times import day_key, hour_key
from clicktide.functions.web import path_segments
from clicktide.operators.percentiles import exact_percentiles
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.tallies import (
    mean_duration,
    filter_page_events,
    filter_user_events,
)
from clicktide.runtime import materialize


def page_stats(events: DataFrame) -> DataFrame:
    """Compute views (anonymous included), mean dwell time and unique users per day and URL."""
    return _aggregate_daily_pages(events).select(
        day_key(F.col("day_no")).alias("day"),
        "url",
        "pv",
        "avg_duration",
        "unique_users",
    )


def rank_pages_by_views(pages: DataFrame, period_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` (url, pv) rows per period by views, breaking ties by URL."""
    return top_n_per_group(pages, [period_col], [F.desc("pv"), "url"], limit)


def daily_leaders(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return (day_no, url, pv, rank) for each day's top pages, with the daily total ``day_pv``."""
    views = _count_views_per_period(events, "day_no")
    day_totals = views.groupBy("day_no").agg(F.sum("pv").alias("day_pv"))
    return rank_pages_by_views(views, "day_no", limit).join(day_totals, "day_no")


def top_pages_per_day(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most viewed pages, with their unique users and share of the day's views."""
    top_pages = materialize(daily_leaders(events, limit))
    # Distinct counts are expensive, so compute them only for the top pages.
    user_counts = (
        events.withColumnRenamed("page_url", "url")
        .join(top_pages, ["day_no", "url"], "left_semi")
        .groupBy("day_no", "url")
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )
    return top_pages.join(user_counts, ["day_no", "url"]).select(
        day_key(F.col("day_no")).alias("day"),
        "rank",
        "url",
        "pv",
        "unique_users",
        F.try_divide("pv", "day_pv").alias("share"),
    )


def top_pages_per_hour(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's most viewed pages."""
    hour = hour_key(F.col("hour_no"))
    return rank_pages_by_views(
        _count_views_per_period(events, "hour_no"), "hour_no", limit
    ).select(
        hour.alias("hour"), "rank", "url", "pv", F.substring(hour, 1, 8).alias("day")
    )


def trending_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's pages with the largest increase in views over the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("url").orderBy("day_no").rangeBetween(-1, -1)
    )
    gains = (
        _count_views_per_period(events, "day_no")
        .withColumn(
            "previous_pv", F.coalesce(F.sum("pv").over(previous_day_window), F.lit(0))
        )
        .withColumn("gain", F.col("pv") - F.col("previous_pv"))
        .filter(F.col("gain") > 0)
    )
    return top_n_per_group(gains, ["day_no"], [F.desc("gain"), "url"], limit).select(
        day_key(F.col("day_no")).alias("day"),
        "rank",
        "url",
        "pv",
        "previous_pv",
        "gain",
    )


def section_stats(events: DataFrame, max_depth: int = 2) -> DataFrame:
    """Count views, unique users and distinct pages per day and section of the URL hierarchy."""
    key_cols = ["day_no", "section", "depth"]

    def explode_sections(df: DataFrame, url_col: str) -> DataFrame:
        capped_depth = F.least(F.size("segments"), F.lit(max_depth))
        section = F.concat(
            F.lit("/"), F.array_join(F.slice("segments", 1, F.col("depth")), "/")
        )
        return (
            df.withColumn("segments", path_segments(F.col(url_col)))
            .withColumn("depth", F.explode(F.sequence(F.lit(0), capped_depth)))
            .withColumn("section", section)
        )

    page_counts = (
        explode_sections(_count_views_per_period(events, "day_no"), "url")
        .groupBy(*key_cols)
        .agg(F.sum("pv").alias("pv"), F.count("*").alias("pages"))
    )
    user_counts = (
        explode_sections(filter_user_events(filter_page_events(events)), "page_url")
        .groupBy(*key_cols)
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return page_counts.join(user_counts, key_cols, "left").select(
        day_key(F.col("day_no")).alias("day"),
        "section",
        "depth",
        "pv",
        F.coalesce("users", F.lit(0)).alias("unique_users"),
        "pages",
    )


def dwell_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, mean and exact percentiles of known dwell times per URL.

    Takes raw or enriched events. Null or negative dwell times are counted as unknown.
    """
    duration = F.col("duration_ms")
    known_duration = F.col("known")
    visits = F.col("visits")
    duration_counts = materialize(
        filter_page_events(events)
        .select(
            F.col("page_url").alias("url"),
            F.when(duration >= 0, duration).alias("known"),
        )
        .groupBy("url", "known")
        .agg(F.count("*").alias("visits"))
    )
    known_count = F.sum(F.when(known_duration.isNotNull(), visits).otherwise(0))
    total_duration = exact_sum([part * visits for part in split_bigint(known_duration)])
    url_stats = duration_counts.groupBy("url").agg(
        known_count.alias("known_count"),
        (F.sum(visits) - known_count).alias("unknown_count"),
        floor_mean(total_duration, known_count).alias("avg_duration"),
    )
    output_cols = {percentile: f"p{percentile}_ms" for percentile in percentiles}
    return url_stats.join(
        exact_percentiles(duration_counts, "url", "known", output_cols, "visits"),
        "url",
        "left",
    )


def _count_views_per_period(events: DataFrame, period_col: str) -> DataFrame:
    url = F.col("page_url").alias("url")
    return (
        filter_page_events(events)
        .groupBy(period_col, url)
        .agg(F.sum("views").alias("pv"))
    )


def _aggregate_daily_pages(events: DataFrame) -> DataFrame:
    return (
        filter_page_events(events)
        .groupBy("day_no", F.col("page_url").alias("url"))
        .agg(
            F.sum("views").alias("pv"),
            mean_duration(),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
