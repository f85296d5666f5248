"""Sketch-based approximations of metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import sketches
from clicktide.plans.visitor_sketches import store_visitor_sketches
from clicktide.queries.shared import read_shop_events
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table


def approx_range_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors over trailing 1-, 7- and 30-day windows from stored daily sketches."""
    return sketches.estimate_range_visitors(_build_stored_sketches(spark, data_dir))


def approx_long_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention for up to 30 days from stored daily sketches."""
    return sketches.estimate_retention(_build_stored_sketches(spark, data_dir))


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact views and approximate distinct users per page and day."""
    return sketches.estimate_page_visitors(read_shop_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages, users and IP addresses that account for at least 0.5% of all traffic."""
    events = read_table(spark, data_dir, "log_events")
    return sketches.heavy_hitters(events, ["page_url", "user_id", "ip_address"])


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell time per day and overall."""
    return sketches.estimate_dwell_quantiles(read_shop_events(spark, data_dir))


def _build_stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "log_events")
    return store_visitor_sketches(events, create_work_folder(spark, "sketches")).read()
