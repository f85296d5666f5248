"""ML queries, with the latest week held out. Each model logs and writes an evaluation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.models import (
    automation,
    cart_checkout,
    hourly_forecast,
    recommendations,
    return_chance,
    segments,
)
from clicktide.models.learning import ModelResult
from clicktide.operators.reviews import latest_verdicts
from clicktide.queries.shared import LATEST_WEEK_START, SHOP_HOST, read_shop_events
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table


def predict_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's return probability for the latest week, with the actual outcome."""
    result = return_chance.predict_return(
        read_shop_events(spark, data_dir), LATEST_WEEK_START
    )
    return _report_model_result(result, "return_chance")


def predict_cart_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict checkout probability for each user's first cart visit per day in the latest week."""
    events = read_shop_events(spark, data_dir)
    result = cart_checkout.predict_cart_checkout(events, LATEST_WEEK_START, SHOP_HOST)
    return _report_model_result(result, "cart_checkout")


def forecast_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual views for each hour of the latest week."""
    result = hourly_forecast.forecast_hourly_views(
        read_shop_events(spark, data_dir), LATEST_WEEK_START
    )
    return _report_model_result(result, "hourly_forecast")


def segment_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments by activity, search and funnel behaviour."""
    return _report_model_result(
        segments.segment_visitors(read_shop_events(spark, data_dir)), "segments"
    )


def recommend_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten product pages per user that they had not viewed before the latest week."""
    result = recommendations.recommend_products(
        read_shop_events(spark, data_dir), LATEST_WEEK_START
    )
    return _report_model_result(result, "recommendations")


def score_automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's automation signals, score and bot flag."""
    return _report_model_result(
        automation.score_automation(read_shop_events(spark, data_dir)), "automation"
    )


def automation_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unsupervised bot flag with the labels from staff reviews."""
    verdicts = latest_verdicts(read_table(spark, data_dir, "visitor_reviews"))
    return automation.compare_with_staff_labels(
        score_automated_visitors(spark, data_dir), verdicts
    )


def human_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views and visitors with and without the users flagged as bots."""
    scores = score_automated_visitors(spark, data_dir)
    return automation.traffic_without_automation(
        read_shop_events(spark, data_dir), scores
    )


def _report_model_result(result: ModelResult, model_name: str) -> DataFrame:
    result.report(create_work_folder(result.rows.sparkSession, "model"), model_name)
    return result.rows
