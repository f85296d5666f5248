"""Session and navigation path queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import navigation, sessions
from clicktide.queries.shared import read_shop_events

SEARCH_URL = "/find?q="


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions (30-minute idle timeout) with entry page, exit page and funnel depth."""
    return sessions.user_sessions(read_shop_events(spark, data_dir))


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return navigation.landing_and_exit_pages(read_shop_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transitions from each page to the next page viewed."""
    return navigation.page_transitions(read_shop_events(spark, data_dir))


def checkout_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's probability of checkout within 15 steps, using observed transitions."""
    return navigation.checkout_probability(read_shop_events(spark, data_dir))


def search_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of each site search term: product view, new search or exit."""
    return navigation.search_outcomes(read_shop_events(spark, data_dir), SEARCH_URL)
