"""Page view, dwell time and link graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import graphs, pages
from clicktide.operators.navigation import followed_links
from clicktide.queries.shared import SHOP_ORIGIN, read_shop_events
from clicktide.sources.dataset import read_table

HOME_PAGE = "/home"


def top_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most viewed pages, with user counts and share of the day's views."""
    return pages.top_pages_per_day(read_shop_events(spark, data_dir))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten pages with the highest day-over-day growth in views."""
    return pages.trending_pages(read_shop_events(spark, data_dir))


def site_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up view, user and page counts along the URL hierarchy."""
    return pages.section_stats(read_shop_events(spark, data_dir))


def page_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact dwell time percentiles per page, since idle tabs skew the mean."""
    return pages.dwell_percentiles(read_table(spark, data_dir, "log_events"))


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of links that visitors followed."""
    return graphs.page_rank(_read_followed_links(spark, data_dir)).withColumnRenamed(
        "node", "url"
    )


def clicks_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's click depth from the home page, and the page it is reached through."""
    paths = graphs.shortest_paths(_read_followed_links(spark, data_dir), HOME_PAGE)
    return paths.withColumnsRenamed({"node": "url", "via": "via_url"})


def _read_followed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return followed_links(read_table(spark, data_dir, "log_events"), SHOP_ORIGIN)
