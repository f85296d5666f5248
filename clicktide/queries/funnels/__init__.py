"""Conversion funnel and attribution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import conversions, funnels
from clicktide.operators.configured_funnels import compute_configured_funnels
from clicktide.queries.shared import SHOP_HOST, read_shop_events
from clicktide.sources.dataset import read_table


def configured_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily users and conversion rates for every funnel defined in ``funnel_steps``."""
    steps = read_table(spark, data_dir, "funnel_steps")
    return compute_configured_funnels(read_shop_events(spark, data_dir), steps)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who completed the funnel steps in order within a day, with the time taken."""
    return funnels.ordered_funnel(read_shop_events(spark, data_dir))


def funnel_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily visitors and funnel steps by external referrer."""
    return funnels.funnel_by_source(read_shop_events(spark, data_dir), SHOP_HOST)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily views, visitors and funnel steps by device type."""
    return funnels.funnel_by_device(read_shop_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last external referrer in the previous seven days."""
    return conversions.attribute_purchases(read_shop_events(spark, data_dir), SHOP_HOST)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who viewed the cart with no checkout within 24 hours, and flag later checkouts."""
    return conversions.abandoned_carts(read_shop_events(spark, data_dir))
