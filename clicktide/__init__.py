"""Clickstream analytics on Spark: from raw events to traffic, retention and funnel tables."""

__version__ = "0.1.0"
