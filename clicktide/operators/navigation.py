"""Page-to-page navigation analysis. All operators take enriched events.

Views are deduplicated on (user, timestamp, URL), so a resent event counts once. Each user's views
are ordered by timestamp, then URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.web import is_checkout, is_product_page
from clicktide.operators.graphs import absorption_probability
from clicktide.operators.sessions import IDLE_GAP_MS
from clicktide.operators.skew import salted_join
from clicktide.operators.tallies import filter_page_events, filter_user_events
from clicktide.operators.timeline import with_adjacent_rows
from clicktide.runtime import materialize


def views_with_adjacent_urls(events: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Return each view's ``url``, ``previous_url`` and ``next_url``; null at session boundaries."""

    def adjacent_url(adjacent_col: str) -> Column:
        is_same_session = F.abs(F.col(adjacent_col)["ts_ms"] - F.col("ts_ms")) <= gap_ms
        return F.when(is_same_session, F.col(adjacent_col)["url"]).alias(
            f"{adjacent_col}_url"
        )

    views = filter_user_events(filter_page_events(events)).select(
        "user_id", "ts_ms", F.col("page_url").alias("url")
    )
    return with_adjacent_rows(views, "user_id", ["url"]).select(
        "user_id", "ts_ms", "url", adjacent_url("previous"), adjacent_url("next")
    )


def landing_and_exit_pages(events: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Compute views, session entries, exits, bounces and bounce rate per URL."""
    is_entry = F.col("previous_url").isNull()
    is_exit = F.col("next_url").isNull()
    return (
        views_with_adjacent_urls(events, gap_ms)
        .groupBy("url")
        .agg(
            F.count("*").alias("views"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("bounces"),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def page_transitions(events: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Compute transitions, users and share of outbound transitions per pair of different pages."""
    transitions = materialize(
        views_with_adjacent_urls(events, gap_ms)
        .filter(F.col("url") != F.col("next_url"))
        .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"))
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )
    outbound_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("departures")
    )
    return salted_join(
        transitions, outbound_totals, ["from_url"], spread_by="to_url"
    ).select(
        *transitions.columns, (F.col("moves") / F.col("departures")).alias("share")
    )


def search_outcomes(
    events: DataFrame, search_url: str, gap_ms: int = IDLE_GAP_MS
) -> DataFrame:
    """Count searches, users, product clicks, follow-up searches and exits per search term.

    A search is a view whose URL starts with ``search_url``. The term is the text after that prefix,
    up to the next ``&`` or ``#``, and is not URL-decoded.
    """
    url, next_url = F.col("url"), F.col("next_url")
    term = F.regexp_extract(F.substr(url, F.lit(len(search_url) + 1)), "[^&#]*", 0)
    return (
        views_with_adjacent_urls(events, gap_ms)
        .filter(url.startswith(search_url))
        .groupBy(term.alias("term"))
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(is_product_page(next_url)).alias("product_clicks"),
            F.count_if(next_url.startswith(search_url)).alias("searched_again"),
            F.count_if(next_url.isNull()).alias("exits"),
        )
    )


def checkout_probability(
    events: DataFrame, max_steps: int = 15, gap_ms: int = IDLE_GAP_MS
) -> DataFrame:
    """Estimate each URL's checkout probability within ``max_steps`` from observed transitions."""
    transitions = (
        views_with_adjacent_urls(events, gap_ms)
        .groupBy(F.col("url").alias("src"), F.col("next_url").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return absorption_probability(transitions, is_checkout, max_steps).select(
        F.col("node").alias("url"), F.col("out_weight").alias("views"), "chance"
    )


def followed_links(events: DataFrame, origin: str) -> DataFrame:
    """Build the site's link graph as (src, dst, weight) edges from referrers under ``origin``.

    Takes raw or enriched events. Self-links are dropped.
    """
    referrer = F.col("referrer")
    return (
        events.filter(referrer.startswith(f"{origin}/"))
        .select(
            F.substr(referrer, F.lit(len(origin) + 1)).alias("src"),
            F.col("page_url").alias("dst"),
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
