"""Purchase attribution and cart abandonment. All operators take enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import DAY_MS, day_key
from clicktide.functions.web import (
    DIRECT_SOURCE,
    is_cart,
    is_checkout,
    external_referrer_host,
)
from clicktide.operators.tallies import filter_user_events
from clicktide.operators.timeline import asof_join


def attribute_purchases(
    events: DataFrame, own_host: str, window_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Attribute each purchase to the user's last external referrer within the lookback window.

    Duplicate purchases are removed. Touches with the same timestamp are tie-broken by host name.
    """
    user_events = filter_user_events(events)
    purchases = (
        user_events.filter(F.col("event_type") == "purchase")
        .select("user_id", "ts_ms")
        .distinct()
    )
    touches = (
        user_events.withColumn(
            "host", external_referrer_host(F.col("referrer"), own_host)
        )
        .filter(F.col("host").isNotNull())
        .groupBy("user_id", "ts_ms")
        .agg(F.min("host").alias("host"))
    )
    last_touch = F.when(
        F.col("ts_ms") - F.col("mark.ts_ms") <= window_ms, F.col("mark")
    )
    return asof_join(purchases, touches, "user_id").select(
        "user_id",
        "ts_ms",
        F.coalesce(last_touch["host"], F.lit(DIRECT_SOURCE)).alias("source"),
        last_touch["ts_ms"].alias("touch_ts_ms"),
    )


def abandoned_carts(events: DataFrame, timeout_ms: int = DAY_MS) -> DataFrame:
    """Return the user-days with no checkout within ``timeout_ms`` of the last cart visit.

    ``next_checkout_ms`` is the time of the user's next checkout, or null if there is none.
    """
    user_events = filter_user_events(events)
    url = F.col("page_url")
    carts = (
        user_events.filter(is_cart(url))
        .groupBy("user_id", "day_no")
        .agg(F.count("*").alias("cart_events"), F.max("ts_ms").alias("ts_ms"))
    )
    checkouts = (
        user_events.filter(is_checkout(url)).select("user_id", "ts_ms").distinct()
    )
    checkout_delay_ms = F.col("mark.ts_ms") - F.col("ts_ms")
    return (
        asof_join(carts, checkouts, "user_id", forward=True)
        .filter(checkout_delay_ms.isNull() | (checkout_delay_ms > timeout_ms))
        .select(
            "user_id",
            day_key(F.col("day_no")).alias("day"),
            "cart_events",
            F.col("ts_ms").alias("last_cart_ms"),
            F.col("mark.ts_ms").alias("next_checkout_ms"),
        )
    )
