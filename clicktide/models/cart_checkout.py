"""Predict the probability of a same-day checkout when a user first reaches the cart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE_MS, day_key, to_epoch_day
from clicktide.functions.web import (
    DIRECT_SOURCE,
    classify_device,
    is_cart,
    is_checkout,
    external_referrer_host,
)
from clicktide.models.learning import (
    ModelResult,
    evaluate_probabilities,
    with_probability,
)
from clicktide.operators.tallies import filter_user_events
from clicktide.runtime import materialize


def predict_cart_checkout(
    events: DataFrame, cutoff: date, own_host: str
) -> ModelResult:
    """Score each user's first cart visit of each day on or after ``cutoff``.

    Features use only the cart event, earlier activity that day and the user's previous days.
    Output columns are (user_id, day, cart_ms, checked_out, probability).
    """
    cart = F.col("cart")
    first_touch = F.col("touch")
    cart_ms = F.col("cart_ms")
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_checkouts = F.count_if("checked_out").over(prior_days_window)
    prior_abandonments = F.count_if(~F.col("checked_out")).over(prior_days_window)
    numeric_features = {
        "past_odds": F.log((prior_checkouts + 1) / (prior_abandonments + 1)),
        "browsed_first": (F.col("first_ms") < cart_ms).cast("double"),
        "browsing_time": F.log1p((cart_ms - F.col("first_ms")) / MINUTE_MS),
        "dwell_known": F.when(cart["duration_ms"] >= 0, 1.0).otherwise(0.0),
    }
    categorical_features = {
        "source": F.when(
            first_touch["ts_ms"] <= cart_ms, first_touch["host"]
        ).otherwise(DIRECT_SOURCE),
        "device": classify_device(cart["user_agent"]),
        "cart_path": F.substring_index(cart["page_url"], "?", 1),
    }
    carts = materialize(
        _get_first_cart_visits(events, own_host)
        .withColumns(numeric_features | categorical_features)
        .drop("cart", "touch")
    )
    is_train = F.col("day_no") < to_epoch_day(cutoff)
    scored = with_probability(
        carts.filter(~is_train),
        carts.filter(is_train),
        "checked_out",
        list(numeric_features),
        list(categorical_features),
    ).select(
        "user_id",
        day_key(F.col("day_no")).alias("day"),
        "cart_ms",
        "checked_out",
        "probability",
    )
    return ModelResult(scored, evaluate_probabilities(scored, "checked_out"))


def _get_first_cart_visits(events: DataFrame, own_host: str) -> DataFrame:
    """Return the first cart visit per user and day, with first-touch data and a checkout label."""
    url, host = F.col("page_url"), F.col("host")
    cart_event = F.struct("ts_ms", "page_url", "duration_ms", "user_agent")
    return (
        filter_user_events(events)
        .withColumn("host", external_referrer_host(F.col("referrer"), own_host))
        .groupBy("user_id", "day_no")
        .agg(
            F.min(F.when(is_cart(url), cart_event)).alias("cart"),
            F.min(F.when(host.isNotNull(), F.struct("ts_ms", host))).alias("touch"),
            F.min("ts_ms").alias("first_ms"),
            F.max(F.when(is_checkout(url), F.col("ts_ms"))).alias("last_checkout_ms"),
        )
        .filter(F.col("cart").isNotNull())
        .withColumn("cart_ms", F.col("cart.ts_ms"))
        .withColumn(
            "checked_out",
            (F.col("last_checkout_ms") > F.col("cart_ms")).eqNullSafe(True),
        )
    )
