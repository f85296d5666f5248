"""Per-user metrics, computed from enriched events unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.measures import exact_sum
from clicktide.functions.times import MINUTE_MS, day_key
from clicktide.operators.graphs import connected_components
from clicktide.operators.skew import salted_join
from clicktide.operators.tallies import (
    DWELL_PARTS,
    merged,
    filter_page_events,
    filter_user_events,
)
from clicktide.operators.timeline import trailing_counts
from clicktide.runtime import materialize


def user_activity(events: DataFrame) -> DataFrame:
    """Compute events, time bounds, active hours, dwell time and funnel depth per user and day.

    ``dwell_ms`` is null if it overflows a 64-bit integer.
    """
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), F.pmod("hour_no", F.lit(24)).cast("int")
    )
    return (
        filter_user_events(events)
        .groupBy("user_id", "day_no")
        .agg(
            *merged("events", "first_ts_ms", "last_ts_ms"),
            F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
            exact_sum(DWELL_PARTS).try_cast("bigint").alias("dwell_ms"),
            F.max("step").alias("max_step"),
        )
        .withColumn("day_no", day_key(F.col("day_no")))
        .withColumnRenamed("day_no", "day")
    )


def user_summary(events: DataFrame) -> DataFrame:
    """Compute each user's first and last day, active days, longest streak, purchases and top page."""
    # Gaps and islands: day_no minus row number is constant within a run of consecutive days.
    streak_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day_no")
    )
    activity_stats = (
        filter_user_events(events)
        .groupBy("user_id", "day_no")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .withColumn("streak", streak_id)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("user_id", "streak"))
        )
        .groupBy("user_id")
        .agg(
            day_key(F.min("day_no")).alias("first_day"),
            day_key(F.max("day_no")).alias("last_day"),
            F.count("*").cast("int").alias("active_days"),
            F.max("streak_days").cast("int").alias("longest_streak"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
    )
    page_stats = (
        filter_user_events(filter_page_events(events))
        .groupBy("user_id", "page_url")
        .agg(F.count("*").alias("views"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("pages"),
            F.min(F.struct(-F.col("views"), "page_url"))["page_url"].alias("top_url"),
        )
    )
    return activity_stats.join(page_stats, "user_id", "left").fillna({"pages": 0})


def peak_rates(events: DataFrame, span_ms: int = MINUTE_MS) -> DataFrame:
    """Compute each user's event count, distinct IP count and earliest peak sliding window."""
    user_events = filter_user_events(events)
    peak = F.min(F.struct((-F.col("trailing")).alias("fewer"), "ts_ms"))
    peaks = (
        trailing_counts(user_events, "user_id", span_ms)
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("events"),
            (-peak["fewer"]).alias("peak_events"),
            peak["ts_ms"].alias("peak_end_ms"),
        )
    )
    ip_counts = user_events.groupBy("user_id").agg(
        F.count_distinct("ip_address").alias("addresses")
    )
    return peaks.join(ip_counts, "user_id").select(
        "user_id", "events", "addresses", "peak_events", "peak_end_ms"
    )


def linked_visitors(events: DataFrame, max_degree: int = 10) -> DataFrame:
    """Group user ids transitively connected by shared devices. Accepts raw or enriched events.

    A device is an (IP address, user agent) pair. A device with more than ``max_degree`` users, or
    a user with more than ``max_degree`` devices, is treated as public and creates no links. The
    ``group_id`` is the smallest user id in the group.
    """
    has_device = (F.col("ip_address") != "") & (F.col("user_agent") != "")
    device = F.when(has_device, F.struct("ip_address", "user_agent")).alias("device")
    user_devices = materialize(
        filter_user_events(events).select("user_id", device).distinct()
    )
    device_counts = user_devices.groupBy("user_id").agg(
        F.count("device").alias("devices")
    )
    valid_pairs = user_devices.filter(F.col("device").isNotNull())
    private_users = device_counts.filter(F.col("devices") <= max_degree).select(
        "user_id"
    )
    shared_devices = (
        valid_pairs.groupBy("device")
        .count()
        .filter(F.col("count").between(2, max_degree))
    )

    shared_pairs = materialize(
        salted_join(valid_pairs, shared_devices, ["device"], spread_by="user_id")
    )
    # Link each user to the device's smallest user id to connect them without generating all pairs.
    edges = salted_join(
        shared_pairs, private_users, ["user_id"], spread_by="device"
    ).select(
        F.col("user_id").alias("src"),
        F.min("user_id").over(Window.partitionBy("device")).alias("dst"),
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return device_counts.join(components, "user_id", "left").select(
        "user_id",
        F.coalesce("component", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        "devices",
    )
