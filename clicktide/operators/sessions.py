"""Sessionization: split each user's events wherever inactivity exceeds the idle gap.

Events in the same gap-sized time slice always belong to the same session. A hot user's events are
therefore pre-aggregated into one span per slice, and only the spans (at most 48 per day with the
default gap) are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE_MS
from clicktide.operators.skew import HOT_KEY_THRESHOLD, transform_by_key_size
from clicktide.operators.tallies import filter_user_events
from clicktide.operators.timeline import time_slice

IDLE_GAP_MS = 30 * MINUTE_MS


def activity_spans(
    events: DataFrame, *measures: Column, gap_ms: int = IDLE_GAP_MS
) -> DataFrame:
    """Return (user_id, slice, start_ms, end_ms) and the given aggregates for each active slice."""
    return (
        filter_user_events(events)
        .groupBy("user_id", time_slice(gap_ms).alias("slice"))
        .agg(
            F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), *measures
        )
    )


def with_session_number(spans: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Add ``session_no``, starting at 1 for each user. Spans may overlap or be nested."""
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    latest_end = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("start_ms") - latest_end <= gap_ms
    return (
        spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(user_window).cast("int"))
        .drop("_opens")
    )


def user_sessions(
    events: DataFrame, gap_ms: int = IDLE_GAP_MS, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Aggregate enriched events into sessions with counts, entry and exit URLs and funnel depth."""

    def sessionize_regular_keys(df: DataFrame) -> DataFrame:
        return _aggregate_sessions(with_session_number(df, gap_ms))

    def sessionize_hot_keys(df: DataFrame) -> DataFrame:
        numbered_spans = with_session_number(activity_spans(df, gap_ms=gap_ms), gap_ms)
        page_spans = _aggregate_page_spans(
            df.withColumn("slice", time_slice(gap_ms)), "slice"
        )
        return _aggregate_sessions(
            page_spans.join(
                numbered_spans.select("user_id", "slice", "session_no"),
                ["user_id", "slice"],
            )
        )

    event_spans = filter_user_events(events).withColumns(
        dict.fromkeys(["start_ms", "end_ms"], F.col("ts_ms"))
    )
    return transform_by_key_size(
        event_spans, "user_id", sessionize_regular_keys, sessionize_hot_keys, hot_rows
    )


def _aggregate_page_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy("user_id", group_col, "page_url").agg(
        *_time_bounds(), F.sum("events").alias("events"), F.max("step").alias("step")
    )


def _aggregate_sessions(numbered_spans: DataFrame) -> DataFrame:
    def page_visit_struct(time_col: str) -> Column:
        return F.when(F.col("page_url").isNotNull(), F.struct(time_col, "page_url"))

    return (
        _aggregate_page_spans(numbered_spans, "session_no")
        .groupBy("user_id", "session_no")
        .agg(
            *_time_bounds(),
            F.sum("events").alias("events"),
            F.count("page_url").alias("pages"),
            F.min(page_visit_struct("start_ms"))["page_url"].alias("entry_url"),
            F.max(page_visit_struct("end_ms"))["page_url"].alias("exit_url"),
            F.max("step").alias("max_step"),
        )
    )


def _time_bounds() -> list[Column]:
    return [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
