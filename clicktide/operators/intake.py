"""Validation rules for requests posted to the collector.

The ``event`` endpoint accepts a single event and requires a non-blank user id. The ``batch``
endpoint accepts an array, validates each element independently and allows blank user ids. Both
require a timestamp in the years 1 to 9999. Late events are always accepted, and repeated requests
are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.event_json import EVENT_COLUMNS, serialize_event
from clicktide.functions.text import is_blank
from clicktide.functions.times import is_supported_timestamp, utc_day_key
from clicktide.operators.parsing import parse_bodies

ENDPOINTS = ("event", "batch")


def event_rejection_reason(user_id: Column, ts_ms: Column, strict: Column) -> Column:
    """Return an event's rejection reason, or null if valid. ``strict`` rejects blank user ids."""
    is_missing_user = user_id.isNull() | (strict & is_blank(user_id))
    return F.when(is_missing_user, "no_user").when(
        ts_ms.isNull() | ~is_supported_timestamp(ts_ms), "no_time"
    )


def validate_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per request, with a request-level ``refusal`` or a ``reason`` per bad event.

    Only rejected requests keep their body. ``passthrough_cols`` are included unchanged.
    """
    is_single_event = F.col("endpoint") == "event"

    def with_reason(event: Column) -> Column:
        return event.withField(
            "reason",
            event_rejection_reason(event["user_id"], event["ts_ms"], is_single_event),
        )

    request_error = (
        F.when(~F.col("endpoint").isin(*ENDPOINTS), "unknown_endpoint")
        .when(
            F.col("events").isNull() | (is_single_event == F.col("is_array")),
            "malformed",
        )
        .when(F.size("events") == 0, "empty")
    )
    return parse_bodies(requests).select(
        "request_id",
        "endpoint",
        *passthrough_cols,
        request_error.alias("refusal"),
        F.when(request_error.isNotNull(), F.col("body")).alias("body"),
        F.when(request_error.isNull(), F.transform("events", with_reason)).alias(
            "events"
        ),
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the valid events with their request id and their index within the request."""
    is_valid = F.col("refusal").isNull() & F.col("reason").isNull()
    events = _explode_events(validated).filter(is_valid)
    return events.select("request_id", "event_index", *EVENT_COLUMNS)


def get_rejects(validated: DataFrame) -> DataFrame:
    """Return rejected requests and events with reason and JSON text; requests have a null index."""
    payload = F.when(F.col("refusal").isNull(), serialize_event()).otherwise(
        F.col("body")
    )
    return (
        _explode_events(validated)
        .withColumn("reason", F.coalesce("refusal", "reason"))
        .filter(F.col("reason").isNotNull())
        .select("request_id", "event_index", "reason", payload.alias("text"))
    )


def receipts(validated: DataFrame) -> DataFrame:
    """Build the response for each request.

    A batch has status ``ok``, with success and failure counts. A single event has status
    ``accepted``, with its user, timestamp and log directory. Any other status is a rejection reason.
    """
    is_single_event = F.col("endpoint") == "event"
    first_event = F.get("events", 0)
    status = F.coalesce(
        "refusal",
        F.when(is_single_event, F.coalesce(first_event["reason"], F.lit("accepted"))),
        F.lit("ok"),
    )
    accepted_event = F.when(status == "accepted", first_event)
    total_count = F.coalesce(F.array_size("events"), F.lit(0)).cast("bigint")
    failed_count = F.coalesce(
        F.array_size(F.array_compact("events.reason")), F.lit(0)
    ).cast("bigint")
    return validated.select(
        "request_id",
        "endpoint",
        status.alias("status"),
        total_count.alias("total"),
        (total_count - failed_count).alias("success"),
        failed_count.alias("failed"),
        accepted_event["user_id"].alias("user_id"),
        accepted_event["ts_ms"].alias("ts_ms"),
        utc_day_key(accepted_event["ts_ms"], "/").alias("log_dir"),
    )


def _explode_events(validated: DataFrame) -> DataFrame:
    request_cols = ["request_id", "refusal", "body"]
    exploded_event = F.posexplode_outer("events").alias("event_index", "event")
    return validated.select(*request_cols, exploded_event).select(
        *request_cols, "event_index", "event.*"
    )
