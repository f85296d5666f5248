"""Event enrichment and mergeable measures, the common input of all analyses.

:func:`enrich_events` turns each event into a single-event partial aggregate, and :func:`condense`
rolls those up to any coarser grain. The core analyses sum measure columns instead of counting rows,
so the same code handles raw events in batch runs and stored partial aggregates in incremental runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.measures import exact_sum, floor_mean, split_bigint
from clicktide.functions.times import (
    DAY_MS,
    HOUR_MS,
    is_supported_timestamp,
    period_index,
    to_local_time_ms,
)
from clicktide.functions.web import funnel_step
from clicktide.settings import DEFAULTS, Settings

# Event columns required to build the aggregates.
AGGREGATE_INPUT_COLUMNS = ("user_id", "event_type", "page_url", "ts_ms", "duration_ms")

DIMENSION_TYPES = {
    "day_no": "bigint",
    "hour_no": "bigint",
    "user_id": "string",
    "page_url": "string",
    "active_no": "bigint",
    "reached": "int",
}

# Known dwell time, split into parts that can be summed without overflow.
DWELL_PARTS = ("dwell_low", "dwell_middle", "dwell_high")

# Each measure's data type and the aggregate function that merges its partial values.
MEASURES = {
    "events": ("bigint", F.sum),
    "views": ("bigint", F.sum),
    **dict.fromkeys(DWELL_PARTS, ("bigint", F.sum)),
    "dwell_count": ("bigint", F.sum),
    "first_ts_ms": ("bigint", F.min),
    "last_ts_ms": ("bigint", F.max),
    "step": ("int", F.max),
    "users": ("bigint", F.sum),
}


def enrich_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep events with a valid timestamp and add day, hour, funnel step and measure columns."""
    has_valid_timestamp = is_supported_timestamp(
        to_local_time_ms(F.col("ts_ms"), settings.zone)
    )
    return events.filter(has_valid_timestamp).withColumns(enrichment_columns(settings))


def enrichment_columns(settings: Settings) -> dict[str, Column]:
    """Return the columns :func:`enrich_events` adds. Invalid timestamps get a null day and hour."""
    ts_ms = F.col("ts_ms")
    duration = F.col("duration_ms")
    local_ts_ms = to_local_time_ms(ts_ms, settings.zone)
    local_ts_ms = F.when(is_supported_timestamp(local_ts_ms), local_ts_ms)
    views = F.lit(1)
    if settings.view_types is not None:
        views = F.when(F.col("event_type").isin(*settings.view_types), 1).otherwise(0)
    return {
        "day_no": period_index(local_ts_ms, DAY_MS),
        "hour_no": period_index(local_ts_ms, HOUR_MS),
        "events": F.lit(1),
        "views": views,
        **dict(
            zip(DWELL_PARTS, split_bigint(F.greatest(duration, F.lit(0))), strict=True)
        ),
        "dwell_count": F.when(duration >= 0, 1).otherwise(0),
        "first_ts_ms": ts_ms,
        "last_ts_ms": ts_ms,
        "step": funnel_step(F.col("page_url"), enumerate(settings.funnel_steps)),
    }


def condense(
    df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the measures to one row per combination of dimensions."""
    if not measures:
        return df.select(*dimensions).distinct()
    return df.groupBy(*dimensions).agg(*merged(*measures))


def merged(*measures: str) -> list[Column]:
    """Return the aggregate expression that merges each measure, aliased to the measure's name."""
    return [MEASURES[name][1](name).alias(name) for name in measures]


def mean_duration() -> Column:
    """Return ``avg_duration``, the floored mean of known dwell times, or null if there are none."""
    return floor_mean(exact_sum(DWELL_PARTS), F.sum("dwell_count")).alias(
        "avg_duration"
    )


def filter_user_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``. The empty string is a valid user id."""
    return events.filter(F.col("user_id").isNotNull())


def filter_page_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``page_url``. The empty string is a valid URL."""
    return events.filter(F.col("page_url").isNotNull())


def filter_day_range(
    events: DataFrame, first_day_no: int, last_day_no: int
) -> DataFrame:
    """Filter enriched events to an inclusive range of days."""
    # UTC offsets are under a day, so this looser ts_ms filter is safe and pushes down to the scan.
    pushdown_filter = F.col("ts_ms").between(
        (first_day_no - 1) * DAY_MS, (last_day_no + 2) * DAY_MS
    )
    return events.filter(
        pushdown_filter & F.col("day_no").between(first_day_no, last_day_no)
    )


def user_days(events: DataFrame) -> DataFrame:
    """Return one (user_id, day_no) row for each day on which a user was active."""
    return filter_user_events(events).select("user_id", "day_no").distinct()
