"""Conversion funnels. All operators take enriched events.

Unless stated otherwise, a user's funnel depth for a day is the highest step they visited. The user
is counted in every step up to that depth, including any they skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.measures import conversion_rate, floor_mean
from clicktide.functions.times import day_key
from clicktide.functions.web import (
    DIRECT_SOURCE,
    classify_device,
    external_referrer_host,
)
from clicktide.operators.skew import HOT_KEY_THRESHOLD, transform_by_key_size
from clicktide.operators.tallies import condense, filter_user_events
from clicktide.operators.timeline import with_balanced_slices
from clicktide.settings import FUNNEL_STEPS


def funnel_stats(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Return (day, step, url, users), counting the users who reached each step or a later one.

    ``steps`` must match the steps used to enrich the events.
    """
    return (
        _filter_funnel_events(events)
        .groupBy("day_no", "user_id")
        .agg(F.max("step").alias("depth"))
        .select("day_no", F.explode(F.sequence(F.lit(0), "depth")).alias("step"))
        .groupBy("day_no", "step")
        .agg(F.count("*").alias("users"))
        .select(
            day_key(F.col("day_no")).alias("day"),
            "step",
            F.get(F.lit(list(steps)), "step").alias("url"),
            "users",
        )
    )


def with_conversion_rate(
    funnel: DataFrame, group: Sequence[str] = ("day",)
) -> DataFrame:
    """Add ``rate``: each step's user count as a percentage of the previous available step's."""
    previous_users = F.lag("users").over(Window.partitionBy(*group).orderBy("step"))
    return funnel.withColumn("rate", conversion_rate(F.col("users"), previous_users))


def funnel_by_source(
    events: DataFrame, own_host: str, step_count: int = len(FUNNEL_STEPS)
) -> DataFrame:
    """Count daily users, in total and per step, by each user's first external referrer that day."""
    host = F.col("host")
    first_touch = F.min(F.when(host.isNotNull(), F.struct("ts_ms", host)))
    return (
        filter_user_events(events)
        .groupBy(
            "day_no",
            "user_id",
            external_referrer_host(F.col("referrer"), own_host).alias("host"),
        )
        .agg(F.min("ts_ms").alias("ts_ms"), F.max("step").alias("step"))
        .groupBy("day_no", "user_id")
        .agg(
            F.coalesce(first_touch["host"], F.lit(DIRECT_SOURCE)).alias("source"),
            F.max("step").alias("depth"),
        )
        .groupBy(day_key(F.col("day_no")).alias("day"), "source")
        .agg(F.count("*").alias("users"), *_step_user_counts(step_count))
    )


def funnel_by_device(
    events: DataFrame, step_count: int = len(FUNNEL_STEPS)
) -> DataFrame:
    """Count daily views, visitors and step users by device type; users count once per type used."""
    return (
        condense(
            filter_user_events(events),
            ["day_no", "user_id", "user_agent"],
            ["views", "step"],
        )
        .groupBy(
            "day_no", classify_device(F.col("user_agent")).alias("device"), "user_id"
        )
        .agg(F.sum("views").alias("pv"), F.max("step").alias("depth"))
        .groupBy(day_key(F.col("day_no")).alias("day"), "device")
        .agg(
            F.sum("pv").alias("pv"),
            F.count("*").alias("uv"),
            *_step_user_counts(step_count),
        )
    )


def ordered_funnel(
    events: DataFrame,
    step_count: int = len(FUNNEL_STEPS),
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Count users who completed the steps in order within a day, with the mean time since step 0.

    A step is reached at its earliest event strictly after the previous step was reached. To limit
    skew, events of hot users are first pruned per time slice. The user's funnel position at the
    start of a slice is unknown, so each slice keeps the candidates for every possible start step.
    """

    def prune_hot_users(hot_events: DataFrame) -> DataFrame:
        sliced = with_balanced_slices(hot_events.distinct(), "user_id", "ts_ms")
        slice_window = Window.partitionBy("user_id", "day_no", "_slice")
        return _funnel_chain_events(
            sliced, slice_window, range(step_count), step_count
        ).drop("_slice")

    funnel_events = _filter_funnel_events(events).select(
        "user_id", "day_no", "ts_ms", "step"
    )
    candidates = transform_by_key_size(
        funnel_events, "user_id", lambda df: df, prune_hot_users, hot_rows
    )
    user_day_window = Window.partitionBy("user_id", "day_no")
    return (
        _funnel_chain_events(candidates, user_day_window, [0], step_count)
        .withColumn("elapsed", F.col("ts_ms") - F.min("ts_ms").over(user_day_window))
        .distinct()
        .groupBy("day_no", "step")
        .agg(
            F.count("*").alias("users"),
            floor_mean(F.sum("elapsed"), F.count("*")).alias("avg_elapsed_ms"),
        )
        .select(
            day_key(F.col("day_no")).alias("day"), "step", "users", "avg_elapsed_ms"
        )
    )


def _funnel_chain_events(
    funnel_events: DataFrame,
    window: WindowSpec,
    start_steps: Sequence[int],
    step_count: int,
) -> DataFrame:
    """Return the events that advance an ordered step sequence from any of ``start_steps``."""
    ts_ms, step = F.col("ts_ms"), F.col("step")
    df, advances_funnel = funnel_events, F.lit(False)
    for offset in range(step_count):
        reached_at_cols = {}
        for start in (start for start in start_steps if start + offset < step_count):
            is_expected_step = step == start + offset
            is_after_previous = (
                ts_ms > F.col(f"from_{start}_after_{offset - 1}")
                if offset
                else F.lit(True)
            )
            col_name = f"from_{start}_after_{offset}"
            reached_at_cols[col_name] = F.min(
                F.when(is_expected_step & is_after_previous, ts_ms)
            ).over(window)
            advances_funnel |= is_expected_step & (ts_ms == F.col(col_name))
        df = df.withColumns(reached_at_cols)
    return df.filter(advances_funnel).select(funnel_events.columns)


def _filter_funnel_events(events: DataFrame) -> DataFrame:
    return filter_user_events(events).filter(F.col("step").isNotNull())


def _step_user_counts(step_count: int) -> list[Column]:
    return [
        F.count_if(F.col("depth") >= step).alias(f"step{step}_users")
        for step in range(step_count)
    ]
