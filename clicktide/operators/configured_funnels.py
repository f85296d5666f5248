"""Compute multiple funnels in one pass from a config table of (funnel, step, step_url) rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicktide.functions.times import day_key
from clicktide.functions.web import funnel_step
from clicktide.operators.funnels import with_conversion_rate
from clicktide.operators.tallies import filter_page_events, filter_user_events


def compute_configured_funnels(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute daily user counts and conversion rates for every step of every funnel.

    ``steps`` is hand-written configuration that does not grow with traffic. It is collected and
    converted to column expressions, so all funnels share one scan and one shuffle of the events.
    """
    depths = _compute_funnel_depths(
        filter_user_events(filter_page_events(events)), steps.collect()
    )
    funnels = (
        depths.groupBy("funnel", "day_no", "depth")
        .agg(F.count("*").alias("users"))
        .join(steps, "funnel")
        .filter(F.col("depth") >= F.col("step"))
        .groupBy(
            "funnel",
            day_key(F.col("day_no")).alias("day"),
            "step",
            F.col("step_url").alias("url"),
        )
        .agg(F.sum("users").alias("users"))
    )
    return with_conversion_rate(funnels, ["funnel", "day"])


def _compute_funnel_depths(visits: DataFrame, listed: list[Row]) -> DataFrame:
    steps_by_funnel = defaultdict(list)
    for row in listed:
        steps_by_funnel[row["funnel"]].append((row["step"], row["step_url"]))
    depth_exprs = [
        F.struct(
            F.lit(name).alias("funnel"),
            F.max(funnel_step(F.col("page_url"), steps)).alias("depth"),
        )
        for name, steps in steps_by_funnel.items()
    ]
    return (
        visits.groupBy("day_no", "user_id")
        .agg(
            F.array(*depth_exprs)
            .cast("array<struct<funnel: string, depth: int>>")
            .alias("depths")
        )
        .select("day_no", F.inline("depths"))
    )
