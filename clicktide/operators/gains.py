"""Incremental deltas for distinct-user metrics.

Each operator takes a new batch's aggregates unioned with the existing state for the same users.
The ``known`` column flags the existing rows. Unlike per-batch distinct counts, deltas are additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.tallies import merged


def visitor_deltas(
    aggregates: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the batch's measures per key, with ``users`` counting the users new to that key."""
    is_new_user = F.col("user_id").isNotNull() & ~F.col("known")
    return (
        aggregates.groupBy(*key_cols, "user_id")
        .agg(*merged(*measures), F.bool_or("known").alias("known"))
        .filter(F.col(measures[0]).isNotNull())
        .groupBy(*key_cols)
        .agg(*merged(*measures), F.count_if(is_new_user).alias("users"))
    )


def funnel_deltas(aggregates: DataFrame) -> DataFrame:
    """Return (day_no, reached, users) for the steps users reached for the first time that day."""
    previous_depth = F.coalesce(F.max(F.when(F.col("known"), F.col("step"))), F.lit(-1))
    return (
        aggregates.groupBy("day_no", "user_id")
        .agg(F.max("step").alias("depth"), previous_depth.alias("depth_before"))
        .filter("depth > depth_before")
        .selectExpr("day_no", "explode(sequence(depth_before + 1, depth)) AS reached")
        .groupBy("day_no", "reached")
        .agg(F.count("*").alias("users"))
    )


def retention_deltas(aggregates: DataFrame, horizon_days: int) -> DataFrame:
    """Return (day_no, active_no, users) for each user's active-day pairs that include a new day."""
    horizon_window = (
        Window.partitionBy("user_id").orderBy("day_no").rangeBetween(0, horizon_days)
    )
    active_days = F.collect_list(F.struct("day_no", "known")).over(horizon_window)
    return (
        aggregates.groupBy("user_id", "day_no")
        .agg(F.bool_or("known").alias("known"))
        .withColumn("ahead", active_days)
        .select("day_no", "known", F.inline("ahead").alias("active_no", "active_known"))
        .filter("NOT (known AND active_known)")
        .groupBy("day_no", "active_no")
        .agg(F.count("*").alias("users"))
    )
