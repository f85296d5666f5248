"""User retention and lifecycle metrics, computed from enriched events.

Events are first reduced to one row per user and day, so a window partitioned by user holds at most
one row per calendar day regardless of the user's event count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.times import day_key, to_epoch_day
from clicktide.operators.tallies import filter_user_events, filter_day_range, user_days

NO_STEP = -1


def retention_matrix(
    events: DataFrame, horizon: int = 7, first_seen: bool = False
) -> DataFrame:
    """Count users active on both ``base_day`` and ``active_day``, 0 to ``horizon`` days apart.

    Every active day of a user is a base day, or only the earliest if ``first_seen`` is set.
    """
    return _count_retained_users(events, horizon, first_seen).select(
        day_key(F.col("day_no")).alias("base_day"),
        day_key(F.col("active_no")).alias("active_day"),
        "users",
    )


def with_retention_rate(matrix: DataFrame) -> DataFrame:
    """Add ``rate``, the retained users as a fraction of the base day's users."""
    base_users = F.max(F.when(F.col("base_day") == F.col("active_day"), F.col("users")))
    return matrix.withColumn(
        "rate",
        F.try_divide(F.col("users"), base_users.over(Window.partitionBy("base_day"))),
    )


def cohort_retention(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Count the users of each first-seen cohort who are active 0 to ``horizon`` days later."""
    offset = (F.col("active_no") - F.col("day_no")).cast("int")
    users_by_offset = F.map_from_entries(F.collect_list(F.struct(offset, "users")))
    cohort_users = F.element_at("by_offset", 0)
    retained_users = F.coalesce(F.try_element_at("by_offset", "day_offset"), F.lit(0))
    return (
        _count_retained_users(events, horizon, first_seen=True)
        .groupBy("day_no")
        .agg(users_by_offset.alias("by_offset"))
        .withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
        .select(
            day_key(F.col("day_no")).alias("cohort_day"),
            "day_offset",
            cohort_users.alias("cohort_users"),
            retained_users.alias("users"),
            (retained_users / cohort_users).alias("rate"),
        )
    )


def active_days_around(
    events: DataFrame, base_date: date, lookback_days: int, horizon: int = 7
) -> DataFrame:
    """List each user's active days from ``lookback_days`` before a date to ``horizon`` after it."""
    return (
        user_days(
            filter_day_range(
                events,
                to_epoch_day(base_date) - lookback_days,
                to_epoch_day(base_date) + horizon,
            )
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(day_key(F.col("day_no")))).alias("active_days")
        )
        .withColumn("day_count", F.size("active_days"))
    )


def rolling_active_users(
    events: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Compute exact DAU, trailing WAU and MAU, and stickiness for each day with events.

    Each window counts a user once, through their most recent active day. That day applies until
    their next one, so one histogram of (day, days until next activity) serves all window sizes.
    """
    day_no = F.col("day_no")
    age = F.col("age")
    users = F.col("users")
    span_days = F.least(
        F.lead(day_no).over(_user_days_window()) - day_no,
        F.lit(max(week_days, month_days)),
    )
    window_sizes = {"dau": 1, "wau": week_days, "mau": month_days}
    return (
        user_days(events)
        .withColumn("span", span_days)
        .groupBy("day_no", "span")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy((day_no + age).alias("day_no"))
        .agg(
            *[
                F.sum(F.when(age < days, users)).alias(name)
                for name, days in window_sizes.items()
            ]
        )
        .filter(F.col("dau").isNotNull())
        .select(day_key(day_no).alias("day"), *window_sizes)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained (also active the previous day), returning and lapsed users per day."""
    gap_days = F.col("absence")
    day_no = F.col("day_no")
    is_active_next_day = F.lead(day_no).over(_user_days_window()).eqNullSafe(day_no + 1)
    stage = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 1, "retained")
        .otherwise("returning")
    )
    active_row = F.struct(day_no, stage.alias("stage"))
    lapsed_row = F.struct((day_no + 1).alias("day_no"), F.lit("lapsed").alias("stage"))
    stages = ("new", "retained", "returning", "lapsed")
    return (
        user_days(events)
        .withColumns(
            {
                "absence": day_no - F.lag(day_no).over(_user_days_window()),
                "stays": is_active_next_day,
            }
        )
        .select(
            F.inline(
                F.array_compact(
                    F.array(active_row, F.when(~F.col("stays"), lapsed_row))
                )
            )
        )
        .groupBy("day_no")
        .agg(
            F.count_if(F.col("stage") != "lapsed").alias("uv"),
            *[
                F.count_if(F.col("stage") == name).alias(f"{name}_users")
                for name in stages
            ],
        )
        .filter(F.col("uv") > 0)
        .select(
            day_key(day_no).alias("day"), "uv", *[f"{name}_users" for name in stages]
        )
    )


def retention_by_depth(events: DataFrame, horizon: int = 7) -> DataFrame:
    """Count users per day and funnel depth, with next-day and within-``horizon`` retention."""
    days_to_return = F.lead("day_no").over(_user_days_window()) - F.col("day_no")
    return (
        filter_user_events(events)
        .groupBy("user_id", "day_no")
        .agg(F.coalesce(F.max("step"), F.lit(NO_STEP)).alias("depth"))
        .withColumn("wait", days_to_return)
        .groupBy("day_no", "depth")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("wait") == 1).alias("back_next_day"),
            F.count_if(F.col("wait") <= horizon).alias("back_within_week"),
        )
        .select(
            day_key(F.col("day_no")).alias("day"),
            "depth",
            "users",
            "back_next_day",
            "back_within_week",
        )
    )


def _user_days_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("day_no")


def _count_retained_users(
    events: DataFrame, horizon: int, first_seen: bool
) -> DataFrame:
    days_ahead = F.collect_list("day_no").over(
        _user_days_window().rangeBetween(0, horizon)
    )
    base_days = user_days(events).withColumn("days_ahead", days_ahead)
    if first_seen:
        is_first = F.lag("day_no").over(_user_days_window()).isNull()
        base_days = base_days.withColumn("is_first", is_first).filter("is_first")
    return (
        base_days.select("day_no", F.explode("days_ahead").alias("active_no"))
        .groupBy("day_no", "active_no")
        .agg(F.count("*").alias("users"))
    )
