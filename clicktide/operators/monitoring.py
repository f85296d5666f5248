"""Pipeline monitoring: rejection counts, late-arriving data and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import (
    DAY_MS,
    HOUR_MS,
    day_key,
    to_epoch_ms,
    period_index,
    utc_day_key,
)
from clicktide.operators.intake import validate_requests


def ingestion_outcome_counts(requests: DataFrame) -> DataFrame:
    """Count requests and events per UTC arrival day, endpoint and outcome.

    The outcome is ``accepted`` or a rejection reason. Request-level rejections count zero events.
    """
    event_outcomes = F.transform(
        "events.reason", lambda reason: F.coalesce(reason, F.lit("accepted"))
    )
    outcomes = F.col("outcomes")
    occurrences = F.size(outcomes) - F.size(F.array_remove(outcomes, F.col("outcome")))
    return (
        validate_requests(requests, "received_at")
        .withColumn("outcomes", F.coalesce(event_outcomes, F.array("refusal")))
        .withColumn("outcome", F.explode(F.array_distinct(outcomes)))
        .groupBy(
            utc_day_key(to_epoch_ms(F.col("received_at"))).alias("day"),
            "endpoint",
            "outcome",
        )
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.when(F.col("refusal").isNull(), occurrences).otherwise(0)).alias(
                "events"
            ),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Summarise arrival delays of enriched events per day, to show when its metrics become final.

    ``after_midnight`` counts events that arrived on a later UTC day, which a nightly run misses.
    """
    arrival_ms = to_epoch_ms(F.col("received_at"))
    delay_ms = arrival_ms - F.col("ts_ms")
    next_midnight_ms = (period_index(F.col("ts_ms"), DAY_MS) + 1) * DAY_MS
    metrics = {
        "events": F.count("*"),
        "clock_ahead": F.count_if(delay_ms < 0),
        "over_an_hour": F.count_if(delay_ms > HOUR_MS),
        "over_a_day": F.count_if(delay_ms > DAY_MS),
        "after_midnight": F.count_if(arrival_ms >= next_midnight_ms),
        "longest_delay_ms": F.max(delay_ms),
    }
    return (
        events.groupBy("day_no")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(day_key(F.col("day_no")).alias("day"), *metrics)
    )


def find_inconsistencies(
    daily: DataFrame, hourly: DataFrame, retention: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Return (day, rule, found, bound) for each consistency rule the stored results violate.

    A violation indicates a manual edit or a partial run, and the day should be reprocessed. A rule
    is checked only where both of its metrics are present.
    """
    hourly_rollup = hourly.groupBy("day").agg(
        F.sum("pv").alias("hours_pv"),
        F.max("uv").alias("peak_uv"),
        F.sum("uv").alias("hours_uv"),
    )
    cohort_sizes = retention.filter(F.col("base_day") == F.col("active_day")).select(
        F.col("base_day").alias("day"), F.col("users").alias("base_users")
    )
    previous_users = F.lag("users").over(Window.partitionBy("day").orderBy("step"))
    funnel_summary = (
        funnel.withColumn("rises", F.col("users") > previous_users)
        .groupBy("day")
        .agg(
            F.max("users").alias("funnel_users"),
            F.count_if("rises").alias("rising_steps"),
        )
    )

    def check_rule(
        rule: str, actual_col: str, bound: Column, exact: bool = False
    ) -> Column:
        is_violated = F.col(actual_col) != bound if exact else F.col(actual_col) > bound
        violation_fields = [
            F.lit(rule).alias("rule"),
            F.col(actual_col).alias("found"),
            bound.alias("bound"),
        ]
        return F.when(is_violated, F.struct(*violation_fields))

    pv, uv = F.col("pv"), F.col("uv")
    checks = F.array(
        check_rule("visitors_within_views", "uv", pv),
        check_rule("hours_add_up", "hours_pv", pv, exact=True),
        check_rule("hour_visitors_within_day", "peak_uv", uv),
        check_rule("day_visitors_within_hours", "uv", F.col("hours_uv")),
        check_rule("retention_starts_at_visitors", "base_users", uv, exact=True),
        check_rule("funnel_within_visitors", "funnel_users", uv),
        check_rule("funnel_narrows", "rising_steps", F.lit(0).cast("bigint")),
    )
    return (
        daily.join(hourly_rollup, "day", "full")
        .join(cohort_sizes, "day", "full")
        .join(funnel_summary, "day", "full")
        .select("day", F.inline(F.array_compact(checks)))
    )
