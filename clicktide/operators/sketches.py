"""Approximate metrics from bounded-size sketches, for when exact counting is too expensive.

A large scan has hundreds of thousands of tasks, each producing its own sketch. Large sketches are
therefore merged in two stages, first within buckets of partitions, so no task receives them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import day_key
from clicktide.operators.tallies import filter_page_events, filter_user_events

# A theta sketch keeps 2^16 hashes (about 512 KB): exact below that count, 0.4% standard error above.
VISITOR_SKETCH_BITS = 16
# A HyperLogLog sketch has up to 2^13 registers (about 8 KB), with a standard error of 1.1%.
PAGE_SKETCH_BITS = 13
# A KLL sketch of this size takes about 100 KB, with a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_000

_SKETCH_BUCKETS = 512


def daily_visitor_sketches(
    events: DataFrame, bits: int = VISITOR_SKETCH_BITS
) -> DataFrame:
    """Return (day, day_no, pv, visitors) with exact views and a theta sketch of each day's users.

    Theta sketches support both intersection and union, so they can estimate retention and reach.
    """
    return (
        _with_sketch_bucket(filter_user_events(events))
        .groupBy("day_no", "lane")
        .agg(
            F.sum("views").alias("pv"),
            F.theta_sketch_agg(_user_hash(), bits).alias("visitors"),
        )
        .groupBy("day_no")
        .agg(
            F.sum("pv").alias("pv"),
            F.theta_union_agg("visitors", bits).alias("visitors"),
        )
        .withColumn("day", day_key(F.col("day_no")))
    )


def estimate_range_visitors(
    sketches: DataFrame,
    spans: Sequence[int] = (1, 7, 30),
    bits: int = VISITOR_SKETCH_BITS,
) -> DataFrame:
    """Compute exact views and estimated users over trailing ``spans`` of days, per sketched day."""
    day_no = F.col("day_no")
    end_days = sketches.select(day_no.alias("end_no"), F.col("day").alias("end_day"))
    return (
        sketches.withColumn("span_days", F.explode(F.lit(list(spans))))
        .withColumn(
            "end_no", F.explode(F.sequence(day_no, day_no + F.col("span_days") - 1))
        )
        .join(end_days, "end_no")
        .groupBy("end_day", "span_days")
        .agg(
            F.sum("pv").alias("pv"),
            F.theta_sketch_estimate(F.theta_union_agg("visitors", bits)).alias(
                "uv_estimate"
            ),
        )
    )


def estimate_retention(sketches: DataFrame, horizon: int = 30) -> DataFrame:
    """Estimate base-day users and those retained on each sketched day up to ``horizon`` later."""
    day_no = F.col("day_no")
    base_sketches = sketches.select(
        F.col("day").alias("base_day"),
        F.col("visitors").alias("base_visitors"),
        F.theta_sketch_estimate("visitors").alias("base_estimate"),
        F.explode(F.sequence(day_no + 1, day_no + horizon)).alias("day_no"),
    )
    retained_users = F.theta_sketch_estimate(
        F.theta_intersection("base_visitors", "visitors")
    )
    return base_sketches.join(sketches, "day_no").select(
        "base_day",
        F.col("day").alias("active_day"),
        "base_estimate",
        F.least(retained_users, "base_estimate").alias("users_estimate"),
    )


def estimate_page_visitors(
    events: DataFrame, bits: int = PAGE_SKETCH_BITS
) -> DataFrame:
    """Compute exact views and estimated users per day and URL in one shuffle without user ids."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_user_hash(), bits))
    return (
        filter_page_events(events)
        .groupBy("day_no", F.col("page_url").alias("url"))
        .agg(
            F.sum("views").alias("pv"),
            F.least(estimate, F.count("user_id")).alias("users_estimate"),
        )
        .select(day_key(F.col("day_no")).alias("day"), "url", "pv", "users_estimate")
    )


def heavy_hitters(
    events: DataFrame, fields: Sequence[str], share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the values that make up at least ``share`` of each field's non-null rows, in one scan.

    No value below ``share - error`` is reported, and the count error is less than ``error`` of the
    total. Each task shuffles one frequent-items sketch per field instead of its rare values.
    """
    if not 0 < error < share <= 1:
        raise ValueError("share and error must satisfy 0 < error < share <= 1")
    # Tracking n items keeps the count error below 3.5 / n of the total, here at most error / 2.
    max_items_tracked = F.lit(int(8 / error))
    top_k = F.lit(int(1 / (share - error)) + 1)
    field_summaries = [
        F.struct(
            F.lit(field).alias("field"),
            F.count(field).alias("total"),
            F.call_function(
                "approx_top_k_accumulate", F.col(field), max_items_tracked
            ).alias("sketch"),
        )
        for field in fields
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        _with_sketch_bucket(events)
        .groupBy("lane")
        .agg(F.array(*field_summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .groupBy("field")
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select(
            "field",
            "total",
            F.inline(top_items).alias("field_value", "events_estimate"),
        )
        .filter(F.col("field_value").isNotNull())
        .filter(F.col("events_estimate") >= F.col("total") * (share - error / 2))
        .select("field", "field_value", "total", "events_estimate")
    )


def estimate_dwell_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Estimate dwell time percentiles per day and over ``all`` days, without interpolation."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch", sketch_size), fractions
    )
    return (
        _with_sketch_bucket(events.filter(F.col("duration_ms") >= 0))
        .groupBy("day_no", "lane")
        .agg(
            F.count("*").alias("known_count"),
            F.kll_sketch_agg_bigint("duration_ms", sketch_size).alias("sketch"),
        )
        .rollup("day_no")
        .agg(F.sum("known_count").alias("known_count"), quantiles.alias("at"))
        .select(
            F.coalesce(day_key(F.col("day_no")), F.lit("all")).alias("day"),
            "known_count",
            *[
                F.col("at")[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _SKETCH_BUCKETS)


def _user_hash() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid user ids.
    return F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
