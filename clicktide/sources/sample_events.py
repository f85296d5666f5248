"""Generate synthetic events at any scale, for testing a deployment before real traffic arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import DAY_MS
from clicktide.settings import FUNNEL_STEPS

# The pages, event types and referrers that sample events are drawn from.
SAMPLE_PAGES = (
    *FUNNEL_STEPS,
    *(f"/products/shelf-{n % 3}/item-{n}" for n in range(12)),
)
SAMPLE_EVENT_TYPES = ("page_view", "click", "search", "purchase")
SAMPLE_REFERRERS = (
    "https://search.example",
    "https://news.example",
    "https://social.example",
    "",
)


def generate_sample_events(
    spark: SparkSession,
    num_events: int,
    end_ms: int,
    days: int = 1,
    users: int = 10,
    pages: Sequence[str] = SAMPLE_PAGES,
    seed: int = 0,
) -> DataFrame:
    """Generate events spread evenly over the ``days`` 24-hour periods before ``end_ms``.

    Values are derived from a hash of the row ID, so task retries are deterministic.
    """

    def random_int(field: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed), F.lit(field)), F.lit(upper_bound))

    def random_choice(field: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), random_int(field, len(values)).cast("int")
        ).alias(field)

    return spark.range(num_events).select(
        F.format_string("user_%03d", random_int("user_id", users) + 1).alias("user_id"),
        random_choice("event_type", SAMPLE_EVENT_TYPES),
        random_choice("page_url", pages),
        random_choice("referrer", SAMPLE_REFERRERS),
        F.format_string("203.0.113.%d", random_int("ip_address", 255)).alias(
            "ip_address"
        ),
        F.lit("SampleBrowser/1.0 (Desktop)").alias("user_agent"),
        (end_ms - 1 - F.col("id") % days * DAY_MS - random_int("ts_ms", DAY_MS)).alias(
            "ts_ms"
        ),
        (1_000 + random_int("duration_ms", 59_000)).alias("duration_ms"),
    )
