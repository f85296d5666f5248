"""Answer batches of query requests against the stored result tables.

Requests come from :func:`validate_requests`. Stored rows come from a result table and include
``row_key``. The four summary tables grow only with the date range, so they use plain joins that
Spark can broadcast once it knows their size. The page table grows with the site and many requests
share the same join key, so it uses salted joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.times import iso_date_to_day_key
from clicktide.operators.funnels import with_conversion_rate
from clicktide.operators.pages import rank_pages_by_views
from clicktide.operators.ranking import get_group_limit_threshold
from clicktide.operators.skew import salted_join
from clicktide.runtime import checkpoint
from clicktide.settings import FUNNEL_STEPS

DEFAULT_LIMIT = 10

_DAILY_METRICS = ("pv", "uv", "avg_duration", "total_events")
_PAGE_METRICS = ("pv", "avg_duration", "unique_users")
# Maximum number of ranks in one tier of a day's page ranking.
_RANKS_PER_TIER = 4096


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate requests and add the parsed ``day``, ``start_day``, ``end_day`` and ``row_limit``.

    Invalid requests get a non-null ``reason`` and a null ``day``.
    """
    route = F.col("route")
    limit_text = F.col("limit_text")
    row_limit = F.when(limit_text.isNull() | (limit_text == ""), DEFAULT_LIMIT).when(
        limit_text.rlike(r"\A[0-9]+\z"), limit_text.try_cast("int")
    )
    is_range = route == "daily_range"
    reason = (
        F.when(is_range & F.col("start_day").isNull(), "bad_start")
        .when(is_range & F.col("end_day").isNull(), "bad_end")
        .when(is_range & (F.col("start_day") > F.col("end_day")), "start_after_end")
        .when(~is_range & F.col("day").isNull(), "bad_date")
        .when((route == "page_detail") & F.col("url").isNull(), "no_url")
        .when((route == "top_pages") & F.col("row_limit").isNull(), "bad_limit")
    )
    parsed_cols = {
        "day": iso_date_to_day_key(F.col("date_text")),
        "start_day": iso_date_to_day_key(F.col("start_text")),
        "end_day": iso_date_to_day_key(F.col("end_text")),
        "row_limit": row_limit,
    }
    return (
        requests.withColumns(parsed_cols)
        .withColumn("reason", reason)
        .withColumn("day", F.when(F.col("reason").isNull(), F.col("day")))
    )


def answer_daily(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row per request with its status and, if found, the day's metrics."""
    daily_metrics = daily.withColumns({"day": F.col("row_key"), "found": F.lit(True)})
    results = requests.join(daily_metrics, "day", "left")
    return results.select("request_id", _status_column(), "day", *_DAILY_METRICS)


def answer_daily_range(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the stored days in each request's range, in ascending order, with a ``day_count``."""
    daily_metrics = daily.select(
        F.col("row_key").alias("day"),
        _extract_year("row_key").alias("year"),
        *_DAILY_METRICS,
    )
    stored_years = [
        year for (year,) in daily_metrics.select("year").distinct().collect()
    ]
    years = F.filter(
        F.lit(stored_years).cast("array<int>"),
        lambda year: year.between(_extract_year("start_day"), _extract_year("end_day")),
    )
    requests_by_year = _select_valid_requests(
        requests, "start_day", "end_day"
    ).withColumn("year", F.explode(years))
    return (
        requests_by_year.join(daily_metrics, "year")
        .filter(F.col("day").between(F.col("start_day"), F.col("end_day")))
        .select("request_id", "day", *_DAILY_METRICS)
        .withColumn("day_count", F.count("*").over(Window.partitionBy("request_id")))
        .sortWithinPartitions("request_id", "day")
    )


def answer_top_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the top ``row_limit`` pages by views for each request's day.

    Each day is ranked once, and fully only if a request for that day has a large limit. Ranks are
    joined in tiers that double in size up to a cap, so each request joins at most twice as many
    rows as it returns and no tier holds a large share of a day's pages.
    """
    valid_requests = _select_valid_requests(requests, "day", "row_limit").filter(
        F.col("row_limit") > 0
    )
    limit_by_day = dict(valid_requests.groupBy("day").agg(F.max("row_limit")).collect())
    page_metrics = pages.dropna(subset="url").select("day", "url", *_PAGE_METRICS)
    limit_threshold = get_group_limit_threshold(pages.sparkSession)

    def rank_top_pages(days: list[str]) -> DataFrame:
        max_limit = max((limit_by_day[day] for day in days), default=0)
        return rank_pages_by_views(
            page_metrics.filter(F.col("day").isin(days)), "day", max_limit
        )

    ranked = checkpoint(
        rank_top_pages(
            [day for day, limit in limit_by_day.items() if limit <= limit_threshold]
        )
        .unionByName(
            rank_top_pages(
                [day for day, limit in limit_by_day.items() if limit > limit_threshold]
            )
        )
        .withColumn("tier", _rank_tier(F.col("rank")))
    )
    max_ranks = ranked.groupBy("day").agg(F.max("rank").alias("last_rank"))
    max_tier = _rank_tier(F.least("row_limit", "last_rank"))
    exploded_tiers = F.explode(F.sequence(F.lit(1), max_tier))
    requests_by_tier = valid_requests.join(max_ranks, "day").withColumn(
        "tier", exploded_tiers
    )
    return (
        salted_join(requests_by_tier, ranked, ["day", "tier"], spread_by="request_id")
        .filter(F.col("rank") <= F.col("row_limit"))
        .select("request_id", "rank", "day", "url", *_PAGE_METRICS)
    )


def answer_page_detail(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per request with its status and, if found, the page's metrics."""
    page_requests = requests.select("request_id", "reason", "day", "url")
    page_metrics = pages.select(
        "day", "url", *_PAGE_METRICS, F.lit(True).alias("found")
    )
    results = salted_join(
        page_requests, page_metrics, ["day", "url"], spread_by="request_id", how="left"
    )
    return results.select("request_id", _status_column(), "day", "url", *_PAGE_METRICS)


def answer_hourly(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return hourly metrics for each request's day, sorted by hour. Gaps are not filled."""
    results = _select_valid_requests(requests, "day").join(
        hourly.filter(F.col("hour").isNotNull()), "day"
    )
    return _sort_within_requests(
        results.select("request_id", "hour", "pv", "uv", "total_events"), "hour"
    )


def answer_retention(requests: DataFrame, retention: DataFrame) -> DataFrame:
    """Return the stored retention for each request's base day, sorted by active day."""
    valid_requests = _select_valid_requests(requests, "day").withColumnRenamed(
        "day", "base_day"
    )
    results = valid_requests.join(
        retention.filter(F.col("active_day").isNotNull()), "base_day"
    )
    return _sort_within_requests(
        results.select("request_id", "base_day", "active_day", "users"), "active_day"
    )


def answer_funnel(
    requests: DataFrame, funnel: DataFrame, step_count: int = len(FUNNEL_STEPS)
) -> DataFrame:
    """Return the stored funnel for each request's day, with conversion rates."""
    funnel_rates = with_conversion_rate(funnel.filter(F.col("step") < step_count))
    results = _select_valid_requests(requests, "day").join(funnel_rates, "day")
    return results.select("request_id", "step", "url", "users", "rate")


def _select_valid_requests(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.filter(F.col("reason").isNull()).select("request_id", *columns)


def _status_column() -> Column:
    status = F.when(F.col("reason").isNotNull(), "bad_request").when(
        F.col("found"), "ok"
    )
    return status.otherwise("not_found").alias("status")


def _extract_year(day_col: str) -> Column:
    return F.substring(day_col, 1, 4).try_cast("int")


def _rank_tier(rank: Column) -> Column:
    return F.length(F.bin(F.least(rank, F.lit(_RANKS_PER_TIER - 1)))) + (
        rank / _RANKS_PER_TIER
    ).cast("int")


def _sort_within_requests(results: DataFrame, sort_col: str) -> DataFrame:
    return results.repartition("request_id").sortWithinPartitions(
        "request_id", sort_col
    )
