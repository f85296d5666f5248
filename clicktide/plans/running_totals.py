"""Running totals used to update each analysis's result table incrementally on every load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import day_key, day_key_to_epoch_day, hour_key
from clicktide.operators import gains
from clicktide.operators.funnels import with_conversion_rate
from clicktide.operators.retention import with_retention_rate
from clicktide.operators.tallies import (
    DIMENSION_TYPES,
    MEASURES,
    condense,
    mean_duration,
)
from clicktide.plans import analyses
from clicktide.plans.analyses import Analysis
from clicktide.settings import Settings
from clicktide.sources.ledger import NUM_BUCKETS, StateTable

TotalsTransform = Callable[[DataFrame, Settings], DataFrame]

# State tables with only a few rows per day use partitions of roughly one year.
_YEAR_PARTITION_EXPR = "floor(day_no / 365)"


@dataclass(frozen=True)
class RunningTotals:
    """Defines how one result table is updated incrementally.

    Attributes:
        totals: State table of running totals. Totals that share the same lookup column values
            are used together to compute result rows.
        gains: Computes a load's deltas from its aggregates and the ``known`` rows of ``seen``.
        rows: Computes the result rows for a subset of the totals.
        seen: State table of users already counted, if the result table counts distinct users.
        rivals: For a top-N table, converts its stored rows back to totals so that the changed
            totals can be ranked against them.
    """

    totals: StateTable
    gains: TotalsTransform
    rows: TotalsTransform
    seen: StateTable | None = None
    rivals: Callable[[DataFrame], DataFrame] | None = None


def _make_state_table(
    name: str, key: Sequence[str], measures: Sequence[str] = (), **options
) -> StateTable:
    columns = [f"{column} {DIMENSION_TYPES[column]}" for column in key]
    columns += [f"{column} {MEASURES[column][0]}" for column in measures]
    merge = partial(condense, dimensions=key, measures=measures)
    return StateTable(
        name, ", ".join(columns), merge=merge, **{"lookup": tuple(key), **options}
    )


def _hour_bucket_expr(column: str) -> str:
    buckets_per_hour = NUM_BUCKETS // 24
    return f"pmod(hour_no, 24) * {buckets_per_hour} + pmod(xxhash64({column}), {buckets_per_hour})"


_DAY_USERS = _make_state_table("day_users", ("day_no", "user_id"), ["step"])
_HOUR_USERS = _make_state_table(
    "hour_users", ("day_no", "hour_no", "user_id"), cell=_hour_bucket_expr("user_id")
)
_PAGE_USERS = _make_state_table("page_users", ("day_no", "page_url", "user_id"))


def _visitor_totals(
    analysis: Analysis, seen_users: StateTable, **options
) -> RunningTotals:
    key = [name for name in analysis.dimensions if name != "user_id"]

    def build_rows(totals: DataFrame, _: Settings) -> DataFrame:
        column_exprs = {
            "day": day_key(F.col("day_no")),
            "hour": hour_key(F.col("hour_no")),
            "url": F.col("page_url"),
            "pv": F.sum("views"),
            "uv": F.sum("users"),
            "unique_users": F.sum("users"),
            "avg_duration": mean_duration(),
            "total_events": F.sum("events"),
        }
        columns = [column_exprs[name].alias(name) for name in analysis.layout.columns]
        return totals.groupBy(*key).agg(*columns).drop(*key)

    return RunningTotals(
        _make_state_table(analysis.name, key, [*analysis.measures, "users"], **options),
        lambda aggregates, _: gains.visitor_deltas(aggregates, key, analysis.measures),
        build_rows,
        seen_users,
    )


def _simple_totals(analysis: Analysis, **options) -> RunningTotals:
    state_table = _make_state_table(
        analysis.name, analysis.dimensions, analysis.measures, **options
    )
    return RunningTotals(
        state_table,
        lambda aggregates, _: state_table.merge(aggregates),
        analysis.compute,
    )


def _with_rates(base: RunningTotals, name: str, add_rates: Callable) -> RunningTotals:
    return replace(
        base,
        totals=replace(base.totals, name=name),
        rows=lambda totals, settings: add_rates(base.rows(totals, settings)),
    )


def _day_key_column(column: str, name: str) -> Column:
    return day_key(F.col(column)).alias(name)


def _retention_rows(totals: DataFrame, _: Settings) -> DataFrame:
    return totals.select(
        _day_key_column("day_no", "base_day"),
        _day_key_column("active_no", "active_day"),
        "users",
    )


def _funnel_rows(totals: DataFrame, settings: Settings) -> DataFrame:
    url = F.get(F.lit(list(settings.funnel_steps)), "reached").alias("url")
    return totals.select(
        _day_key_column("day_no", "day"), F.col("reached").alias("step"), url, "users"
    )


def _top_pages_as_totals(top_pages: DataFrame) -> DataFrame:
    """Convert the stored top pages back to running totals for re-ranking.

    View counts only increase, so a page outside the top N cannot enter it without new views.
    """
    day_no = day_key_to_epoch_day(F.col("day")).cast("bigint")
    hour_no = day_no * 24 + F.substring("hour", 9, 2).cast("int")
    totals = top_pages.select(day_no, hour_no, "url", "pv")
    return totals.toDF("day_no", "hour_no", "page_url", "views")


_DAILY_LAYOUT = {"lookup": ("day_no",), "shelf": _YEAR_PARTITION_EXPR}
_RETENTION = RunningTotals(
    _make_state_table("retention", ("day_no", "active_no"), ["users"], **_DAILY_LAYOUT),
    lambda aggregates, settings: gains.retention_deltas(
        aggregates, settings.retention_days
    ),
    _retention_rows,
    _DAY_USERS,
)
_FUNNEL = RunningTotals(
    _make_state_table("funnel", ("day_no", "reached"), ["users"], **_DAILY_LAYOUT),
    lambda aggregates, _: gains.funnel_deltas(aggregates),
    _funnel_rows,
    _DAY_USERS,
)

RUNNING_TOTALS = {
    spec.totals.name: spec
    for spec in (
        _visitor_totals(analyses.DAILY, _DAY_USERS, shelf=_YEAR_PARTITION_EXPR),
        _visitor_totals(analyses.HOURLY, _HOUR_USERS, shelf=_YEAR_PARTITION_EXPR),
        _visitor_totals(analyses.PAGE, _PAGE_USERS),
        _RETENTION,
        _FUNNEL,
        _with_rates(_RETENTION, analyses.RETENTION_RATES.name, with_retention_rate),
        _with_rates(_FUNNEL, analyses.FUNNEL_RATES.name, with_conversion_rate),
        _simple_totals(analyses.USER_ACTIVITY, lookup=("day_no", "user_id")),
        replace(
            _simple_totals(
                analyses.HOURLY_TOP_PAGES, cell=_hour_bucket_expr("page_url")
            ),
            rivals=_top_pages_as_totals,
        ),
    )
}
