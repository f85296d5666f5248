"""Analysis definitions shared by batch, incremental and streaming runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.funnels import funnel_stats, with_conversion_rate
from clicktide.operators.pages import page_stats, top_pages_per_hour
from clicktide.operators.retention import retention_matrix, with_retention_rate
from clicktide.operators.tallies import DWELL_PARTS
from clicktide.operators.traffic import daily_stats, hourly_stats
from clicktide.operators.users import user_activity
from clicktide.settings import Settings
from clicktide.sources import result_store
from clicktide.sources.day_tables import TableLayout


@dataclass(frozen=True)
class Analysis:
    """Defines how a result table is computed from partial aggregates.

    Attributes:
        name: Identifier used in reports, on the command line and as the backup folder name.
        layout: Layout of the target table.
        compute: Transforms partial aggregates into result rows.
        dimensions: Columns to group by.
        measures: Measure columns to aggregate.
        requires: Columns that must be non-null for an event to be included.
        backup_values: Columns written after the key in a backup; the first is the primary metric.
        essential: Whether a failure of this analysis fails the whole run.
        looks_ahead: Whether a day's rows also depend on later days in the retention window.
    """

    name: str
    layout: TableLayout
    compute: Callable[[DataFrame, Settings], DataFrame]
    dimensions: tuple[str, ...]
    measures: tuple[str, ...] = ()
    requires: tuple[str, ...] = ("user_id",)
    backup_values: tuple[str, ...] = ()
    essential: bool = False
    looks_ahead: bool = False

    def counts_event(self) -> Column:
        """Return a predicate that checks ``day_no`` and all required columns are non-null."""
        return reduce(
            and_, [F.col(name).isNotNull() for name in ("day_no", *self.requires)]
        )

    def rows(self, aggregates_df: DataFrame, settings: Settings) -> DataFrame:
        """Compute the result rows from the aggregates that satisfy :meth:`counts_event`."""
        return self.compute(aggregates_df.filter(self.counts_event()), settings)


DAILY = Analysis(
    "daily",
    result_store.DAILY_STATS,
    lambda df, _: daily_stats(df),
    dimensions=("day_no", "user_id"),
    measures=("views", "events", *DWELL_PARTS, "dwell_count"),
    backup_values=("pv", "uv"),
    essential=True,
)
PAGE = Analysis(
    "page",
    result_store.PAGE_STATS,
    lambda df, _: page_stats(df),
    dimensions=("day_no", "page_url", "user_id"),
    measures=("views", *DWELL_PARTS, "dwell_count"),
    requires=("page_url",),
    backup_values=("pv",),
    essential=True,
)
HOURLY = Analysis(
    "hourly",
    result_store.HOURLY_STATS,
    lambda df, _: hourly_stats(df),
    dimensions=("day_no", "hour_no", "user_id"),
    measures=("views", "events"),
    backup_values=("pv", "uv"),
    essential=True,
)
RETENTION = Analysis(
    "retention",
    result_store.USER_RETENTION,
    lambda df, settings: retention_matrix(df, settings.retention_days),
    dimensions=("day_no", "user_id"),
    backup_values=("users",),
    looks_ahead=True,
)
FUNNEL = Analysis(
    "funnel",
    result_store.FUNNEL_STATS,
    lambda df, settings: funnel_stats(df, settings.funnel_steps),
    dimensions=("day_no", "user_id"),
    measures=("step",),
    requires=("user_id", "step"),
    backup_values=("users",),
)
CORE_ANALYSES = (DAILY, PAGE, HOURLY, RETENTION, FUNNEL)

RETENTION_RATES = Analysis(
    "retention_rates",
    TableLayout(
        "retention_rates",
        f"{result_store.USER_RETENTION.schema}, rate double",
        key=("base_day", "active_day"),
        day="base_day",
        grows=False,
    ),
    lambda df, settings: with_retention_rate(RETENTION.compute(df, settings)),
    dimensions=RETENTION.dimensions,
    backup_values=("users", "rate"),
    looks_ahead=True,
)
FUNNEL_RATES = Analysis(
    "funnel_rates",
    TableLayout(
        "funnel_rates",
        f"{result_store.FUNNEL_STATS.schema}, rate double",
        key=("day", "step"),
        grows=False,
    ),
    lambda df, settings: with_conversion_rate(FUNNEL.compute(df, settings)),
    dimensions=FUNNEL.dimensions,
    measures=FUNNEL.measures,
    requires=FUNNEL.requires,
    backup_values=("users", "rate"),
)
HOURLY_TOP_PAGES = Analysis(
    "hourly_top_pages",
    TableLayout(
        "hourly_top_pages",
        "hour string, rank int, url string, pv bigint, day string",
        key=("hour", "rank"),
        grows=False,
    ),
    lambda df, _: top_pages_per_hour(df),
    dimensions=("day_no", "hour_no", "page_url"),
    measures=("views",),
    requires=("page_url",),
    backup_values=("pv", "url"),
)
USER_ACTIVITY = Analysis(
    "user_activity",
    TableLayout(
        "user_activity",
        "user_id string, day string, events bigint, first_ts_ms bigint, last_ts_ms bigint,"
        " active_hours int, dwell_ms bigint, max_step int",
        key=("day", "user_id"),
    ),
    lambda df, _: user_activity(df),
    dimensions=("day_no", "hour_no", "user_id"),
    measures=("events", "first_ts_ms", "last_ts_ms", *DWELL_PARTS, "step"),
    backup_values=("events", "active_hours"),
)

ANALYSES = {
    analysis.name: analysis
    for analysis in (
        *CORE_ANALYSES,
        RETENTION_RATES,
        FUNNEL_RATES,
        HOURLY_TOP_PAGES,
        USER_ACTIVITY,
    )
}


def required_dimensions(analyses: Iterable[Analysis]) -> list[str]:
    """Return the sorted union of the dimensions used by ``analyses``."""
    return sorted({name for analysis in analyses for name in analysis.dimensions})


def required_measures(analyses: Iterable[Analysis]) -> list[str]:
    """Return the sorted union of the measures used by ``analyses``."""
    return sorted({name for analysis in analyses for name in analysis.measures})
