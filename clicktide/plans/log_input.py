"""Read and pre-aggregate raw log lines for batch runs, backfills and streaming."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import to_epoch_day, utc_day_key
from clicktide.operators.tallies import merged, enrichment_columns
from clicktide.plans.analyses import Analysis, required_dimensions, required_measures
from clicktide.runtime import cached
from clicktide.settings import Settings
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import date_folder, read_log_lines

_BAD_LINE_COLUMNS = ("file_name", "line", "reason")


def read_days(logs: Folder, days: Sequence[date], settings: Settings) -> DataFrame:
    """Read the UTC date partitions for ``days``, plus adjacent ones for non-UTC time zones."""
    partition_days = set(days)
    if settings.zone != "UTC":
        adjacent_days = {day + timedelta(offset) for day in days for offset in (-1, 1)}
        partition_days |= {
            day for day in adjacent_days if date_folder(logs, day).exists()
        }
    return read_log_lines(logs, sorted(partition_days))


def is_in_day_partitions(days: Sequence[date]) -> Column:
    """Return a predicate for events on ``days`` whose partition matches their UTC date."""
    in_correct_partition = utc_day_key(F.col("ts_ms"), "/") == F.col("log_dir")
    return in_correct_partition & F.col("day_no").isin(
        [to_epoch_day(day) for day in days]
    )


@dataclass(frozen=True)
class AggregatedLog:
    """Partial aggregates, counters and rejects, computed in one pass by :func:`condensed_log`."""

    rows: DataFrame

    def tallies(self, analysis: Analysis) -> DataFrame:
        """Return the partial aggregates at the grain required by ``analysis``."""
        return self.rows.filter(F.col("by_page") == _has_page_dimension(analysis))

    def counters(self, *keys: str) -> DataFrame:
        """Return ``input_lines``, ``parse_errors`` and an event count named after each analysis."""
        line_count = F.col("lines")
        count_columns = [
            name for name in self.rows.columns if name.startswith("counted_")
        ]
        counter_exprs = {
            "input_lines": line_count,
            "parse_errors": F.when(F.col("reason").isNotNull(), line_count),
        }
        counter_exprs |= {
            name.removeprefix("counted_"): F.col(name) for name in count_columns
        }
        agg_exprs = [
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in counter_exprs.items()
        ]
        return self.rows.filter("grain = 0").groupBy(*keys).agg(*agg_exprs)

    def bad_lines(self) -> DataFrame:
        """Return (log_dir, file_name, line, reason) per unparsable line, preserving duplicates."""
        rejects_df = self.rows.filter("grain = 0 AND reason IS NOT NULL")
        return rejects_df.selectExpr("*", "explode(sequence(1, lines))").select(
            "log_dir", *_BAD_LINE_COLUMNS
        )


@contextmanager
def condensed_log(
    parsed_df: DataFrame,
    event_filter: Column,
    analyses: Sequence[Analysis],
    settings: Settings,
    keys: Sequence[str] = (),
) -> Iterator[AggregatedLog]:
    """Pre-aggregate parsed lines at user grain, user-page grain or both, as ``analyses`` require.

    Every line is included in each grain, with a null ``day_no`` unless it matches ``event_filter``,
    so the first grain also provides the counters. Raw text is retained only for unparsable lines.
    ``keys`` lists additional grouping columns.
    """
    by_page_flags = sorted({_has_page_dimension(analysis) for analysis in analyses})
    is_unparsable = F.col("reason").isNotNull()

    def mask_unused_dimension(name: str) -> Column:
        grains = {
            _has_page_dimension(analysis)
            for analysis in analyses
            if name in analysis.dimensions
        }
        return F.when(F.col("by_page").isin(grains), F.col(name)).alias(name)

    aggregates_df = (
        parsed_df.withColumns(enrichment_columns(settings))
        .withColumn("day_no", F.when(event_filter, F.col("day_no")))
        .select("*", F.posexplode(F.lit(by_page_flags)).alias("grain", "by_page"))
        .groupBy(
            "grain",
            "by_page",
            "log_dir",
            *keys,
            *[
                F.when(is_unparsable, F.col(name)).alias(name)
                for name in _BAD_LINE_COLUMNS
            ],
            *map(mask_unused_dimension, required_dimensions(analyses)),
        )
        .agg(
            F.count("*").alias("lines"),
            *[
                F.count_if(analysis.counts_event()).alias(f"counted_{analysis.name}")
                for analysis in analyses
            ],
            *merged(*required_measures(analyses)),
        )
    )
    with cached(aggregates_df):
        yield AggregatedLog(aggregates_df)


def _has_page_dimension(analysis: Analysis) -> bool:
    return "page_url" in analysis.dimensions
