"""Backfill nightly runs over a date range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import dates_between, format_day
from clicktide.operators.parsing import parse_lines
from clicktide.plans.analyses import CORE_ANALYSES, DAILY, PAGE, Analysis
from clicktide.plans.log_input import is_in_day_partitions, condensed_log, read_days
from clicktide.runtime import checkpoint, run_in_parallel
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.day_tables import DayTable, TableLayout
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import list_log_dates, resolve_reject_sources
from clicktide.sources.rejects import keep_rejects
from clicktide.sources.result_store import BY_RUNS, ResultStore

DAYS_PER_BATCH = 7
BACKFILLED_DAYS = TableLayout(
    "backfilled_days",
    "day string, input_lines bigint, pv bigint, uv bigint, pages bigint",
    grows=False,
)


def backfill_days(
    logs: Folder,
    output: Folder,
    first: date,
    last: date,
    settings: Settings = DEFAULTS,
    days_per_pass: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Run :func:`backfill_pending_days` from ``first`` to ``last`` and return a per-day report.

    Metrics reflect only each date's own input lines, regardless of other data in the tables. A
    date with no input has status ``missing_input``, 0 lines and null metrics.
    """
    if first > last:
        raise ValueError(f"the first date {first} lies after the last date {last}")
    backfill_pending_days(logs, output, first, last, settings, days_per_pass)
    day_keys = [format_day(day) for day in dates_between(first, last)]
    status = F.when(F.col("input_lines").isNotNull(), "done").otherwise("missing_input")
    return (
        output.spark.tvf.explode(F.lit(day_keys))
        .toDF("day")
        .join(DayTable(output, BACKFILLED_DAYS).read(day_keys), "day", "left")
        .select("day", status.alias("status"), "input_lines", "pv", "uv", "pages")
        .fillna({"input_lines": 0})
    )


def backfill_pending_days(
    logs: Folder,
    output: Folder,
    first: date = date.min,
    last: date = date.max,
    settings: Settings = DEFAULTS,
    days_per_pass: int = DAYS_PER_BATCH,
) -> None:
    """Upsert the nightly run's results for each date partition not yet backfilled.

    Days are processed in batches, with one scan per batch. They are marked complete only after the
    batch has written every table, so an interruption loses only the current batch. A date with no
    input lines is never marked complete.
    """
    if days_per_pass < 1:
        raise ValueError("days_per_pass must be at least 1")
    store = ResultStore(output)
    store.pin_settings(settings)
    for analysis in CORE_ANALYSES:
        store.table(analysis.layout).claim(BY_RUNS)
    completed_days = set(DayTable(output, BACKFILLED_DAYS).days())
    days_in_range = [day for day in list_log_dates(logs) if first <= day <= last]
    pending_days = [
        day for day in days_in_range if format_day(day) not in completed_days
    ]
    for start in range(0, len(pending_days), days_per_pass):
        _backfill_batch(
            logs, output, pending_days[start : start + days_per_pass], settings
        )


def _backfill_batch(
    logs: Folder, output: Folder, days: Sequence[date], settings: Settings
) -> None:
    # Disable retention lookahead, as in a nightly run, so results do not depend on batching.
    nightly_settings = replace(settings, retention_days=0)
    day_keys = [format_day(day) for day in days]
    parsed_df = parse_lines(read_days(logs, days, nightly_settings))
    with condensed_log(
        parsed_df, is_in_day_partitions(days), CORE_ANALYSES, nightly_settings
    ) as log:
        # Count first to populate the cache; otherwise the parallel jobs below would race to do so.
        counters_df = checkpoint(log.counters("log_dir"))
        error_dirs = [
            row.log_dir for row in counters_df.filter("parse_errors > 0").collect()
        ]

        def upsert_results(analysis: Analysis) -> DataFrame:
            table = ResultStore(output).table(analysis.layout)
            result_df = analysis.rows(log.tallies(analysis), nightly_settings)
            all_days_new = set(day_keys).isdisjoint(table.days())
            # Checkpoint only if the rows are reused: by the report or a merge with existing days.
            if analysis in (DAILY, PAGE) or not all_days_new:
                result_df = checkpoint(result_df)
            table.upsert(result_df, day_keys if all_days_new else ())
            return result_df

        upsert_tasks = [partial(upsert_results, analysis) for analysis in CORE_ANALYSES]
        # The filter is pushed down to the scan of a restored log's archive, which spans all batches.
        rejects_df = resolve_reject_sources(log.bad_lines(), logs).filter(
            F.col("log_dir").isin(error_dirs)
        )
        write_rejects = partial(
            keep_rejects, rejects_df, output, f"{day_keys[0]}-{day_keys[-1]}"
        )
        results = dict(
            zip(
                CORE_ANALYSES,
                run_in_parallel(output.spark, [*upsert_tasks, write_rejects]),
            )
        )
        summary_df = _summarize_days(counters_df, results[DAILY], results[PAGE])
        DayTable(output, BACKFILLED_DAYS).replace_days(
            summary_df.filter(F.col("day").isin(day_keys))
        )


def _summarize_days(
    counters_df: DataFrame, daily: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build the ``BACKFILLED_DAYS`` rows for date partitions that have input lines."""
    return (
        counters_df.select(F.replace("log_dir", F.lit("/")).alias("day"), "input_lines")
        .unionByName(daily.select("day", "pv", "uv"), allowMissingColumns=True)
        .unionByName(
            pages.select("day", F.lit(1).alias("pages")), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(
            *[F.sum(name).alias(name) for name in ("input_lines", "pv", "uv", "pages")]
        )
        .filter("input_lines IS NOT NULL")
        .fillna(0)
    )
