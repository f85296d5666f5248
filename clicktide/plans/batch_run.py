"""Batch pipeline from raw log folders to result tables, backups and a report.

Lines are parsed and pre-aggregated once for all analyses. The output folder layout is::

    tables/NAME/day=yyyyMMdd/    result tables, upserted by key
    backups/RUN/ANALYSIS/        tab-separated text, overwritten by each run with the same name
    rejects/RUN/                 unparsable lines with their source file and rejection reason

RUN is ``all`` for a full-log run, or the day for a nightly run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicktide.functions.times import dates_between, format_day
from clicktide.operators.parsing import parse_lines
from clicktide.plans.analyses import CORE_ANALYSES, RETENTION, Analysis
from clicktide.plans.log_input import (
    AggregatedLog,
    is_in_day_partitions,
    condensed_log,
    read_days,
)
from clicktide.runtime import checkpoint, run_in_parallel
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.backups import format_backup_records, write_backup
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import (
    date_folder,
    read_log_lines,
    resolve_reject_sources,
)
from clicktide.sources.rejects import keep_rejects
from clicktide.sources.result_store import BY_RUNS, ResultStore

FULL_LOG_RUN = "all"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """Status and metrics for one analysis in a run.

    Attributes:
        job: Name of the analysis.
        status: ``ok``, ``failed``, or ``skipped`` after an essential analysis failed.
        input_lines: Total number of lines read.
        parse_errors: Number of unparsable lines, excluding blank lines.
        processed: Number of events included in this analysis.
        output_rows: Number of rows written.
        output_total: Sum of the primary metric (views or users) over the rows written.
    """

    job: str
    status: str
    input_lines: int
    parse_errors: int
    processed: int
    output_rows: int = 0
    output_total: int = 0


class RunFailedError(RuntimeError):
    """Raised when an analysis required by the run fails."""

    def __init__(self, reports: list[JobReport]) -> None:
        failed_jobs = ", ".join(
            report.job for report in reports if report.status == "failed"
        )
        super().__init__(f"the run stopped because these jobs failed: {failed_jobs}")
        self.reports = reports


def run_analyses(
    logs: Folder,
    output: Folder,
    analyses: Sequence[Analysis] = CORE_ANALYSES,
    settings: Settings = DEFAULTS,
) -> list[JobReport]:
    """Run analyses over all files under ``logs``, assigning days by event time rather than folder.

    Analyses are computed in parallel, then the essential ones are published first, in order. If one
    of them fails, nothing further is published and :class:`RunFailedError` is raised. Other
    failures are only reported. If no analysis is marked essential, all are treated as essential.
    """
    return _execute_run(logs, None, output, FULL_LOG_RUN, analyses, settings)


def run_day(
    logs: Folder,
    output: Folder,
    day: date,
    analyses: Sequence[Analysis] = CORE_ANALYSES,
    settings: Settings = DEFAULTS,
) -> list[JobReport]:
    """Run the nightly analyses for one date partition, leaving other days unchanged.

    Events in the partition that belong to other days are ignored, since their partial counts would
    overwrite those days' complete counts. Failures are handled as in :func:`run_analyses`.
    """
    return _execute_run(logs, [day], output, format_day(day), analyses, settings)


def extend_retention(
    logs: Folder, output: Folder, day: date, settings: Settings = DEFAULTS
) -> list[JobReport]:
    """Compute retention on ``day`` for earlier cohorts, which a nightly run alone cannot do.

    Reads the partitions in the retention window and upserts the rows whose active day is ``day``.
    """
    cohort_days = dates_between(day - timedelta(settings.retention_days), day)[:-1]
    days = [
        *(base_day for base_day in cohort_days if date_folder(logs, base_day).exists()),
        day,
    ]

    def compute_day_retention(aggregates_df: DataFrame, _: Settings) -> DataFrame:
        return RETENTION.compute(aggregates_df, settings).filter(
            F.col("active_day") == format_day(day)
        )

    analysis = replace(RETENTION, compute=compute_day_retention)
    run_name = f"{format_day(day)}-retention"
    return _execute_run(logs, days, output, run_name, [analysis], settings)


def require_success(reports: list[JobReport]) -> None:
    """Raise :class:`RunFailedError` unless every job succeeded, including non-essential ones."""
    if any(report.status != "ok" for report in reports):
        raise RunFailedError(reports)


def _execute_run(
    logs: Folder,
    days: Sequence[date] | None,
    output: Folder,
    run_name: str,
    analyses: Sequence[Analysis],
    settings: Settings,
) -> list[JobReport]:
    lines_df = read_days(logs, days, settings) if days else read_log_lines(logs)
    event_filter = is_in_day_partitions(days) if days else F.lit(True)
    store = ResultStore(output)
    store.pin_settings(settings)
    for analysis in analyses:
        store.table(analysis.layout).claim(BY_RUNS)

    with condensed_log(
        parse_lines(lines_df), event_filter, analyses, settings
    ) as log, ExitStack() as stack:
        # Use an aggregation because an accumulator could double-count retried tasks.
        counters = log.counters().first()
        jobs = [
            _AnalysisJob(analysis, counters, output, run_name) for analysis in analyses
        ]
        prepare_tasks = [partial(job.prepare, log, settings, stack) for job in jobs]
        write_rejects = partial(
            keep_rejects,
            resolve_reject_sources(log.bad_lines(), logs),
            output,
            run_name,
        )
        run_in_parallel(output.spark, [*prepare_tasks, write_rejects])

        essential_jobs = [job for job in jobs if job.analysis.essential] or jobs
        succeeded = all(job.publish() for job in essential_jobs)
        if succeeded:
            run_in_parallel(
                output.spark, [job.publish for job in jobs if job not in essential_jobs]
            )
    reports = [job.report for job in jobs]
    if not succeeded:
        raise RunFailedError(reports)
    return reports


class _AnalysisJob:
    """One analysis in a run. Until published, it is ``skipped`` and its output is not visible."""

    def __init__(
        self, analysis: Analysis, counters: Row, output: Folder, run_name: str
    ) -> None:
        self.analysis = analysis
        counts = [
            counters[name] for name in ("input_lines", "parse_errors", analysis.name)
        ]
        self.report = JobReport(analysis.name, "skipped", *counts)
        self._table = ResultStore(output).table(analysis.layout)
        self._backups = output / "backups" / run_name
        self._finish: Callable[[], JobReport] | None = None

    def prepare(self, log: AggregatedLog, settings: Settings, stack: ExitStack) -> None:
        """Compute the result rows and keep them staged until ``stack`` closes."""
        analysis = self.analysis
        with self._failure_logged():
            result_df = checkpoint(analysis.rows(log.tallies(analysis), settings))
            row_count, total = result_df.agg(
                F.count("*"), F.sum(analysis.backup_values[0])
            ).first()
            commit_upsert = stack.enter_context(self._table.prepared_upsert(result_df))

            def commit() -> JobReport:
                commit_upsert()
                records_df = format_backup_records(
                    result_df, analysis.layout.key, analysis.backup_values
                )
                write_backup(records_df, self._backups, analysis.name)
                return replace(
                    self.report,
                    status="ok",
                    output_rows=row_count,
                    output_total=total or 0,
                )

            self._finish = commit

    def publish(self) -> bool:
        """Commit the staged upsert and overwrite the backup. Return True on success."""
        self.report = replace(self.report, status="failed")
        if self._finish:
            with self._failure_logged():
                self.report = self._finish()
        _log.info("%s", self.report)
        return self.report.status == "ok"

    @contextmanager
    def _failure_logged(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            _log.exception("the %s job failed", self.analysis.name)
