"""Queries that restore the archived log to date folders and run the batch jobs on it."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.reviews import latest_verdicts
from clicktide.plans import analyses
from clicktide.plans.backfill import backfill_days
from clicktide.plans.batch_run import (
    JobReport,
    extend_retention,
    require_success,
    run_analyses,
    run_day,
)
from clicktide.plans.history import list_result_rows
from clicktide.plans.purge import purge_users
from clicktide.queries.shared import restored_log
from clicktide.runtime import materialize
from clicktide.settings import DEFAULTS
from clicktide.sources.dataset import read_table
from clicktide.sources.result_store import ResultStore

NIGHTLY_DATE = date(2025, 10, 24)
BACKFILL_RANGE = (date(2025, 10, 1), date(2025, 11, 20))


def daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table of page views, unique visitors and mean dwell time."""
    return _build_result_table(analyses.DAILY, spark, data_dir)


def page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of views, mean dwell time and unique users per day and page."""
    return _build_result_table(analyses.PAGE, spark, data_dir)


def hourly_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table of page views and unique visitors."""
    return _build_result_table(analyses.HOURLY, spark, data_dir)


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table counting each day's users who are active on each of the next seven days."""
    return _build_result_table(analyses.RETENTION, spark, data_dir)


def funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily users who reached each funnel step or a later one."""
    return _build_result_table(analyses.FUNNEL, spark, data_dir)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all five result tables in one run and return one report row per job."""
    with restored_log(spark, data_dir) as (logs, output):
        reports = run_analyses(logs, output)
    return spark.tvf.inline(F.array(*map(_report_to_struct, reports)))


def run_one_day(
    spark: SparkSession, data_dir: str, day: date = NIGHTLY_DATE
) -> DataFrame:
    """Run the nightly batch for one date and return the rows written to the five tables."""
    with restored_log(spark, data_dir, (day, day)) as (logs, output):
        require_success(run_day(logs, output, day))
    return list_result_rows(ResultStore(output)).select(
        "result_table", "row_key", "pv", "users"
    )


def nightly_retention(
    spark: SparkSession, data_dir: str, day: date = NIGHTLY_DATE
) -> DataFrame:
    """Return the retention rows added by ``day``: users from the prior seven days active on it."""
    dates = (day - timedelta(DEFAULTS.retention_days), day)
    with restored_log(spark, data_dir, dates) as (logs, output):
        extend_retention(logs, output, day)
    return ResultStore(output).table(analyses.RETENTION.layout).figures()


def backfill_date_range(
    spark: SparkSession, data_dir: str, dates: tuple[date, date] = BACKFILL_RANGE
) -> DataFrame:
    """Backfill the nightly runs for a date range and return a report for each date."""
    with restored_log(spark, data_dir, dates) as (logs, output):
        return backfill_days(logs, output, *dates)


def purge_users_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge staff-confirmed bots from the log and compare each result row before and after."""
    verdicts = latest_verdicts(read_table(spark, data_dir, "visitor_reviews"))
    join_keys = ["result_table", "row_key"]
    with restored_log(spark, data_dir) as (logs, output):
        require_success(run_analyses(logs, output))
        store = ResultStore(output)
        before_purge = materialize(
            list_result_rows(store).selectExpr(
                *join_keys, "pv old_pv", "users old_users"
            )
        )
        purge_users(logs, output, verdicts.filter("verdict = 'script'"))
    return before_purge.join(list_result_rows(store), join_keys, "left").select(
        *join_keys,
        F.isnull("day").alias("removed"),
        "old_pv",
        "old_users",
        "pv",
        "users",
    )


def _build_result_table(
    analysis: analyses.Analysis, spark: SparkSession, data_dir: str
) -> DataFrame:
    with restored_log(spark, data_dir) as (logs, output):
        run_analyses(logs, output, [analysis])
    return ResultStore(output).table(analysis.layout).figures()


def _report_to_struct(report: JobReport) -> Column:
    fields = [
        F.lit(value).cast("string" if isinstance(value, str) else "bigint").alias(name)
        for name, value in asdict(report).items()
    ]
    return F.struct(*fields)
