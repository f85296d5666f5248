"""Queries that answer logged stats requests from stored metrics and quarantine invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans.batch_run import require_success, run_analyses
from clicktide.plans.questions import answer_all_routes, answer_route
from clicktide.queries.shared import restored_log
from clicktide.runtime import create_work_folder
from clicktide.sources.cell_dump import decode_cells
from clicktide.sources.dataset import read_cells, read_table
from clicktide.sources.result_store import ResultStore


def read_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored views, visitors, dwell time and event count for each request's day."""
    return _run_lookup(spark, data_dir, "daily")


def read_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily metrics for each request's inclusive date range."""
    return _run_lookup(spark, data_dir, "daily_range")


def read_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed pages for each request's day, up to the requested limit."""
    return _run_lookup(spark, data_dir, "top_pages").drop(
        "avg_duration", "unique_users"
    )


def read_page_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored views for each request's page and day."""
    return _run_lookup(spark, data_dir, "page_detail").drop(
        "avg_duration", "unique_users"
    )


def read_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly views and visitors for each request's day."""
    return _run_lookup(spark, data_dir, "hourly")


def read_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored retention for each request's base day."""
    return _run_lookup(spark, data_dir, "retention")


def read_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored funnel for each request's day, with conversion rates."""
    return _run_lookup(spark, data_dir, "funnel")


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five jobs over the raw log, and answer every request from the tables they wrote."""
    with restored_log(spark, data_dir) as (logs, output):
        require_success(run_analyses(logs, output))
    requests = read_table(spark, data_dir, "stats_requests")
    return answer_all_routes(requests, ResultStore(output).read, output)


def _run_lookup(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    requests = read_table(spark, data_dir, "stats_requests")
    row_source = partial(decode_cells, read_cells(spark, data_dir))
    return answer_route(
        requests, route, row_source, create_work_folder(spark, "lookups")
    )
