"""Queries that ingest events and write the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.plans.batch_run import require_success, run_analyses
from clicktide.plans.collector import collect_requests, log_decoded_events
from clicktide.plans.lookups import ResultReader
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table
from clicktide.sources.log_folders import read_log_lines
from clicktide.sources.result_store import ResultStore


def collect_single_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate single-event requests, log valid events by date and return a response for each."""
    responses = _collect_endpoint(spark, data_dir, "event")
    return responses.select("request_id", "status", "user_id", "ts_ms", "log_dir")


def collect_event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch requests, log their valid events by date and count successes and failures."""
    responses = _collect_endpoint(spark, data_dir, "batch")
    return responses.select("request_id", "status", "total", "success", "failed")


def collect_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests into the log, run all five jobs and return one summary row per day."""
    work_dir = create_work_folder(spark, "daily-report")
    collect_requests(
        read_table(spark, data_dir, "collector_requests"),
        work_dir / "logs",
        work_dir,
        "all",
    )
    require_success(run_analyses(work_dir / "logs", work_dir))
    return ResultReader(ResultStore(work_dir)).overview()


def write_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded events as JSON lines into date folders, and read the lines back."""
    work_dir = create_work_folder(spark, "event-log")
    log_decoded_events(
        read_table(spark, data_dir, "log_events"),
        work_dir / "logs",
        work_dir,
        "decoded",
    )
    return read_log_lines(work_dir / "logs").select("log_dir", "line")


def _collect_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    work_dir = create_work_folder(spark, "collect")
    requests = read_table(spark, data_dir, "collector_requests")
    return collect_requests(
        requests.filter(F.col("endpoint") == endpoint),
        work_dir / "logs",
        work_dir,
        endpoint,
    )
