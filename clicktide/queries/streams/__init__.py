"""Queries that replay the dataset through the streaming jobs and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.tallies import AGGREGATE_INPUT_COLUMNS
from clicktide.plans import analyses
from clicktide.plans.backfill import backfill_pending_days
from clicktide.plans.collector import read_receipts
from clicktide.plans.incremental import IncrementalTables
from clicktide.plans.questions import answer_route
from clicktide.runtime import create_work_folder
from clicktide.sources.dataset import read_table
from clicktide.sources.filesystem import Folder
from clicktide.sources.result_store import ResultStore
from clicktide.streaming.collector import StreamingTableCollector, StreamingLogCollector
from clicktide.streaming.log_tables import StreamingLogTables
from clicktide.streaming.replay import replay_log, replay_table
from clicktide.streaming.resends import EventDeduplicator
from clicktide.streaming.sessions import StreamingSessionizer


def collect_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log that the streaming collector builds from both request types."""
    work_dir = create_work_folder(spark, "live-collector")
    collector = StreamingTableCollector(work_dir)
    with work_dir.staging() as staging_dir:
        replay_table(
            read_table(spark, data_dir, "collector_requests"), collector, staging_dir
        )
    return collector.read()


def stream_collector_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming collector's response to each request as it writes the raw log."""
    receipts = read_receipts(_run_streaming_collector(spark, data_dir))
    return receipts.select(
        "request_id", "endpoint", "status", "total", "success", "failed"
    )


def collect_stream_to_page_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into the raw log, backfill every date and answer page detail requests."""
    work_dir = _run_streaming_collector(spark, data_dir)
    backfill_pending_days(work_dir / "logs", work_dir, days_per_pass=31)
    requests = read_table(spark, data_dir, "stats_requests")
    return answer_route(requests, "page_detail", ResultStore(work_dir).read, work_dir)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily stats, updated incrementally as raw log files arrive."""
    work_dir = create_work_folder(spark, "live-daily")
    job = StreamingLogTables(work_dir, [analyses.DAILY])
    with work_dir.staging() as staging_dir:
        replay_log(read_table(spark, data_dir, "log_lines"), job, staging_dir)
    return job.tables.read(analyses.DAILY).select("day", "pv", "uv", "avg_duration")


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly page views and exact unique visitors, updated from the event stream."""
    return _build_streaming_table(analyses.HOURLY, spark, data_dir).select(
        "hour", "pv", "uv"
    )


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per hour, updated from the event stream."""
    return _build_streaming_table(analyses.HOURLY_TOP_PAGES, spark, data_dir).drop(
        "day"
    )


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention table with rates. Late events update earlier cohorts."""
    return _build_streaming_table(analyses.RETENTION_RATES, spark, data_dir)


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel with conversion rates, updated from the event stream."""
    return _build_streaming_table(analyses.FUNNEL_RATES, spark, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions table. Late events can extend or merge sessions."""
    work_dir = create_work_folder(spark, "live-sessions")
    sessionizer = StreamingSessionizer(work_dir)
    with work_dir.staging() as staging_dir:
        replay_table(_read_aggregate_inputs(spark, data_dir), sessionizer, staging_dir)
    return sessionizer.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, dropping events that clients resent."""
    work_dir = create_work_folder(spark, "live-resends")
    deduplicator = EventDeduplicator(work_dir)
    with work_dir.staging() as staging_dir:
        replay_table(
            read_table(spark, data_dir, "log_events"), deduplicator, staging_dir
        )
    return deduplicator.read()


def _run_streaming_collector(spark: SparkSession, data_dir: str) -> Folder:
    work_dir = create_work_folder(spark, "live-log")
    requests = read_table(spark, data_dir, "collector_requests")
    with work_dir.staging() as staging_dir:
        replay_table(
            requests, StreamingLogCollector(work_dir / "logs", work_dir), staging_dir
        )
    return work_dir


def _build_streaming_table(
    analysis: analyses.Analysis, spark: SparkSession, data_dir: str
) -> DataFrame:
    work_dir = create_work_folder(spark, f"live-{analysis.name}")
    tables = IncrementalTables(work_dir, [analysis])
    with work_dir.staging() as staging_dir:
        replay_table(_read_aggregate_inputs(spark, data_dir), tables, staging_dir)
    return tables.read(analysis)


def _read_aggregate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events").select(
        *AGGREGATE_INPUT_COLUMNS, "received_at"
    )
