"""CLI command handlers. A handler's name and docstring become its command's name and help text."""

from __future__ import annotations

import json
import time
from argparse import Namespace
from dataclasses import asdict
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.event_json import EVENT_SCHEMA
from clicktide.plans import archive, batch_run
from clicktide.plans.analyses import ANALYSES, Analysis
from clicktide.plans.backfill import backfill_days
from clicktide.plans.collector import collect_requests
from clicktide.plans.history import import_history
from clicktide.plans.incremental import IncrementalTables
from clicktide.plans.lookups import ResultReader
from clicktide.plans.purge import purge_users
from clicktide.plans.questions import answer_all_routes, answer_route
from clicktide.queries import all_queries
from clicktide.settings import Settings
from clicktide.sources.dataset import SCHEMAS, read_cells
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import (
    MissingInputError,
    append_events,
    read_log_lines,
)
from clicktide.sources.result_store import ResultStore
from clicktide.sources.sample_events import generate_sample_events
from clicktide.streaming import feeds
from clicktide.streaming.collector import StreamingTableCollector, StreamingLogCollector
from clicktide.streaming.log_tables import StreamingLogTables
from clicktide.streaming.resends import EventDeduplicator
from clicktide.streaming.sessions import StreamingSessionizer

STREAM_KINDS = ("collector", "log-tables", "event-tables", "sessions", "resends")


def collect(spark: SparkSession, options: Namespace) -> None:
    """Validate posted requests and append their events to the raw log."""
    requests_df = spark.read.schema(SCHEMAS["collector_requests"]).parquet(
        options.requests
    )
    receipts_df = collect_requests(
        requests_df,
        Folder(spark, options.logs),
        Folder(spark, options.output),
        options.delivery,
    )
    _output_rows(receipts_df.groupBy("status").count().orderBy("status"))


def sample(spark: SparkSession, options: Namespace) -> None:
    """Append synthetic events to the raw log for testing and demos."""
    now_ms = time.time_ns() // 1_000_000
    events_df = generate_sample_events(
        spark,
        options.count,
        now_ms,
        options.days,
        options.users,
        options.pages,
        options.seed,
    )
    append_events(events_df, Folder(spark, options.logs), f"sample-{now_ms}")


def run(spark: SparkSession, options: Namespace) -> None:
    """Populate the result tables from the entire raw log."""
    folders = _get_io_folders(spark, options)
    print_reports(
        batch_run.run_analyses(*folders, _analyses(options), _settings(options))
    )


def run_day(spark: SparkSession, options: Namespace) -> None:
    """Upsert one date into the result tables from its log folder."""
    settings = _settings(options)
    day = options.date or datetime.now(ZoneInfo(settings.zone)).date()
    logs, output = _get_io_folders(spark, options)
    print_reports(batch_run.run_day(logs, output, day, _analyses(options), settings))
    if options.extend_retention:
        print_reports(batch_run.extend_retention(logs, output, day, settings))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the incomplete dates in a date range."""
    logs, output = _get_io_folders(spark, options)
    date_range = options.first, options.last
    report_df = backfill_days(
        logs, output, *date_range, _settings(options), options.days_per_pass
    )
    _output_rows(report_df.orderBy("day"))


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of new and late-arriving events into the result tables."""
    output = Folder(spark, options.output)
    tables = IncrementalTables(output, _analyses(options), _settings(options))
    events_df = spark.read.schema(EVENT_SCHEMA).parquet(options.events)
    print(
        json.dumps(
            {
                "load": options.load,
                "touched_days": tables.apply(events_df, options.load),
            }
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    source, output = _get_io_folders(spark, options)
    if options.kind == "log-tables":
        stream_df = feeds.read_log_stream(source)
        job = StreamingLogTables(output, _analyses(options), _settings(options))
    elif options.kind == "collector":
        stream_df = feeds.read_table_stream(source, SCHEMAS["collector_requests"])
        job = StreamingTableCollector(output)
        if options.logs:
            job = StreamingLogCollector(
                Folder(spark, options.logs), output, options.name
            )
    elif options.kind == "event-tables":
        stream_df = feeds.read_table_stream(source, EVENT_SCHEMA)
        job = IncrementalTables(output, _analyses(options), _settings(options))
    else:
        stream_df = feeds.read_table_stream(source, EVENT_SCHEMA)
        job = (
            StreamingSessionizer(output)
            if options.kind == "sessions"
            else EventDeduplicator(output)
        )
    feeds.start(
        stream_df, job, output / "checkpoints" / options.kind, options.every
    ).awaitTermination()


def purge(spark: SparkSession, options: Namespace) -> None:
    """Remove listed users from the raw log and correct the result tables."""
    users_df = spark.read.parquet(options.users)
    corrected_days = purge_users(
        *_get_io_folders(spark, options), users_df, _settings(options)
    )
    print(json.dumps({"corrected_days": corrected_days}))


def init_tables(spark: SparkSession, options: Namespace) -> None:
    """Create any missing result tables and optionally load exported history."""
    store = ResultStore(Folder(spark, options.output))
    store.create()
    if options.history:
        import_history(store, read_cells(spark, options.history))


def audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the line counts of each log folder."""
    logs, output = _get_io_folders(spark, options)
    _output_rows(archive.audit_folders(read_log_lines(logs), output).orderBy("log_dir"))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the raw log into a typed event table with a few large files."""
    logs, output = _get_io_folders(spark, options)
    table = archive.compact_archive(read_log_lines(logs), output)
    _output_rows(archive.archive_summary(table.read()).orderBy("day"))


def lookup(spark: SparkSession, options: Namespace) -> None:
    """Run a single lookup against the result tables."""
    lookup_fn = getattr(
        ResultReader(_open_existing_store(Folder(spark, options.output))),
        options.question,
    )
    arg_names = [
        name for name in ("day", "start", "end", "url", "limit") if name in options
    ]
    _output_rows(lookup_fn(**{name: getattr(options, name) for name in arg_names}))


def answer(spark: SparkSession, options: Namespace) -> None:
    """Answer a batch of stats requests from the result tables."""
    output = Folder(spark, options.output)
    requests_df = spark.read.schema(SCHEMAS["stats_requests"]).parquet(options.requests)
    read_table = _open_existing_store(output).read
    if options.route:
        _output_rows(
            answer_route(requests_df, options.route, read_table, output), options.save
        )
    else:
        _output_rows(answer_all_routes(requests_df, read_table, output), options.save)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a dataset."""
    _output_rows(all_queries()[options.name](spark, options.data), options.save)


def print_reports(reports: list[batch_run.JobReport]) -> None:
    """Print each job report as one line of JSON."""
    for report in reports:
        print(json.dumps(asdict(report)))


def _output_rows(df: DataFrame, path: str | None = None) -> None:
    if path:
        df.write.parquet(path)
        return
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _open_existing_store(output: Folder) -> ResultStore:
    store = ResultStore(output)
    if not store.folder.exists():
        raise MissingInputError(f"there are no result tables in {output.path}")
    return store


def _get_io_folders(spark: SparkSession, options: Namespace) -> tuple[Folder, Folder]:
    return Folder(spark, options.input), Folder(spark, options.output)


def _analyses(options: Namespace) -> list[Analysis]:
    return [analysis for name, analysis in ANALYSES.items() if name in options.jobs]


def _settings(options: Namespace) -> Settings:
    view_types = tuple(options.view_types) if options.view_types else None
    return Settings(
        options.zone, tuple(options.funnel_steps), options.retention_days, view_types
    )
