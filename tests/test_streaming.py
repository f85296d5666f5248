"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktide.functions.event_json import EVENT_SCHEMA
from clicktide.functions.times import DAY_MS, HOUR_MS
from clicktide.operators.sessions import user_sessions
from clicktide.operators.tallies import enrich_events
from clicktide.plans.analyses import ANALYSES, DAILY, HOURLY
from clicktide.plans.collector import read_receipts
from clicktide.plans.incremental import IncrementalTables
from clicktide.settings import DEFAULTS
from clicktide.sources.log_folders import append_events, read_log_lines
from clicktide.sources.rejects import read_rejects
from clicktide.streaming.collector import (
    COLLECTED_EVENTS,
    StreamingTableCollector,
    StreamingLogCollector,
)
from clicktide.streaming.feeds import read_log_stream, start, read_table_stream
from clicktide.streaming.log_tables import StreamingLogTables
from clicktide.streaming.resends import EventDeduplicator
from clicktide.streaming.sessions import StreamingSessionizer
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    event,
    make_df,
    track_shuffled_rows,
    to_tuples,
    write_log,
)

REQUEST_SCHEMA = "request_id bigint, endpoint string, body string"


class FailAfterWriteJob:
    """Job wrapper that applies a micro-batch, then fails before it is committed to the checkpoint."""

    def __init__(self, job):
        self.job = job

    def apply(self, batch_df, load):
        self.job.apply(batch_df, load)
        raise OSError("stopped")


def feed_and_run_stream(job, output, rows, schema=EVENT_SCHEMA, with_stop=False):
    """Write the rows to a new source file and run the stream until all input is processed."""
    source_dir = (output / "feed").create()
    pq.write_table(
        make_arrow_table(rows, schema),
        Path(source_dir.path, f"{len(source_dir.find('*'))}.parquet"),
    )
    stream_df = read_table_stream(source_dir, schema)
    checkpoint = output / "checkpoint"
    if with_stop:
        with pytest.raises(StreamingQueryException, match="stopped"):
            start(stream_df, FailAfterWriteJob(job), checkpoint).awaitTermination()
    start(stream_df, job, checkpoint).awaitTermination()


def test_late_events_are_counted_after_far_future_event_and_restart(output):
    tables = IncrementalTables(output, [HOURLY])
    feed_and_run_stream(
        tables, output, [event("a", "2024-05-28 10:00"), event("a", "9999-01-01")]
    )
    late_events = [event("a", "2024-05-28 10:59"), event("b", "2024-05-28 10:30")]
    feed_and_run_stream(tables, output, late_events, with_stop=True)
    assert_same_rows(
        tables.read(HOURLY).select("hour", "pv", "uv"),
        [("2024052810", 3, 2), ("9999010100", 1, 1)],
    )


def test_new_log_files_are_processed_exactly_once(logs, output):
    job = StreamingLogTables(output, [DAILY])

    def run_stream():
        start(read_log_stream(logs), job, output / "checkpoint").awaitTermination()

    # The malformed line is synthetic test data.
    write_log(
        logs,
        "2024/05/28/first.json",
        [event("a", "2024-05-28", duration_ms=4), "cut {"],
    )
    run_stream()
    write_log(
        logs, "2024/06/03/host/late.json", [event("a", "2024-05-28", duration_ms=9)]
    )
    run_stream()
    files_before = list_data_files(output)
    run_stream()

    assert list_data_files(output) == files_before
    assert to_tuples(job.tables.read(DAILY)) == [("20240528", 2, 1, 6, 2)]
    assert to_tuples(read_rejects(output, "live-lines-0")) == [
        ("2024/05/28", "first.json", "cut {", "not_json_object")
    ]


def test_stream_with_trigger_interval_keeps_running(logs, output):
    job = StreamingLogTables(output, [DAILY])
    query = start(
        read_log_stream(logs.create()),
        job,
        output / "checkpoint",
        every="100 milliseconds",
    )
    try:
        for batch_name in ("first", "second"):
            append_events(make_df(logs.spark, [event(batch_name, 0)]), logs, batch_name)
            # The first call may return based on a file listing that started before the files existed.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_tuples(job.tables.read(DAILY).select("pv", "uv")) == [(2, 2)]


def test_table_collector_writes_each_event_once_across_restart(output):
    collector = StreamingTableCollector(output)
    feed_and_run_stream(collector, output, [], REQUEST_SCHEMA)
    assert not list_data_files(output)

    requests = [
        (1, "batch", '[{"timestamp":0},{"userId":"a","timestamp":0}]'),
        (2, "event", None),
    ]
    feed_and_run_stream(collector, output, requests, REQUEST_SCHEMA, with_stop=True)
    collected_df = collector.read().select("request_id", "event_index", "day")
    assert to_tuples(collected_df) == [(1, 1, "19700101")]
    assert_same_rows(
        read_rejects(output, "requests-typed-1").select("request_id", "reason"),
        [(1, "no_user"), (2, "malformed")],
    )


def test_log_collector_writes_raw_log_and_receipts_once_across_restart(logs, output):
    collector = StreamingLogCollector(logs, output)
    body = '{"userId":"秋","timestamp":0}'
    feed_and_run_stream(collector, output, [(1, "event", body)], REQUEST_SCHEMA)
    feed_and_run_stream(
        collector,
        output,
        [(2, "batch", f"[{body},{{}}]")],
        REQUEST_SCHEMA,
        with_stop=True,
    )
    assert_same_rows(
        read_receipts(output).select(
            "request_id", "status", "total", "success", "failed"
        ),
        [(1, "accepted", 1, 1, 0), (2, "ok", 2, 1, 1)],
    )
    assert to_tuples(read_log_lines(logs).select("log_dir")) == [("1970/01/01",)] * 2


def test_all_tables_match_batch_result_after_out_of_order_loads(spark, output):
    rng = random.Random(4)
    pages = [None, "/home", "/cart", *(f"/{n}" for n in range(15))]
    timestamps = [
        day * DAY_MS + hour * HOUR_MS for day in (-1, 0, 1, 7, 9) for hour in (0, 23)
    ]
    users = [None, *map(str, range(60))]
    rows = [
        event(
            *map(rng.choice, (users, timestamps, pages)), duration_ms=rng.randint(-1, 9)
        )
        for _ in range(500)
    ]
    tables = IncrementalTables(output, list(ANALYSES.values()))
    for load_id, (start_idx, end_idx) in enumerate(
        pairwise([0, 200, 200, 400, 497, 500])
    ):
        tables.apply(make_df(spark, rows[start_idx:end_idx]), load_id)
    for analysis in ANALYSES.values():
        assert_same_rows(
            tables.read(analysis),
            analysis.rows(enrich_events(make_df(spark, rows)), DEFAULTS),
        )


@pytest.mark.parametrize(
    "job_in",
    [
        partial(IncrementalTables, analyses=[HOURLY]),
        StreamingSessionizer,
        EventDeduplicator,
    ],
)
def test_shuffle_size_and_partition_count_stay_bounded_as_day_grows(
    spark, output, tmp_path, job_in
):
    job = job_in(output)
    shuffle_totals = []
    partition_counts = []
    for load_id in range(24):
        users = [f"{load_id if n % 2 else 'regular'}-{n}" for n in range(400)]
        batch_df = make_df(spark, [event(user, load_id * 1_000) for user in users])
        with track_shuffled_rows(spark, tmp_path) as shuffled_rows:
            job.apply(batch_df, load_id)
        shuffle_totals.append(sum(shuffled_rows))
        partition_dirs = Path(output.path).rglob("shelf=*")
        partition_counts.append(
            max(len(list(path.glob("slot=*"))) for path in partition_dirs)
        )
    assert 0 < sum(shuffle_totals[20:]) <= 1.3 * sum(shuffle_totals[4:8])
    assert max(partition_counts) <= 7


def test_downstream_tables_count_replayed_collector_batch_once(spark, output):
    collector = StreamingTableCollector(output)
    tables = IncrementalTables(output, [DAILY])
    requests_df = make_df(
        spark, [(1, "event", '{"userId":"a","timestamp":0}')], REQUEST_SCHEMA
    )
    for _ in range(2):
        collector.apply(requests_df, load=0)
        stream_df = read_table_stream(output / COLLECTED_EVENTS.name, EVENT_SCHEMA)
        start(stream_df, tables, output / "checkpoint").awaitTermination()
    assert to_tuples(tables.read(DAILY).select("day", "pv")) == [("19700101", 1)]


def test_removes_duplicates_across_restart(output):
    original = event("a", 0, None)
    near_duplicate = event("a", 0, "")
    feed_and_run_stream(EventDeduplicator(output), output, [original, original])
    feed_and_run_stream(
        EventDeduplicator(output), output, [original, near_duplicate], with_stop=True
    )
    assert_same_rows(
        EventDeduplicator(output).read().select("page_url"), [(None,), ("",)]
    )


def test_late_event_merges_two_sessions_across_midnight(output):
    sessionizer = StreamingSessionizer(output)
    feed_and_run_stream(
        sessionizer,
        output,
        [event("a", "2024-05-28 23:40"), event("a", "2024-05-29 00:40")],
    )
    assert sessionizer.read().count() == 2
    late_event = event("a", "2024-05-29 00:10", event_type="purchase")
    feed_and_run_stream(sessionizer, output, [late_event], with_stop=True)
    assert to_tuples(sessionizer.read()) == [
        ("a", at("2024-05-28 23:40"), at("2024-05-29 00:40"), 3, 1)
    ]


def test_day_with_only_superseded_sessions_stays_empty(spark, output):
    sessionizer = StreamingSessionizer(output)
    for load_id, time in enumerate(
        ["29 00:03", "29 00:02", "29 00:01", "28 23:59", "29 00:04"]
    ):
        sessionizer.apply(make_df(spark, [event("a", f"2024-05-{time}")]), load_id)
    assert to_tuples(sessionizer.read()) == [
        ("a", at("2024-05-28 23:59"), at("2024-05-29 00:04"), 5, 0)
    ]


def test_multi_day_sessions_match_batch_result_with_out_of_order_events(spark, output):
    rng, gap_ms = random.Random(3), 12 * HOUR_MS
    rows = [
        event(rng.choice("aaaabbc"), rng.randrange(20 * 4) * DAY_MS // 4)
        for _ in range(160)
    ]
    sessionizer = StreamingSessionizer(output, gap_ms)
    for load_id, batch in enumerate([rows[:60], rows[60:158], rows[158:]]):
        sessionizer.apply(make_df(spark, batch), load_id)
    expected_df = user_sessions(enrich_events(make_df(spark, rows)), gap_ms)
    columns = ["user_id", "start_ms", "end_ms", "events"]
    assert not expected_df.filter(f"end_ms - start_ms > {3 * DAY_MS}").isEmpty()
    assert_same_rows(sessionizer.read().select(columns), expected_df.select(columns))
