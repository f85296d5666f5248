"""Tests for ingesting collector requests into log folders. The malformed bodies are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from clicktide.operators.parsing import parse_lines
from clicktide.plans.collector import (
    collect_requests,
    log_decoded_events,
    read_receipts,
)
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import (
    MissingInputError,
    append_events,
    read_log_lines,
)
from clicktide.sources.rejects import read_rejects
from clicktide.sources.sample_events import generate_sample_events
from clicktide.sources.stamps import ReusedNameError
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    event,
    make_df,
    write_log,
)

REQUEST_SCHEMA = "request_id bigint, endpoint string, body string"
REQUESTS = [
    (1, "event", '{"userId":"秋","timestamp":-1}'),
    (2, "event", '{"userId":" ","timestamp":0}'),
    (3, "event", '[{"userId":"a","timestamp":0}]'),
    (4, "batch", '[{"userId":" ","timestamp":0},{"timestamp":0},{"userId":"a"}]'),
    (5, "batch", '[{"userId":"a","timestamp":0},7]'),
    (6, "batch", "[]"),
    (7, "health", "{}"),
]
EXPECTED_LOG_ROWS = [("1969/12/31", "秋"), ("1970/01/01", " ")]


def read_logged_events(logs):
    return parse_lines(read_log_lines(logs)).select("log_dir", "user_id")


def test_every_request_gets_a_receipt_and_every_event_is_logged_or_rejected(
    spark, logs, output
):
    receipts_df = collect_requests(
        make_df(spark, REQUESTS, REQUEST_SCHEMA), logs, output, "first"
    )
    assert_same_rows(
        receipts_df.select("request_id", "status", "success", "failed"),
        [
            (1, "accepted", 1, 0),
            (2, "no_user", 0, 1),
            (3, "malformed", 0, 0),
            (4, "ok", 1, 2),
            (5, "malformed", 0, 0),
            (6, "empty", 0, 0),
            (7, "unknown_endpoint", 0, 0),
        ],
    )
    assert_same_rows(read_logged_events(logs), EXPECTED_LOG_ROWS)
    rejects_df = read_rejects(output, "requests-first")
    assert_same_rows(
        rejects_df.filter("event_index IS NOT NULL").drop("text"),
        [(2, 0, "no_user"), (4, 1, "no_user"), (4, 2, "no_time")],
    )
    assert_same_rows(
        rejects_df.filter("event_index IS NULL").select("request_id", "text"),
        [
            (request_id, body)
            for request_id, _, body in REQUESTS
            if request_id in (3, 5, 6, 7)
        ],
    )


def test_interrupted_delivery_resumes_without_duplicates(
    spark, logs, output, monkeypatch
):
    requests_df = make_df(spark, REQUESTS, REQUEST_SCHEMA)
    original_move_to = Folder.move_to

    def fail_on_second_date(folder, target):
        if "1970/01/01" in target.path:
            raise OSError("stopped")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_on_second_date)
        collect_requests(requests_df, logs, output, "first")
    assert_same_rows(read_logged_events(logs), EXPECTED_LOG_ROWS[:1])
    assert read_receipts(output).isEmpty()

    collect_requests(requests_df, logs, output, "first")
    assert_same_rows(read_logged_events(logs), EXPECTED_LOG_ROWS)
    collect_requests(requests_df, logs, output, "second")
    assert_same_rows(read_logged_events(logs), EXPECTED_LOG_ROWS * 2)


def test_reusing_delivery_name_for_different_requests_fails_without_receipts(
    spark, logs, output
):
    requests_df = make_df(spark, REQUESTS, REQUEST_SCHEMA)
    collect_requests(requests_df, logs, output, "first")
    collect_requests(requests_df.repartition(3), logs, output, "first")
    conflicting_df = make_df(
        spark, [(8, "event", '{"userId":"b","timestamp":0}')], REQUEST_SCHEMA
    )
    for output_dir in (output, output / "elsewhere"):
        with pytest.raises(ReusedNameError):
            collect_requests(conflicting_df, logs, output_dir, "first")
        assert read_receipts(output_dir).filter("request_id = 8").isEmpty()
    assert read_receipts(output).count() == len(REQUESTS)
    assert_same_rows(read_logged_events(logs), EXPECTED_LOG_ROWS)


def test_append_preserves_existing_lines(spark, logs, output):
    write_log(logs, "1970/01/01/events.json", [event("old", 0)])
    rows = [event("new", 1), event(None, 1), event("undated", 2**62)]
    log_decoded_events(make_df(spark, rows), logs, output, "more")
    assert_same_rows(
        read_logged_events(logs), [("1970/01/01", "old"), ("1970/01/01", "new")]
    )
    reasons_df = read_rejects(output, "events-more").select("reason")
    assert_same_rows(reasons_df, [("no_user",), ("no_time",)])
    assert all(name.startswith("1970/01/01/more/") for name in list_data_files(logs))


def test_rejects_path_traversal_in_delivery_name(spark, logs):
    with pytest.raises(ValueError):
        append_events(make_df(spark, [event("a", 0)]), logs, "../elsewhere")


def test_reader_finds_nested_files_and_splits_only_on_line_feeds(logs):
    write_log(logs, "2024/05/28/host-1/deep/a.json", ["one\rline\r", ""])
    write_log(logs, "2024/05/29/b.json", ["other day"])
    write_log(logs, "2024/05/28/_hidden.json", ["unfinished"])
    assert_same_rows(
        read_log_lines(logs, [date(2024, 5, 28)]),
        [("2024/05/28", "a.json", "one\rline\r"), ("2024/05/28", "a.json", "")],
    )
    with pytest.raises(MissingInputError):
        read_log_lines(logs, [date(2024, 5, 30)])


def test_sample_events_are_deterministic_and_evenly_distributed_across_days(spark):
    end_ms = at("2024-05-09")
    rows = generate_sample_events(
        spark, 400, end_ms, days=8, users=20, pages=["/home"]
    ).collect()
    assert (
        rows
        == generate_sample_events(
            spark, 400, end_ms, days=8, users=20, pages=["/home"]
        ).collect()
    )
    day_offsets = sorted((end_ms - 1 - row["ts_ms"]) // 86_400_000 for row in rows)
    assert day_offsets == [day for day in range(8) for _ in range(50)]
    assert len({row["user_id"] for row in rows}) == 20
    assert all(1_000 <= row["duration_ms"] < 60_000 for row in rows)
