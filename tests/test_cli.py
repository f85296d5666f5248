"""End-to-end CLI tests covering argument parsing, printed output and exit codes."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from clicktide.cli import main
from clicktide.plans.analyses import ANALYSES, DAILY
from tests.support import list_data_files, event, make_df, write_log


@pytest.fixture
def cli(spark, capsys):
    def invoke(*arguments, exit_code=0):
        argv = [getattr(argument, "path", str(argument)) for argument in arguments]
        assert main(argv, spark) == exit_code
        return [
            json.loads(line) for line in capsys.readouterr().out.split("\n") if line
        ]

    return invoke


@pytest.fixture
def data_dir(sample_data):
    return sample_data / "sf0.001"


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "run --input logs",
        "run --input logs --output out --fast",
        "run --input logs --output out --jobs weekly",
        "run-day --input logs --output out --date 2024-02-30",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_nightly_run_defaults_to_today_and_exits_with_1_on_missing_input(
    spark, logs, capsys
):
    start_time = datetime.now(UTC)
    assert main(["run-day", "--input", logs.path, "--output", logs.path], spark) == 1
    stderr = capsys.readouterr().err
    assert any(f"{now:%Y/%m/%d}" in stderr for now in (start_time, datetime.now(UTC)))


def test_missing_folders_fail_instead_of_returning_empty_results(cli, output):
    cli("lookup", "--output", output, "daily", "2024-05-28", exit_code=1)
    cli("query", "daily_traffic", "--data", output, exit_code=1)


def test_all_lookups_return_expected_results_after_run(cli, logs, output):
    events = [
        event("a", "2024-05-28 09:00", "/home"),
        event("b", "2024-05-28 23:00", "/products"),
        event("a", "2024-05-29 00:00", "/home"),
    ]
    write_log(logs, "2024/05/28/a.json", events)
    reports = cli("run", "--input", logs, "--output", output)
    assert [report["status"] for report in reports] == ["ok"] * 5

    def lookup(column, *lookup_args):
        return [row[column] for row in cli("lookup", "--output", output, *lookup_args)]

    day = "2024-05-28"
    assert lookup("uv", "daily", day) == [2]
    assert lookup("uv", "daily", "2024-05-27") == []
    assert lookup("day", "daily_range", day, "2024-05-29") == ["20240528", "20240529"]
    assert lookup("url", "top_pages", day, "--limit", 1) == ["/home"]
    assert lookup("pv", "page_detail", day, "/products") == [1]
    assert lookup("hour", "hourly", day) == ["2024052809", "2024052823"]
    assert lookup("users", "retention", day) == [2, 1]
    assert lookup("rate", "funnel", day) == [100.0, 50.0]
    assert sorted(lookup("next_day_users", "overview")) == [0, 1]


def test_failed_daily_job_exits_with_1_and_skips_remaining_jobs(
    cli, logs, output, monkeypatch
):
    write_log(logs, "2024/05/28/a.json", [event("a", "2024-05-28")])
    monkeypatch.setitem(
        ANALYSES, "daily", replace(DAILY, compute=lambda df, _: df["nothing"])
    )
    reports = cli("run", "--input", logs, "--output", output, exit_code=1)
    assert [report["status"] for report in reports] == ["failed"] + ["skipped"] * 4
    assert not list_data_files(output / "tables") and not list_data_files(
        output / "backups"
    )


def test_streamed_requests_are_included_in_nightly_run_and_can_be_purged(
    cli, spark, logs, output
):
    bodies = [
        f'{{"userId":"{user}","pageUrl":"/a","timestamp":0,"duration":4}}'
        for user in "abb"
    ]
    requests = [(request_id, "event", body) for request_id, body in enumerate(bodies)]
    input_dir = output / "feed"
    users_dir = output / "users"
    make_df(
        spark, requests, "request_id bigint, endpoint string, body string"
    ).write.save(input_dir.path)
    make_df(spark, [("b",)], "user_id string").write.save(users_dir.path)

    def get_page_metrics():
        (row,) = cli("lookup", "--output", output, "page_detail", "1970-01-01", "/a")
        return row["pv"], row["avg_duration"], row["unique_users"]

    cli("stream", "collector", "--input", input_dir, "--logs", logs, "--output", output)
    cli("run-day", "--input", logs, "--output", output, "--date", "1970-01-01")
    assert get_page_metrics() == (3, 4, 2)
    purge_args = ("purge", "--users", users_dir, "--input", logs, "--output", output)
    assert cli(*purge_args) == [{"corrected_days": ["19700101"]}]
    assert get_page_metrics() == (1, 4, 1)


def test_sample_events_pass_audit_and_compaction(cli, logs, output):
    cli("sample", "--logs", logs, "--count", 40, "--days", 2)
    path_args = ("--input", logs, "--output", output)
    assert (
        sum(row["usable"] - row["misfiled"] for row in cli("audit", *path_args)) == 40
    )
    assert sum(row["events"] for row in cli("compact", *path_args)) == 40


def test_collected_requests_can_be_backfilled(cli, logs, output, data_dir):
    requests_path = data_dir / "collector_requests.parquet"
    cli(
        "collect",
        "--requests",
        requests_path,
        "--logs",
        logs,
        "--output",
        output,
        "--delivery",
        "one",
    )
    date_args = ("--first", "2025-10-05", "--last", "2025-10-12")
    report = cli("backfill", "--input", logs, "--output", output, *date_args)
    assert len(report) == 8
    assert {row["status"] for row in report} == {"missing_input", "done"}


def test_imported_history_matches_source_cells(cli, output, data_dir):
    cli("init-tables", "--output", output, "--history", data_dir)
    requests_path = data_dir / "stats_requests.parquet"
    from_tables = cli(
        "answer", "funnel", "--requests", requests_path, "--output", output
    )
    from_cells = cli("query", "read_funnel", "--data", data_dir)
    assert from_cells and sorted(from_tables, key=str) == sorted(from_cells, key=str)


def test_stream_and_refresh_produce_identical_tables(cli, tmp_path, data_dir):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    shutil.copy(data_dir / "log_events.parquet", input_dir)
    stream_output = tmp_path / "streamed"
    refresh_output = tmp_path / "loaded"
    cli(
        "stream",
        "event-tables",
        "--input",
        input_dir,
        "--output",
        stream_output,
        "--jobs",
        "daily",
    )
    cli(
        "refresh",
        "--events",
        input_dir,
        "--output",
        refresh_output,
        "--load",
        1,
        "--jobs",
        "daily",
    )
    lookup_args = ("daily_range", "2025-10-01", "2025-11-30")
    streamed_rows = cli("lookup", "--output", stream_output, *lookup_args)
    assert streamed_rows and streamed_rows == cli(
        "lookup", "--output", refresh_output, *lookup_args
    )
