"""Tests for batch runs over raw log folders. The malformed lines are synthetic."""

from __future__ import annotations

import json
from dataclasses import astuple, replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from clicktide.plans import backfill
from clicktide.plans.analyses import CORE_ANALYSES, DAILY, FUNNEL, PAGE, RETENTION
from clicktide.plans.archive import audit_folders, compact_archive, decode_lines
from clicktide.plans.batch_run import (
    RunFailedError,
    extend_retention,
    run_analyses,
    run_day,
)
from clicktide.settings import Settings
from clicktide.sources.day_tables import DayTable
from clicktide.sources.log_folders import (
    LINE_SCHEMA,
    MissingInputError,
    read_log_lines,
    restore_archive,
)
from clicktide.sources.rejects import read_rejects
from clicktide.sources.result_store import ResultStore
from tests.support import (
    make_arrow_table,
    to_json_dict,
    assert_same_rows,
    list_data_files,
    event,
    make_df,
    track_scanned_rows,
    track_shuffled_rows,
    read_data_files,
    to_tuples,
    write_log,
)


@pytest.fixture(autouse=True)
def two_days_of_log(logs):
    first_day = [
        event("a", "2024-05-28 10:00", "/home"),
        event("a", "2024-05-28 10:05", "/cart"),
        event("b", "2024-05-28 20:00", '/a|"b"'),
        event(None, "2024-05-28 20:00", "/home"),
        "",
        "cut off {",
    ]
    second_day = [
        event("a", "2024-05-29 01:00", "/home"),
        event("misfiled", "2024-05-28 23:59", None),
        event("undated", None),
    ]
    write_log(logs, "2024/05/28/events.json", first_day)
    write_log(logs, "2024/05/29/events.json", second_day)


def figures(output, analysis):
    return ResultStore(output).table(analysis.layout).figures()


def make_failing_analysis(analysis):
    return replace(analysis, compute=lambda df, _: df.select("no_such_column"))


def test_full_run_returns_reports_writes_backups_and_is_idempotent(logs, output):
    for _ in range(2):
        assert [astuple(report) for report in run_analyses(logs, output)] == [
            ("daily", "ok", 9, 1, 5, 2, 5),
            ("page", "ok", 9, 1, 5, 4, 5),
            ("hourly", "ok", 9, 1, 5, 4, 5),
            ("retention", "ok", 9, 1, 5, 3, 5),
            ("funnel", "ok", 9, 1, 3, 4, 4),
        ]
    assert [figures(output, analysis).count() for analysis in CORE_ANALYSES] == [
        2,
        4,
        4,
        3,
        4,
    ]
    assert (
        read_data_files(output / "backups/all/daily")
        == "20240528\t4\t3\n20240529\t1\t1\n"
    )
    assert read_data_files(output / "backups/all/page").splitlines() == [
        '20240528|/a|"b"\t1',
        "20240528|/cart\t1",
        "20240528|/home\t2",
        "20240529|/home\t1",
    ]
    assert to_tuples(read_rejects(output, "all")) == [
        ("2024/05/28", "events.json", "cut off {", "not_json_object")
    ]


def test_nightly_run_does_not_rewrite_other_partitions(logs, output):
    run_day(logs, output, date(2024, 5, 28))
    first_run_files = list_data_files(output)
    run_day(logs, output, date(2024, 5, 29))
    assert first_run_files <= list_data_files(output)
    assert all("20240529" in name for name in list_data_files(output) - first_run_files)
    assert_same_rows(
        figures(output, DAILY).select("day", "pv"), [("20240528", 3), ("20240529", 1)]
    )


def test_retention_updates_incrementally(logs, output):
    for day in (28, 29):
        extend_retention(logs, output, date(2024, 5, day))
    assert_same_rows(
        figures(output, RETENTION),
        [
            ("20240528", "20240528", 2),
            ("20240528", "20240529", 1),
            ("20240529", "20240529", 1),
        ],
    )


def test_nightly_run_in_non_utc_time_zone_reads_overlapping_folders(logs, output):
    run_day(logs, output, date(2024, 5, 29), [DAILY], Settings(zone="Asia/Shanghai"))
    assert to_tuples(figures(output, DAILY).select("day", "pv", "uv")) == [
        ("20240529", 2, 2)
    ]


def test_missing_input_fails_before_anything_is_written(logs, output):
    with pytest.raises(MissingInputError):
        run_analyses(logs / "nowhere", output)
    with pytest.raises(MissingInputError):
        run_day(logs, output, date(2024, 5, 30))
    assert not output.exists()


def test_essential_job_failure_aborts_run(logs, output):
    with pytest.raises(RunFailedError) as exc_info:
        run_analyses(logs, output, [make_failing_analysis(PAGE), FUNNEL])
    assert [report.status for report in exc_info.value.reports] == ["failed", "skipped"]
    assert figures(output, FUNNEL).isEmpty()


def test_retry_after_failed_partition_overwrite_preserves_existing_rows(
    spark, logs, output, monkeypatch
):
    imported_df = make_df(
        spark, [("20240528", "/imported", 9, None, None)], PAGE.layout.schema
    )
    ResultStore(output).table(PAGE.layout).upsert(imported_df)

    def clear_partition_and_fail(table, df):
        table.clear_day("20240528")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RunFailedError):
        patch.setattr(DayTable, "replace_days", clear_partition_and_fail)
        run_analyses(logs, output, [PAGE])
    run_analyses(logs, output, [PAGE])
    assert_same_rows(figures(output, PAGE).filter("pv = 9"), imported_df)


def test_nonessential_job_failure_is_reported_without_aborting(logs, output):
    reports = run_analyses(
        logs, output, [DAILY, make_failing_analysis(RETENTION), FUNNEL]
    )
    assert [report.status for report in reports] == ["ok", "failed", "ok"]


def test_run_fails_when_its_only_job_fails(logs, output):
    with pytest.raises(RunFailedError):
        run_analyses(logs, output, [make_failing_analysis(RETENTION)])


def test_interrupted_backfill_resumes_from_unfinished_days(logs, output, monkeypatch):
    date_range = (date(2024, 5, 27), date(2024, 5, 29))
    original_read_days = backfill.read_days

    def fail_on_last_day(folder, days, settings):
        if date_range[1] in days:
            raise OSError("stopped")
        return original_read_days(folder, days, settings)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(backfill, "read_days", fail_on_last_day)
        backfill.backfill_days(logs, output, *date_range, days_per_pass=1)
    files_before_resume = list_data_files(output)

    assert_same_rows(
        backfill.backfill_days(logs, output, *date_range),
        [
            ("20240527", "missing_input", 0, None, None, None),
            ("20240528", "done", 6, 3, 2, 3),
            ("20240529", "done", 3, 1, 1, 1),
        ],
    )
    assert files_before_resume and files_before_resume <= list_data_files(output)


def test_backfill_report_excludes_imported_rows_and_empty_folder_is_retried(
    spark, logs, output
):
    imported_df = make_df(
        spark, [("20240529", "/imported", 9, None, None)], PAGE.layout.schema
    )
    ResultStore(output).table(PAGE.layout).upsert(imported_df)
    date_range = (date(2024, 5, 29), date(2024, 5, 30))
    first_day_report = ("20240529", "done", 3, 1, 1, 1)
    write_log(logs, "2024/05/30/events.json", [])
    assert_same_rows(
        backfill.backfill_days(logs, output, *date_range),
        [first_day_report, ("20240530", "missing_input", 0, None, None, None)],
    )
    write_log(logs, "2024/05/30/events.json", [""])
    assert_same_rows(
        backfill.backfill_days(logs, output, *date_range),
        [first_day_report, ("20240530", "done", 1, 0, 0, 0)],
    )


def test_restored_archive_is_not_shuffled_and_rejects_keep_source_file_names(
    spark, tmp_path, output
):
    valid_row = (
        "2024/05/28",
        "big.json",
        '{"userId":"a","pageUrl":"/home","timestamp":0}',
    )
    malformed_rows = [
        ("2024/05/28", "a.json", "{"),
        ("2024/05/28", "a.json", "{"),
        ("misc", "b.json", "{"),
    ]
    pq.write_table(
        make_arrow_table([valid_row] * 20_000 + malformed_rows, LINE_SCHEMA),
        tmp_path / "archive.parquet",
    )
    with track_shuffled_rows(spark, tmp_path) as shuffle_counts:
        restore_archive(str(tmp_path / "archive.parquet"), output / "restored")
        reports = run_analyses(output / "restored", output)
    assert astuple(reports[0]) == ("daily", "ok", 20_003, 3, 20_000, 1, 20_000)
    assert 0 < sum(shuffle_counts) < 100
    assert_same_rows(read_rejects(output, "all").drop("reason"), malformed_rows)


def test_backfill_pass_scans_only_its_own_archive_folders_to_trace_rejects(
    spark, tmp_path, output
):
    # The malformed and empty lines are synthetic.
    bad_lines_by_day = {26: ["{", "{"], 27: ["{", ""], 28: ["{}"]}
    (tmp_path / "archive").mkdir()
    for day, bad_lines in bad_lines_by_day.items():
        event_lines = [
            json.dumps(to_json_dict(event(user, f"2024-05-{day}")))
            for user in ("", None)
        ]
        rows = [
            (f"2024/05/{day}", f"{day}.json", line)
            for line in event_lines * 1_000 + bad_lines
        ]
        pq.write_table(
            make_arrow_table(rows, LINE_SCHEMA), tmp_path / f"archive/{day}.parquet"
        )
    restore_archive(str(tmp_path / "archive"), output / "restored")
    date_range = (date(2024, 5, 26), date(2024, 5, 28))
    with track_scanned_rows(spark, tmp_path) as scan_counts:
        report = backfill.backfill_days(
            output / "restored", output, *date_range, days_per_pass=1
        )

    # Expect scans of the three log folders plus the two archive folders with malformed lines.
    assert 10_000 < sum(scan_counts) < 11_000
    assert_same_rows(
        report,
        [
            (f"202405{day}", "done", 2_000 + len(bad_lines), 1_000, 1, 1)
            for day, bad_lines in bad_lines_by_day.items()
        ],
    )
    for day, bad_lines in bad_lines_by_day.items():
        rejects_df = read_rejects(output, f"202405{day}-202405{day}").drop("reason")
        assert_same_rows(
            rejects_df, [(f"2024/05/{day}", f"{day}.json", "{")] * bad_lines.count("{")
        )


def test_compaction_partitions_by_event_date_and_is_idempotent(logs, output):
    for _ in range(2):
        table = compact_archive(read_log_lines(logs), output)
    assert_same_rows(
        table.read().groupBy("day").count(), [("20240528", 5), ("20240529", 1)]
    )
    assert len(list_data_files(table.folder)) == 2
    reasons_df = read_rejects(output, "compact").select("reason")
    assert_same_rows(reasons_df, [("not_json_object",), ("no_time",)])


def test_decode_and_audit_write_invalid_lines_to_rejects(logs, output):
    decode_lines(read_log_lines(logs), output)
    audit_folders(read_log_lines(logs), output)
    assert to_tuples(read_rejects(output, "decode").select("line")) == [("cut off {",)]
    reasons_df = read_rejects(output, "audit").select("reason")
    assert_same_rows(reasons_df, [("not_json_object",), ("no_time",), ("no_user",)])
