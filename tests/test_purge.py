"""Test purging users from the logs and result tables. The malformed lines here are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from clicktide.plans.batch_run import run_analyses
from clicktide.plans.history import list_result_rows
from clicktide.plans.purge import purge_users
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import append_events, read_log_lines
from clicktide.sources.result_store import ResultStore
from tests.support import (
    assert_same_rows,
    list_data_files,
    event,
    make_df,
    track_scanned_rows,
    write_log,
)

RETAINED_LINES = [
    "\ufeff{}",
    "",
    'cut {"userId":"bot"',
    "{} 秋\r",
    "{} 秋\r",
    '{"userId":"BOT"}',
]


@pytest.fixture(autouse=True)
def log_and_tables(spark, logs, output):
    write_log(logs, "2024/05/01/a.json", [event("ann", "2024-05-01")])
    write_log(
        logs,
        "2024/05/27/a.json",
        [event("ann", "2024-05-27"), event("bot", "2024-05-30")],
    )
    write_log(
        logs, "2024/05/28/odd name%20.json", ['{"userId":"bot"}', *RETAINED_LINES]
    )
    visits = [
        event(user, "2024-05-28", f"/cart/{user}") for user in ("ann", "bot", None)
    ]
    append_events(make_df(spark, visits), logs, "collected")
    Path(logs.path, "2024/05/28/old.json.gz").write_bytes(
        gzip.compress(b'{"userId":"bot"}\n{}\n')
    )
    write_log(logs, "2024/05/29/only.json", [event("bot", "2024-05-29")])
    run_analyses(logs, output)


@pytest.fixture
def listed(spark):
    return make_df(
        spark, [("bot",), ("bot",), (None,), ("stranger",)], "user_id string"
    )


def test_retried_purge_matches_full_recompute_and_preserves_other_lines(
    logs, output, listed, monkeypatch
):
    lines = read_log_lines(logs).collect()
    files_before = list_data_files(output / "tables")
    original_inode = Path(logs.path, "2024/05/01/a.json").stat().st_ino
    original_replace = Folder.take_place_of

    def fail_after_first_file(source, target):
        original_replace(source, target)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "take_place_of", fail_after_first_file)
        purge_users(logs, output, listed)
    purge_users(logs, output, listed)

    expected_lines = [
        row for row in lines if row.line in RETAINED_LINES or '"bot"' not in row.line
    ]
    assert_same_rows(read_log_lines(logs), expected_lines)
    rewritten = (
        Path(logs.path, "2024/05/28/odd name%20.json").read_bytes().decode("utf-8-sig")
    )
    assert rewritten.split("\n")[:-1] == RETAINED_LINES
    assert Path(logs.path, "2024/05/01/a.json").stat().st_ino == original_inode

    run_analyses(logs, output / "fresh")
    assert_same_rows(
        list_result_rows(ResultStore(output)),
        list_result_rows(ResultStore(output / "fresh")),
    )
    changed_partitions = {
        name.rpartition("/")[0]
        for name in files_before ^ list_data_files(output / "tables")
    }
    assert {name for name in changed_partitions if name[-2:] < "28"} == {
        "user_retention/base_day=20240527"
    }


def test_purge_is_idempotent(logs, output, listed):
    assert purge_users(logs, output, listed) == ["20240528", "20240529", "20240530"]
    files_before = list_data_files(output)
    assert purge_users(logs, output, listed) == []
    assert list_data_files(output) == files_before


def test_folder_without_purged_users_is_scanned_once(
    spark, tmp_path, logs, output, listed
):
    write_log(logs, "2024/05/26/busy.json", [event("ann", "2024-05-26")] * 5_000)
    with track_scanned_rows(spark, tmp_path) as scanned_counts:
        purge_users(logs, output, listed)
    assert 5_000 < sum(scanned_counts) < 6_000


def test_line_is_purged_only_if_parsed_user_id_matches(spark, logs, output):
    purged_lines = [
        ' \t{"userId":"bot"} and more',
        '{"user\\u0049d":"b\\u006ft"}',
        '{"userId":"ann","userId":"bot"}',
        '{"extra":{"userId":"ann"},"userId":"bot","timestamp":1e17}',
        '{"userId":7}',
        '{"userId":""}',
        '{"userId":""}',
    ]
    retained_lines = [
        '{"userId":"bot","timestamp":"soon"}',
        '{"userId":"bot","pageUrl":["/home"]}',
        '{"userId":"bot","pageUrl":"\\x"}',
        '{"userId":"bot","userId":"ann"}',
        '{"userId":"bot","userId":null}',
        '{"extra":{"userId":"bot"}}',
        '[{"userId":"bot"}]',
        '{"userId":"bot"',
        '{"userId":"bot"',
        "",
    ]
    write_log(logs, "undated/odd.json", [*purged_lines, *retained_lines, *purged_lines])
    purge_users(
        logs,
        output,
        make_df(spark, [("bot",), ("7",), ("",), (None,)], "user_id string"),
    )
    assert (
        Path(logs.path, "undated/odd.json").read_text().split("\n")[:-1]
        == retained_lines
    )
