"""Tests for upserts, incremental refresh and lookups."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from clicktide.operators.answers import answer_daily_range, validate_requests
from clicktide.operators.tallies import enrich_events
from clicktide.plans.analyses import (
    ANALYSES,
    CORE_ANALYSES,
    DAILY,
    FUNNEL,
    HOURLY,
    PAGE,
    RETENTION,
)
from clicktide.plans.batch_run import run_analyses
from clicktide.plans.history import import_history
from clicktide.plans.incremental import IncrementalTables
from clicktide.plans.lookups import ResultReader
from clicktide.plans.questions import answer_route
from clicktide.settings import Settings
from clicktide.sources.dataset import SCHEMAS
from clicktide.sources.day_tables import DayTable
from clicktide.sources.filesystem import Folder
from clicktide.sources.rejects import read_rejects
from clicktide.sources.result_store import (
    DAILY_STATS,
    PAGE_STATS,
    RESULT_LAYOUTS,
    ResultStore,
)
from clicktide.sources.stamps import ReusedNameError
from tests.support import (
    assert_same_rows,
    list_data_files,
    event,
    make_df,
    track_scanned_rows,
    write_log,
)


def pages(spark, *rows):
    return make_df(spark, [(*row, None, None) for row in rows], PAGE_STATS.schema)


def page_views(table):
    return table.figures().select("day", "url", "pv")


@pytest.fixture
def store(output):
    return ResultStore(output)


def test_upsert_updates_inserts_and_preserves_other_rows(spark, store):
    table = store.table(PAGE_STATS)
    table.upsert(
        pages(spark, ("00010101", "/a", 1), ("20240528", "/a", 9), ("20240528", "", 2))
    )
    files_before = list_data_files(table.folder / "day=00010101")
    for _ in range(2):
        table.upsert(pages(spark, ("20240528", "/a", 3), ("20240528", "/b", 4)))
        store.create()
    assert_same_rows(
        page_views(table),
        [
            ("00010101", "/a", 1),
            ("20240528", "", 2),
            ("20240528", "/a", 3),
            ("20240528", "/b", 4),
        ],
    )
    assert list_data_files(table.folder / "day=00010101") == files_before


def test_upsert_failure_during_partition_overwrite_loses_no_rows(
    spark, store, monkeypatch
):
    table = store.table(PAGE_STATS)
    table.upsert(pages(spark, ("20240528", "/kept", 1), ("20240528", "/a", 1)))

    def clear_partition_and_fail(self, rows):
        self.clear_day("20240528")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DayTable, "replace_days", clear_partition_and_fail)
        table.upsert(pages(spark, ("20240528", "/a", 2)))

    table.upsert(pages(spark, ("20240528", "/a", 3)))
    table.upsert(pages(spark, ("20240529", "/a", 4)))
    assert_same_rows(
        page_views(table),
        [("20240528", "/kept", 1), ("20240528", "/a", 3), ("20240529", "/a", 4)],
    )


def test_new_tables_are_empty_with_expected_schema(spark, store):
    store.create()
    for layout in RESULT_LAYOUTS:
        df = store.table(layout).figures()
        assert df.isEmpty()
        assert df.dtypes == make_df(spark, [], layout.schema).dtypes


def test_rejects_schema_or_settings_mismatch(store, output):
    for _ in range(2):
        IncrementalTables(output, settings=Settings(funnel_steps=("/秋",)))
    with pytest.raises(ValueError, match="settings"):
        IncrementalTables(output)
    with pytest.raises(ValueError, match="columns"):
        store.table(replace(DAILY_STATS, schema="day string, pv int")).create()


def test_late_load_rewrites_only_affected_partitions(spark, output):
    settings = Settings(
        zone="Asia/Kolkata", funnel_steps=("/a", "/b"), retention_days=3
    )
    initial_events = [
        event("u", f"2024-05-{day} 20:00", "/a") for day in (10, 11, 16, 20)
    ]
    late_events = [
        event("u", "2024-05-14 20:00", "/b"),
        event("v", "2024-05-15 01:00", "/a"),
    ]
    tables = IncrementalTables(output, list(ANALYSES.values()), settings)
    tables.apply(make_df(spark, initial_events), load=1)
    files_before = list_data_files(tables.store.folder)

    for _ in range(2):
        assert tables.apply(make_df(spark, late_events), load=2) == ["20240515"]

    rewritten_partitions = {
        name.split("/")[1]
        for name in list_data_files(tables.store.folder) ^ files_before
    }
    assert rewritten_partitions == {
        "day=20240515",
        "base_day=20240515",
        "base_day=20240512",
    }
    all_events_df = enrich_events(
        make_df(spark, initial_events + late_events), settings
    )
    for analysis in ANALYSES.values():
        assert_same_rows(
            tables.read(analysis), analysis.compute(all_events_df, settings)
        )


def test_load_scans_existing_users_once_and_does_not_rescan_its_own_pages(
    spark, output, tmp_path
):
    events_df = make_df(
        spark, [event(str(n), "2024-05-28", f"/home/{n}") for n in range(3_000)]
    )
    tables = IncrementalTables(output, [DAILY, PAGE, RETENTION, FUNNEL])
    with track_scanned_rows(spark, tmp_path) as scanned_rows:
        tables.apply(events_df, load=1)
    assert sum(scanned_rows) < 1_000

    tables = IncrementalTables(output / "users", [DAILY, RETENTION, FUNNEL])
    tables.apply(events_df, load=1)
    with track_scanned_rows(spark, tmp_path) as scanned_rows:
        tables.apply(events_df, load=2)
    assert 3_000 < sum(scanned_rows) < 4_000


def test_loads_with_nulls_and_duplicates_match_batch_result(spark, output):
    initial_events = [
        event(None, "2024-05-20"),
        event("", "2024-05-21", None),
        event("a", None),
    ]
    initial_events += [
        event("a", "2024-05-21", ""),
        event("a", "2024-05-29", "/cart"),
    ] * 2
    late_events = [
        event("a", "2024-05-21", "/checkout"),
        event("", "2024-05-20"),
        *initial_events[:3],
    ]
    late_events += [event("b", "2024-05-29", None), event(None, "2024-05-30", None)] * 2
    tables = IncrementalTables(output)
    tables.apply(make_df(spark, initial_events), load=1)
    assert tables.apply(make_df(spark, late_events), load=2) == [
        "20240520",
        "20240521",
        "20240529",
    ]
    all_events_df = enrich_events(make_df(spark, initial_events + late_events))
    for analysis in CORE_ANALYSES:
        assert_same_rows(
            tables.read(analysis), analysis.rows(all_events_df, Settings())
        )


def read_daily_views(store):
    return store.table(DAILY_STATS).figures().select("day", "pv", "uv")


def make_daily_cells(spark, *days):
    cells = [("daily_stats", day, "pv", 1, b"77") for day in days]
    return make_df(spark, cells, SCHEMAS["summary_cells"])


def test_rejects_changed_job_list_and_reused_load_id(spark, store, output):
    tables = IncrementalTables(output, [DAILY])
    tables.apply(make_df(spark, [event("a", "2024-05-28")] * 100), load=1)
    with pytest.raises(ValueError, match="jobs"):
        IncrementalTables(output, [DAILY, HOURLY])
    with pytest.raises(ReusedNameError):
        tables.apply(make_df(spark, [event("b", "2024-05-28")]), load=1)
    assert_same_rows(read_daily_views(store), [("20240528", 100, 1)])


def test_batch_runs_and_incremental_loads_cannot_write_to_same_table(logs, output):
    write_log(logs, "2024/05/28/a.json", [event("a", "2024-05-28")])
    run_analyses(logs, output / "run", [DAILY])
    with pytest.raises(ValueError, match="method"):
        IncrementalTables(output / "run", [DAILY])
    IncrementalTables(output / "loaded", [DAILY])
    with pytest.raises(ValueError, match="method"):
        run_analyses(logs, output / "loaded", [DAILY])


def test_loads_can_extend_but_not_overwrite_imported_history(spark, store, output):
    import_history(store, make_daily_cells(spark, "20240527"))
    tables = IncrementalTables(output, [DAILY])
    tables.apply(make_df(spark, [event("a", "2024-05-28")]), load=1)
    with pytest.raises(ValueError, match="20240527"):
        tables.apply(make_df(spark, [event("a", "2024-05-27")]), load=2)
    assert_same_rows(read_daily_views(store), [("20240527", 77, 0), ("20240528", 1, 1)])


def test_day_with_only_null_user_page_views_accepts_further_loads(spark, output):
    tables = IncrementalTables(output, [PAGE])
    for load_id, user in enumerate([None, "a"]):
        tables.apply(make_df(spark, [event(user, "2024-05-28")]), load_id)
    assert_same_rows(tables.read(PAGE), [("20240528", "/home", 2, None, 1)])


def test_reimport_preserves_newer_job_output(spark, store, logs, output):
    write_log(logs, "2024/05/28/a.json", [event("a", "2024-05-28")])
    import_history(store, make_daily_cells(spark, "20240528"))
    run_analyses(logs, output, [DAILY])
    import_history(store, make_daily_cells(spark, "20240527", "20240528"))
    assert_same_rows(read_daily_views(store), [("20240527", 77, 0), ("20240528", 1, 1)])


def test_failed_load_can_be_retried_after_later_loads(
    spark, store, output, monkeypatch
):
    tables = IncrementalTables(output, [DAILY])
    original_pin = Folder.pin
    events_df = make_df(spark, [event("a", "2024-05-28")])

    def fail_before_manifest_write(folder, name, text):
        if folder.path.endswith("_manifests"):
            raise OSError("stopped")
        original_pin(folder, name, text)

    for load_id in range(3):
        tables.apply(events_df, load_id)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "pin", fail_before_manifest_write)
        tables.apply(events_df, load=3)
    for load_id in (4, 3, 0):
        tables.apply(events_df, load_id)
    assert_same_rows(read_daily_views(store), [("20240528", 5, 1)])


def test_top_pages_break_ties_by_url_and_respect_the_limit(spark, store):
    rows = [("20240528", "/b", 5), ("20240528", "/a", 5), ("20240528", "/z", 9)]
    store.table(PAGE_STATS).upsert(pages(spark, *rows, ("20240529", "/later", 99)))
    reader = ResultReader(store)
    day = date(2024, 5, 28)
    for limit, urls in {0: [], 2: ["/z", "/a"], 10: ["/z", "/a", "/b"]}.items():
        assert [row["url"] for row in reader.top_pages(day, limit).collect()] == urls
    with pytest.raises(ValueError):
        reader.top_pages(day, -1)
    assert all("day=20240528" in file for file in reader.top_pages(day).inputFiles())
    assert reader.page_detail(day, "/A").isEmpty()


def test_responses_are_sorted_and_invalid_requests_are_quarantined(
    spark, store, output
):
    days = ["20250102", "20241230", "20250101", "20241231"]
    daily_df = make_df(spark, [(day, 1, 1, 1, 1) for day in days], DAILY_STATS.schema)
    store.table(DAILY_STATS).upsert(daily_df)
    ranges = [
        ("2024-12-31", "2025-01-02"),
        ("2025-01-02", "2025-01-01"),
        ("2025-02-30", None),
    ]
    rows = [
        (request_id, "daily_range", None, *bounds, None, None)
        for request_id, bounds in enumerate(ranges)
    ]
    requests_df = make_df(spark, rows, SCHEMAS["stats_requests"])

    responses_df = answer_route(requests_df, "daily_range", store.read, output)

    assert [row["day"] for row in responses_df.collect()] == sorted(days)[1:]
    assert_same_rows(
        responses_df,
        answer_daily_range(validate_requests(requests_df), store.read(DAILY_STATS)),
    )
    assert_same_rows(
        read_rejects(output, "questions-daily_range").select("request_id", "reason"),
        [(1, "start_after_end"), (2, "bad_start")],
    )
