"""Tests for the five core analyses, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from clicktide.functions.times import expand_day_keys
from clicktide.operators.funnels import funnel_stats, with_conversion_rate
from clicktide.operators.pages import page_stats
from clicktide.operators.retention import retention_matrix
from clicktide.operators.tallies import enrich_events
from clicktide.operators.traffic import daily_stats, hourly_stats
from clicktide.settings import Settings
from tests.support import assert_same_rows, event, make_df


def test_daily_stats_count_repeat_views_and_match_user_ids_exactly(spark):
    users_and_durations = [("a", 10), ("a", 5), ("A", -1), ("", None), (None, 1000)]
    rows = [
        event(user, "2024-05-28", duration_ms=ms) for user, ms in users_and_durations
    ]
    rows += [event("a", None), event("a", "2024-05-29", duration_ms=-1)]
    assert_same_rows(
        daily_stats(enrich_events(make_df(spark, rows))),
        [("20240528", 4, 3, 7, 4), ("20240529", 1, 1, None, 1)],
    )


def test_avg_duration_is_exact_when_sum_exceeds_64_bits(spark):
    rows = [event("a", 0, duration_ms=2**63 - offset) for offset in (1, 1, 3)]
    assert (
        daily_stats(enrich_events(make_df(spark, rows))).first()["avg_duration"]
        == 2**63 - 2
    )


def test_view_types_filter_page_views_but_not_visitors_or_totals(spark):
    rows = [
        event("a", 0, event_type="page_view"),
        event("b", 0, event_type="click"),
        event("c", 0),
    ]
    events_df = enrich_events(make_df(spark, rows), Settings(view_types=("page_view",)))
    assert_same_rows(daily_stats(events_df), [("19700101", 1, 3, None, 3)])


def test_page_views_include_events_with_null_user_id(spark):
    rows = [
        event(None, 0, "/a|b"),
        event("u", 0, "/a|b"),
        event(None, 0, ""),
        event("u", 0, None),
    ]
    assert_same_rows(
        page_stats(enrich_events(make_df(spark, rows))),
        [("19700101", "/a|b", 2, None, 1), ("19700101", "", 1, None, 0)],
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize(
    ("zone", "hours"),
    [
        ("UTC", ["1969123123", "2011123012", "2024031002", "2024052916"]),
        ("Asia/Shanghai", ["1970010107", "2011123020", "2024031010", "2024053000"]),
    ],
)
def test_hourly_stats_use_reporting_time_zone_not_session_time_zone(
    spark, session_zone, zone, hours
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    # The second timestamp does not exist as a local time in Apia, nor the third in New York.
    timestamps = [-1, "2011-12-30 12:00", "2024-03-10 02:30", 1717000000000]
    events_df = enrich_events(
        make_df(session, [event("a", ts) for ts in timestamps]), Settings(zone=zone)
    )
    assert sorted(row["hour"] for row in hourly_stats(events_df).collect()) == hours


def test_retention_pairs_days_within_retention_window(spark):
    days_by_user = {"a": ["02-28", "03-01", "03-06", "03-07"], "b": ["03-01", "03-01"]}
    rows = [
        event(user, f"2024-{day}")
        for user in days_by_user
        for day in days_by_user[user]
    ]
    events_df = enrich_events(make_df(spark, rows))
    first_cohort_rows = [
        ("20240228", day, 1) for day in ("20240228", "20240301", "20240306")
    ]
    assert_same_rows(
        retention_matrix(events_df).filter("base_day <= '20240301'"),
        [
            *first_cohort_rows,
            ("20240301", "20240301", 2),
            ("20240301", "20240306", 1),
            ("20240301", "20240307", 1),
        ],
    )
    assert_same_rows(
        retention_matrix(events_df, first_seen=True),
        [*first_cohort_rows, ("20240301", "20240301", 1)],
    )


def test_funnel_counts_all_steps_up_to_deepest_url_match(spark):
    url_by_user = {
        "a": "/cart?ref=/home",
        "b": "/homepage",
        "c": "/products",
        "d": "/HOME",
    }
    events_df = enrich_events(
        make_df(spark, [event(user, 0, url) for user, url in url_by_user.items()])
    )
    assert_same_rows(
        with_conversion_rate(funnel_stats(events_df)).drop("day"),
        [(0, "/home", 3, 100.0), (1, "/products", 2, 66.67), (2, "/cart", 1, 50.0)],
    )


def test_conversion_rate_skips_missing_steps_and_handles_zero_denominator(spark):
    steps = [("d", 1, 800), ("d", 3, 1), ("d", 4, 0), ("d", 5, 9)]
    funnel_df = with_conversion_rate(
        make_df(spark, steps, "day string, step int, users bigint")
    )
    assert_same_rows(
        funnel_df.select("step", "rate"), [(1, 100.0), (3, 0.13), (4, 0.0), (5, 0.0)]
    )


def test_expand_day_keys_clamps_to_valid_date_range():
    assert expand_day_keys(["00010101", "99991231"], before=1, after=1) == [
        "00010101",
        "00010102",
        "99991230",
        "99991231",
    ]


@pytest.mark.parametrize(
    "wrong", [{"zone": "Mars/Base"}, {"funnel_steps": ()}, {"retention_days": -1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
