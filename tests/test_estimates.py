"""Tests comparing sketch estimates with exact results at cardinalities above sketch capacity."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import DAY_MS, format_day
from clicktide.operators import sketches
from clicktide.operators.pages import page_stats
from clicktide.operators.tallies import enrich_events
from clicktide.plans.visitor_sketches import store_visitor_sketches
from clicktide.queries import audience, estimates
from clicktide.queries.shared import read_shop_events
from clicktide.sources.dataset import read_table
from tests.support import assert_same_rows, event, make_df

# Active user IDs keyed by days since the Unix epoch. Each user has one event per active day.
USERS_BY_DAY = {
    0: range(200_000),
    1: range(150_000, 300_000),
    6: range(10),
    7: range(5, 400),
    31: range(290_000, 310_000),
}
DAY_NUMBERS = {
    format_day(date(1970, 1, 1) + timedelta(day)): day for day in USERS_BY_DAY
}


@pytest.fixture(scope="module")
def events(spark):
    """Build events whose dwell time equals their numeric user ID."""
    events_df = make_df(spark, [])
    for day, users in USERS_BY_DAY.items():
        day_df = spark.range(users.start, users.stop).select(
            F.col("id").cast("string").alias("user_id"),
            F.lit("/home").alias("page_url"),
            F.lit(day * DAY_MS).alias("ts_ms"),
            F.col("id").alias("duration_ms"),
        )
        events_df = events_df.unionByName(day_df, allowMissingColumns=True)
    return events_df


def test_stored_sketches_estimate_range_visitors_and_retention(events, output):
    sketches_df = store_visitor_sketches(events, output).read()
    assert sketches_df.agg(F.max(F.length("visitors"))).first()[0] < 2**20

    range_rows = sketches.estimate_range_visitors(sketches_df).collect()
    assert len(range_rows) == 3 * len(USERS_BY_DAY)
    for end_day, span, views, estimate in range_rows:
        end = DAY_NUMBERS[end_day]
        daily_users = [
            users for day, users in USERS_BY_DAY.items() if end - span < day <= end
        ]
        assert views == sum(map(len, daily_users))
        assert estimate == pytest.approx(len(set().union(*daily_users)), rel=0.02)

    day_pairs = []
    retention_rows = sketches.estimate_retention(sketches_df).collect()
    for base_day, active_day, base_estimate, estimate in retention_rows:
        day_pairs.append((DAY_NUMBERS[base_day], DAY_NUMBERS[active_day]))
        base_users, active_users = (set(USERS_BY_DAY[day]) for day in day_pairs[-1])
        assert base_estimate == pytest.approx(len(base_users), rel=0.02)
        assert estimate == pytest.approx(
            len(base_users & active_users), abs=0.01 * len(base_users | active_users)
        )
    assert sorted(day_pairs) == [
        (a, b) for a in USERS_BY_DAY for b in USERS_BY_DAY if 0 < b - a <= 30
    ]


def test_page_visitor_estimates_are_within_tolerance(events):
    rows = sketches.estimate_page_visitors(enrich_events(events)).collect()
    assert len(rows) == len(USERS_BY_DAY)
    for day, _, views, estimate in rows:
        assert views == len(USERS_BY_DAY[DAY_NUMBERS[day]])
        assert 0.95 * views <= estimate <= views


def test_sketches_count_empty_user_id_but_ignore_null(spark):
    events_df = enrich_events(
        make_df(spark, [event("", 0, "/a"), event("", 0, "/a"), event(None, 0, "/b")])
    )
    assert_same_rows(
        sketches.estimate_page_visitors(events_df).drop("day"),
        [("/a", 2, 1), ("/b", 1, 0)],
    )
    ranges_df = sketches.estimate_range_visitors(
        sketches.daily_visitor_sketches(events_df), spans=[1]
    )
    assert_same_rows(ranges_df, [("19700101", 1, 2, 1)])


def test_dwell_quantiles_are_within_rank_error_tolerance(events):
    durations_by_day = {
        key: list(USERS_BY_DAY[day]) for key, day in DAY_NUMBERS.items()
    }
    durations_by_day["all"] = [
        value for values in durations_by_day.values() for value in values
    ]
    rows = sketches.estimate_dwell_quantiles(enrich_events(events)).collect()
    assert {row["day"]: row["known_count"] for row in rows} == {
        day: len(values) for day, values in durations_by_day.items()
    }
    for day, count, *quantile_estimates in rows:
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), quantile_estimates, strict=True
        ):
            assert estimate in durations_by_day[day]
            assert (
                sum(value < estimate for value in durations_by_day[day])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in durations_by_day[day])
                >= (quantile - 0.005) * count
            )


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    bucket = F.col("id") % 20_000
    user_id = (
        F.when(bucket >= 10_000, None)
        .when(bucket < 3_000, "guest")
        .when(bucket < 3_050, "")
        .when(bucket < 3_089, "just too rare")
        .otherwise(F.col("id").cast("string"))
    )
    events_df = spark.range(600_000).select(user_id.alias("user_id"))
    rows = sketches.heavy_hitters(events_df, ["user_id"]).collect()
    assert {row["total"] for row in rows} == {300_000}
    assert {
        row["field_value"]: row["events_estimate"] for row in rows
    } == pytest.approx({"guest": 90_000, "": 1_500}, abs=150)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def test_page_estimates_on_sample_data(spark, data_dir):
    exact_df = page_stats(read_shop_events(spark, data_dir))
    joined_df = estimates.approx_page_visitors(spark, data_dir).join(
        exact_df, ["day", "url", "pv"], "full"
    )
    within_tolerance = (
        "abs(users_estimate - unique_users) <= greatest(1, 0.05 * unique_users)"
    )
    assert joined_df.filter(f"({within_tolerance}) IS NOT TRUE").collect() == []


def test_range_estimates_on_sample_data_are_exact_below_sketch_capacity(
    spark, data_dir
):
    exact_df = audience.rolling_active_users(spark, data_dir)
    assert_same_rows(
        estimates.approx_range_visitors(spark, data_dir).drop("pv"),
        exact_df.selectExpr("day", "stack(3, 1, dau, 7, wau, 30, mau)"),
    )


def test_heavy_hitters_on_sample_data(spark, data_dir):
    rows = estimates.approx_heavy_hitters(spark, data_dir).collect()
    for field in ("page_url", "user_id", "ip_address"):
        values_df = read_table(spark, data_dir, "log_events").select(field).dropna()
        exact_counts = dict(values_df.groupBy(field).count().collect())
        total = sum(exact_counts.values())
        heavy_hitters = {
            row["field_value"]: row for row in rows if row["field"] == field
        }
        assert heavy_hitters.keys() >= {
            value for value in exact_counts if exact_counts[value] >= 0.005 * total
        }
        for value, row in heavy_hitters.items():
            assert row["total"] == total
            assert exact_counts[value] >= 0.004 * total
            assert row["events_estimate"] == pytest.approx(
                exact_counts[value], abs=0.001 * total
            )


def test_dwell_quantiles_are_exact_for_small_inputs(spark):
    durations = [None, -1, 5, 5, 70, 2**63 - 1]
    events_df = enrich_events(
        make_df(spark, [event(None, -1, duration_ms=value) for value in durations])
    )
    assert_same_rows(
        sketches.estimate_dwell_quantiles(events_df),
        [(day, 4, 5, 2**63 - 1, 2**63 - 1) for day in ("19691231", "all")],
    )
