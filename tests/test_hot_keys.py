"""Test the operators that split hot keys against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE_MS
from clicktide.operators.funnels import ordered_funnel
from clicktide.operators.percentiles import exact_percentiles
from clicktide.operators.ranking import add_row_numbers, top_n_per_group
from clicktide.operators.sessions import user_sessions
from clicktide.operators.skew import transform_by_key_size, salted_join
from clicktide.operators.tallies import enrich_events
from clicktide.operators.timeline import asof_join, trailing_counts, with_adjacent_rows
from clicktide.settings import FUNNEL_STEPS
from tests.support import assert_same_rows, event, make_df

TIMELINE_SCHEMA = "key string, ts_ms bigint, label string"
# At this threshold, the key "hot" takes the bucketed hot-key path and the others take the default path.
HOT_KEY_THRESHOLD = 150


def generate_timeline(seed, count=500, labels="xyz"):
    """Generate rows clustered around time bucket boundaries, with ties, duplicates and long gaps."""
    rng = random.Random(seed)

    def random_ts_ms():
        minute = rng.choice([-3, 30, 63, 24 * 60 - 2]) + rng.randrange(8) / 2
        return int(minute * MINUTE_MS) + rng.choice([-1, 0, 1])

    keys = ["hot"] * 7 + ["a", "b", ""]
    return [
        (rng.choice(keys), random_ts_ms(), rng.choice(labels)) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session without auto-broadcast or AQE coalescing, so small data shuffles like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def largest_partition_share(df):
    sizes = Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def test_with_adjacent_rows(spread_out):
    rows = generate_timeline(1)
    sorted_rows = sorted(set(rows))

    def get_adjacent_row(index, key):
        exists = 0 <= index < len(sorted_rows) and sorted_rows[index][0] == key
        return sorted_rows[index][1:] if exists else None

    result_df = with_adjacent_rows(
        make_df(spread_out, rows, TIMELINE_SCHEMA), "key", ["label"], HOT_KEY_THRESHOLD
    )
    assert_same_rows(
        result_df,
        [
            (
                *row,
                get_adjacent_row(index - 1, row[0]),
                get_adjacent_row(index + 1, row[0]),
            )
            for index, row in enumerate(sorted_rows)
        ],
    )
    assert largest_partition_share(result_df) < 1 / 3


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spread_out, forward):
    left_rows = generate_timeline(2)
    right_rows = list({row[:2]: row for row in generate_timeline(3, count=30)}.values())

    def find_match(key, ts_ms):
        candidates = [row[1:] for row in right_rows if row[0] == key]
        if forward:
            return min((row for row in candidates if row[0] >= ts_ms), default=None)
        return max((row for row in candidates if row[0] <= ts_ms), default=None)

    dfs = [
        make_df(spread_out, rows, TIMELINE_SCHEMA) for rows in (left_rows, right_rows)
    ]
    assert_same_rows(
        asof_join(*dfs, "key", forward, HOT_KEY_THRESHOLD),
        [(*row, find_match(*row[:2])) for row in left_rows],
    )


def test_with_adjacent_rows_splits_tied_timestamps_across_partitions(spread_out):
    burst = [(7, f"{number:04}") for number in range(2_000)]
    df = make_df(spread_out, [("hot", *row) for row in burst], TIMELINE_SCHEMA)
    result_df = with_adjacent_rows(df, "key", ["label"], HOT_KEY_THRESHOLD)
    windows = zip(burst, [None, *burst], [*burst[1:], None])
    assert_same_rows(
        result_df,
        [("hot", *row, prev_row, next_row) for row, prev_row, next_row in windows],
    )
    assert largest_partition_share(result_df) < 1 / 3


def test_asof_join_splits_duplicate_left_rows_across_partitions(spread_out):
    left_rows = [("hot", 7, "x")] * 2_000
    right_rows = [("hot", ts_ms, "y") for ts_ms in (6, 7, 8)]
    dfs = [
        make_df(spread_out, rows, TIMELINE_SCHEMA) for rows in (left_rows, right_rows)
    ]
    joined_df = asof_join(*dfs, "key", hot_rows=HOT_KEY_THRESHOLD)
    assert_same_rows(joined_df, [(*row, (7, "y")) for row in left_rows])
    assert largest_partition_share(joined_df) < 1 / 2


@pytest.mark.parametrize("span_ms", [MINUTE_MS, 5 * MINUTE_MS])
def test_trailing_counts(spread_out, span_ms):
    rows = generate_timeline(4)

    def count_in_window(key, ts_ms):
        return sum(row[0] == key and ts_ms - span_ms < row[1] <= ts_ms for row in rows)

    counts = Counter(row[:2] for row in rows)
    assert_same_rows(
        trailing_counts(
            make_df(spread_out, rows, TIMELINE_SCHEMA),
            "key",
            span_ms,
            HOT_KEY_THRESHOLD,
        ),
        [
            (*key_and_ts, count, count_in_window(*key_and_ts))
            for key_and_ts, count in counts.items()
        ],
    )


@pytest.mark.parametrize("operator", [user_sessions, ordered_funnel])
def test_hot_key_path_matches_default_path(spark, operator):
    rows = [
        event(f"{key}-{seed}", ts_ms, url)
        for seed in range(20)
        for key, ts_ms, url in generate_timeline(
            seed, count=80, labels=[*FUNNEL_STEPS, None]
        )
    ]
    events = enrich_events(make_df(spark, rows))
    assert_same_rows(operator(events, hot_rows=10), operator(events))


def test_salted_join_splits_hot_key_and_matches_regular_join(spread_out):
    keys = ["hot"] * 900 + ["rare", "unknown", None]
    left_df = make_df(spread_out, list(enumerate(keys)), "id bigint, key string")
    right_df = make_df(
        spread_out, [("hot", 1), ("hot", 2), ("rare", 3)], "key string, value int"
    )
    for how in ("inner", "left"):
        joined_df = salted_join(left_df, right_df, ["key"], spread_by="id", how=how)
        assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert largest_partition_share(joined_df) < 1 / 4


def test_rows_are_numbered_across_partitions(spread_out):
    groups = {"hot": range(700), "small": range(5), None: range(3)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(
        spread_out, random.Random(5).sample(rows, len(rows)), "team string, value int"
    )
    expected = [(group, value, len(groups[group]) - value) for group, value in rows]
    assert_same_rows(
        add_row_numbers(df, ["team"], [F.desc("value")], "place"), expected
    )
    for limit in (0, 4, 5_000):
        assert_same_rows(
            top_n_per_group(df, ["team"], [F.desc("value")], limit),
            [row for row in expected if row[2] <= limit],
        )


def test_exact_percentiles(spark):
    rng = random.Random(6)
    groups = {
        "wide": [rng.randrange(2 ** rng.randrange(64)) for _ in range(1000)],
        "one_band": [10**9 + rng.randrange(50) for _ in range(200)],
        "one_value": [0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentile_cols = {percent: f"p{percent}" for percent in (1, 50, 99, 100)}
    assert_same_rows(
        exact_percentiles(
            make_df(spark, rows, "key string, value bigint"),
            "key",
            "value",
            percentile_cols,
        ),
        [
            (
                key,
                *[
                    sorted(values)[math.ceil(len(values) * p / 100) - 1]
                    for p in percentile_cols
                ],
            )
            for key, values in groups.items()
        ],
    )


def label_by_key_size(df, hot_rows):
    label_normal, label_hot = (
        lambda subset, flag=flag: subset.withColumn("hot", F.lit(flag))
        for flag in (0, 1)
    )
    return transform_by_key_size(df, "key", label_normal, label_hot, hot_rows)


def test_number_of_hot_keys_is_not_capped(spark):
    df = spark.range(50_000).selectExpr("id % 20000 AS key")
    key_counts_df = (
        label_by_key_size(df, hot_rows=3).groupBy("hot").agg(F.count_distinct("key"))
    )
    assert_same_rows(key_counts_df, [(0, 10_000), (1, 10_000)])


def test_hot_key_is_split_when_hot_keys_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    assert largest_partition_share(label_by_key_size(df, hot_rows=100)) < 1 / 4
