"""Evaluate the models on held-out data and check for leakage of future data."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.functions.times import DAY_MS, HOUR_MS, start_of_day_ms
from clicktide.functions.web import is_product_page
from clicktide.models.automation import (
    compare_with_staff_labels,
    score_automation,
    traffic_without_automation,
)
from clicktide.models.cart_checkout import predict_cart_checkout
from clicktide.models.hourly_forecast import forecast_hourly_views
from clicktide.models.recommendations import recommend_products
from clicktide.models.return_chance import predict_return
from clicktide.models.segments import segment_visitors
from clicktide.operators.reviews import latest_verdicts
from clicktide.operators.tallies import enrich_events, filter_user_events
from clicktide.queries.shared import LATEST_WEEK_START, SHOP_HOST, read_shop_events
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    read_data_files,
    to_tuples,
)

CUTOFF_MS = start_of_day_ms(LATEST_WEEK_START)


@pytest.fixture(scope="module")
def events(spark, sample_data):
    return read_shop_events(spark, str(sample_data / "sf0.01"))


def filter_before_cutoff(events):
    return events.filter(F.col("ts_ms") < CUTOFF_MS)


def columns(df, *sort_cols):
    """Collect the DataFrame, ordered by `sort_cols`, into one NumPy array per column."""
    values = zip(*df.orderBy(*sort_cols).collect(), strict=True)
    return dict(zip(df.columns, map(np.array, values), strict=True))


def auc(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_return_model_beats_active_days_baseline(events, output):
    result = predict_return(events, LATEST_WEEK_START)
    users = columns(result.rows, "user_id")
    probability = users["probability"]
    returned = users["returned"]
    assert auc(probability, returned) > auc(users["active_days"], returned)
    assert np.mean((probability - returned) ** 2) < np.var(returned)
    assert result.quality["auc"] == pytest.approx(auc(probability, returned), abs=0.001)

    days_by_user = defaultdict(set)
    for user, ts_ms in to_tuples(filter_user_events(events).select("user_id", "ts_ms")):
        days_by_user[user].add((ts_ms - CUTOFF_MS) // DAY_MS)
    assert_same_rows(
        result.rows.drop("probability"),
        [
            (
                user,
                sum(day < 0 for day in active_days),
                any(0 <= day < 7 for day in active_days),
            )
            for user, active_days in days_by_user.items()
            if min(active_days) < 0
        ],
    )
    without_future = columns(
        predict_return(filter_before_cutoff(events), LATEST_WEEK_START).rows, "user_id"
    )
    assert without_future["probability"] == pytest.approx(probability, abs=1e-6)

    result.report(output, "return_chance")
    assert '"auc":0.' in read_data_files(output / "quality/return_chance")


def test_cart_model_ranks_checkouts_without_label_leakage(spark, sample_data):
    events = read_shop_events(spark, str(sample_data / "sf0.1"))
    predict = partial(
        predict_cart_checkout, cutoff=LATEST_WEEK_START, own_host=SHOP_HOST
    )
    scored_df = predict(events).rows
    carts = columns(scored_df, "user_id", "day")
    assert auc(carts["probability"], carts["checked_out"]) > 0.6

    first_day_df = scored_df.filter(F.col("cart_ms") < CUTOFF_MS + DAY_MS)
    truncated_df = events.join(
        first_day_df.select("user_id", "cart_ms"), "user_id", "left"
    ).filter((F.col("ts_ms") < CUTOFF_MS) | (F.col("ts_ms") <= F.col("cart_ms")))
    without_future = columns(predict(truncated_df.drop("cart_ms")).rows, "user_id")
    assert not without_future["checked_out"].any()
    with_future = columns(first_day_df, "user_id")
    assert without_future["probability"] == pytest.approx(
        with_future["probability"], abs=1e-6
    )


def test_checkout_counts_only_after_first_cart_on_same_day(spark):
    visits = {
        "yes": [("10:00", "/cart"), ("10:01", "/checkout"), ("10:02", "/cart")],
        "too-early": [
            ("09:00", "/checkout/cart"),
            ("10:00", "/cart"),
            ("10:00", "/checkout"),
        ],
        "no-cart": [("10:00", "/checkout")],
    }
    rows = [
        event(user, f"2025-11-10 {time}", url)
        for user in visits
        for time, url in visits[user]
    ]
    rows.append(event("too-early", "2025-11-11", "/checkout"))
    result = predict_cart_checkout(
        enrich_events(make_df(spark, rows)), LATEST_WEEK_START, SHOP_HOST
    )
    cart = ("20251110", at("2025-11-10 10:00"))
    assert_same_rows(
        result.rows, [("yes", *cart, True, 0.5), ("too-early", *cart, False, 0.5)]
    )


def test_forecast_beats_seasonal_naive_baseline(events):
    hours = columns(forecast_hourly_views(events, LATEST_WEEK_START).rows, "hour")
    timestamps = to_tuples(filter_user_events(events).select("ts_ms"))
    views = Counter((ts_ms - CUTOFF_MS) // HOUR_MS for (ts_ms,) in timestamps)
    assert list(hours["pv"]) == [views[hour] for hour in range(168)]
    assert list(hours["last_week_pv"]) == [views[hour - 168] for hour in range(168)]
    errors = {
        name: abs(hours[name] - hours["pv"]).sum()
        for name in ("forecast", "last_week_pv")
    }
    assert errors["forecast"] < 0.9 * errors["last_week_pv"]

    without_future = columns(
        forecast_hourly_views(filter_before_cutoff(events), LATEST_WEEK_START).rows,
        "hour",
    )
    assert without_future["forecast"] == pytest.approx(hours["forecast"])


def test_forecast_uses_full_history_but_ignores_outlier_dates(spark):
    def forecast_first_hour(rows):
        forecast_df = forecast_hourly_views(
            enrich_events(make_df(spark, rows)), LATEST_WEEK_START
        ).rows
        return forecast_df.orderBy("hour").first()["forecast"]

    def make_monday_events(weeks_ago, views):
        return [
            event("a", CUTOFF_MS - week * 168 * HOUR_MS) for week in weeks_ago
        ] * views

    recent = make_monday_events(range(1, 9), 20)
    old = make_monday_events(range(9, 30), 50)
    outliers = [event("a", day * 24 * HOUR_MS) for day in range(400)]
    assert [
        forecast_first_hour(recent),
        forecast_first_hour(recent + old + outliers),
    ] == [20, 50]


def test_segments_are_compact_and_converged(events):
    users = columns(segment_visitors(events).rows, "user_id")
    shares = [
        users[f"{page_type}_share"] for page_type in ("search", "product", "checkout")
    ]
    features = np.column_stack(
        [np.log(users["events"]), np.log(users["active_days"]), *shares]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users["segment"] == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[users["segment"]]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == users["segment"]) >= 0.95


def test_recommendations_are_top_unseen_pages_and_beat_popularity_baseline(events):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    product_views_df = filter_user_events(events).filter(
        is_product_page(F.col("page_url"))
    )
    for user, url, ts_ms in to_tuples(
        product_views_df.select("user_id", "page_url", "ts_ms")
    ):
        if ts_ms < CUTOFF_MS + 7 * DAY_MS:
            (seen if ts_ms < CUTOFF_MS else held_out)[user].add(url)
    page_users = Counter(url for urls in seen.values() for url in urls)
    category = {url: url.split("/")[2] for url in page_users}
    category_users = Counter(category[url] for url in page_users.elements())

    recommendations = defaultdict(list)
    result = recommend_products(events, LATEST_WEEK_START)
    for user, _, url in sorted(to_tuples(result.rows)):
        recommendations[user].append(url)
    baseline_hits = 0
    for user, urls in seen.items():
        affinity = Counter(category[url] for url in urls)
        scores = {
            url: user_count * affinity[category[url]] / category_users[category[url]]
            + user_count / category_users.total()
            for url, user_count in page_users.items()
            if url not in urls
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[url] for url in recommendations[user]] == pytest.approx(
            top_scores
        )
        popular_urls = sorted(scores, key=lambda url: (-page_users[url], url))[:10]
        baseline_hits += not held_out[user].isdisjoint(popular_urls)

    hits = sum(
        not held_out[user].isdisjoint(urls) for user, urls in recommendations.items()
    )
    assert result.quality == {"users": len(seen), "hits": hits}
    assert hits >= 1.5 * baseline_hits


def test_bot_with_browser_user_agent_is_flagged_and_excluded(spark, events):
    start_ms = at("2024-01-01")
    rows = [
        event(
            "script",
            start_ms + 500 * number,
            f"/products/all/{number}",
            user_agent="Desktop",
        )
        for number in range(200)
    ]
    rows += [
        event("passer-by", start_ms, "/home"),
        event("passer-by", start_ms + 1, "/cart"),
    ]
    combined_df = events.unionByName(
        enrich_events(make_df(spark, rows)), allowMissingColumns=True
    )

    scores_df = score_automation(combined_df).rows
    flagged_users = {row["user_id"] for row in scores_df.filter("automated").collect()}

    assert "script" in flagged_users
    assert not flagged_users & {"passer-by", "guest"}
    assert len(flagged_users) < 0.01 * scores_df.count()
    traffic_df = traffic_without_automation(combined_df, scores_df).filter(
        "day = '20240101'"
    )
    assert to_tuples(traffic_df) == [("20240101", 202, 2, 2, 1)]


def test_flags_are_counted_by_each_users_latest_verdict(spark):
    reviews = [(1, "a", "script", 2), (2, "a", "person", 1)]
    reviews += [(3, "b", "script", 1), (4, "b", None, 1)]
    schema = "review_id bigint, user_id string, verdict string, reviewed_at int"
    scores = [("a", True, 1.0), ("b", False, 0.0), ("c", True, 1.0)]
    agreement_df = compare_with_staff_labels(
        spark.createDataFrame(scores, ["user_id", "automated", "score"]),
        latest_verdicts(make_df(spark, reviews, schema)),
    )
    assert_same_rows(agreement_df, [("script", 1, 1, 1.0), (None, 2, 1, 0.5)])
