"""Unsupervised bot detection that scores each user's browsing against the population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE_MS, day_key
from clicktide.functions.web import classify_device
from clicktide.models.learning import ModelResult
from clicktide.operators.tallies import condense, filter_user_events
from clicktide.operators.timeline import time_slice
from clicktide.runtime import materialize

# Signals that are high for bots: events per active minute, the share of events with no dwell
# time, the share with no referrer, and the ratio of distinct pages to events.
SIGNALS = ("pace", "no_dwell_share", "no_referrer_share", "page_variety")

# Pseudocount added to each share's denominator so that short visits do not score highly.
_SMOOTHING_COUNT = 5
# A signal saturates at this multiple of its spread (90th percentile minus median).
_MAX_Z_SCORE = 3
_MIN_SPREAD = 0.05


def score_automation(events: DataFrame, threshold: float = 0.6) -> ModelResult:
    """Compute each user's signals, a ``score`` from 0 to 1 and an ``automated`` flag.

    The score is the mean of the signals, each normalized against the population. No single signal
    can reach the threshold, so a high-traffic shared ID is not flagged as a bot. User agents are
    easily spoofed and do not affect the score; self-declared bots are used only for evaluation.
    """
    users = materialize(_compute_signals(filter_user_events(events)))
    quantile_exprs = [
        F.percentile_approx(name, [0.5, 0.9]).alias(name) for name in SIGNALS
    ]
    quantiles = users.agg(*quantile_exprs).first()

    def normalize_signal(signal: str) -> Column:
        median, p90 = quantiles[signal] or (0.0, 0.0)
        scaled = (F.col(signal) - median) / (
            max(p90 - median, _MIN_SPREAD) * _MAX_Z_SCORE
        )
        return F.greatest(F.least(scaled, F.lit(1.0)), F.lit(0.0))

    score = sum(normalize_signal(signal) for signal in SIGNALS) / len(SIGNALS)
    scored = users.withColumn("score", score).withColumn(
        "automated", F.col("score") >= threshold
    )
    metrics = scored.agg(
        F.count("*").alias("users"),
        F.count_if("automated").alias("automated_users"),
        F.avg(F.when(F.col("declared_bot"), F.col("automated").cast("int"))).alias(
            "bot_recall"
        ),
    )
    return ModelResult(scored, metrics.first().asDict())


def compare_with_staff_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the user count, flagged count and mean score per staff label (null if unlabeled)."""
    return (
        scores.join(labels, "user_id", "left")
        .groupBy("verdict")
        .agg(
            F.count("*").alias("users"),
            F.count_if("automated").alias("flagged"),
            F.avg("score").alias("mean_score"),
        )
    )


def traffic_without_automation(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Return daily page views and unique visitors, with and without automated users."""
    is_human = ~F.col("automated").eqNullSafe(True)
    return (
        condense(filter_user_events(events), ["user_id", "day_no"], ["views"])
        .join(
            scores.filter("automated").select("user_id", "automated"), "user_id", "left"
        )
        .groupBy(day_key(F.col("day_no")).alias("day"))
        .agg(
            F.sum("views").alias("pv"),
            F.count("*").alias("uv"),
            F.sum(F.when(is_human, F.col("views")).otherwise(0)).alias("human_pv"),
            F.count_if(is_human).alias("human_uv"),
        )
    )


def _compute_signals(events: DataFrame) -> DataFrame:
    def smoothed_share(count_col: str) -> Column:
        return F.col(count_col) / (F.col("events") + _SMOOTHING_COUNT)

    event_counts = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_distinct(time_slice(MINUTE_MS)).alias("minutes"),
        F.count_if(F.col("dwell_count") == 0).alias("no_dwell"),
        F.count_if(F.coalesce("referrer", F.lit("")) == "").alias("no_referrer"),
        F.count_if(classify_device(F.col("user_agent")) == "bot").alias("as_bot"),
    )
    page_counts = events.groupBy("user_id").agg(
        F.count_distinct("page_url").alias("pages")
    )
    return event_counts.join(page_counts, "user_id").select(
        "user_id",
        "events",
        (F.col("events") / F.col("minutes")).alias("pace"),
        smoothed_share("no_dwell").alias("no_dwell_share"),
        smoothed_share("no_referrer").alias("no_referrer_share"),
        smoothed_share("pages").alias("page_variety"),
        (F.col("as_bot") * 2 > F.col("events")).alias("declared_bot"),
    )
