"""Verdicts from manual staff reviews of user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the verdict of each user's latest review, breaking ties by highest ``review_id``."""
    latest_verdict = F.max(F.struct("reviewed_at", "review_id", "verdict"))["verdict"]
    return (
        reviews.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(latest_verdict.alias("verdict"))
    )
