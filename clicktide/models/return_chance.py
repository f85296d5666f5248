"""Predict the probability that each known user returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import to_epoch_day
from clicktide.models.learning import (
    ModelResult,
    evaluate_probabilities,
    with_probability,
)
from clicktide.operators.tallies import user_days
from clicktide.runtime import materialize

_HALF_LIFE_DAYS = 7
# Cap event age, because clock skew can backdate events by decades.
_MAX_AGE_DAYS = 60


def predict_return(events: DataFrame, cutoff: date, horizon: int = 7) -> ModelResult:
    """Predict whether each user seen before ``cutoff`` is active in the next ``horizon`` days.

    The model is trained on snapshots at three earlier dates whose labels are fully observed by the
    cutoff. Output columns are (user_id, active_days, returned, probability).
    """
    cutoff_day = to_epoch_day(cutoff)
    snapshot_days = sorted(
        {
            cutoff_day,
            cutoff_day - horizon,
            cutoff_day - horizon * 3 // 2,
            cutoff_day - horizon * 2,
        }
    )
    day_no, as_of = F.col("day_no"), F.col("as_of")
    age = F.when(day_no < as_of, as_of - day_no)
    features = {
        "frequency": F.log(F.count(age)),
        "recency": F.log(F.least(F.min(age), F.lit(_MAX_AGE_DAYS))),
        "tenure": F.log(F.least(F.max(age), F.lit(_MAX_AGE_DAYS))),
        "recent_activity": F.log1p(F.sum(F.pow(0.5, age / _HALF_LIFE_DAYS))),
    }
    snapshots = materialize(
        user_days(events)
        .withColumn("as_of", F.explode(F.lit(snapshot_days)))
        .groupBy("user_id", "as_of")
        .agg(
            F.count(age).cast("int").alias("active_days"),
            F.bool_or(day_no.between(as_of, as_of + horizon - 1)).alias("returned"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(F.col("active_days") > 0)
    )
    scored = with_probability(
        snapshots.filter(as_of == cutoff_day),
        snapshots.filter(as_of < cutoff_day),
        "returned",
        list(features),
    ).select("user_id", "active_days", "returned", "probability")
    return ModelResult(scored, evaluate_probabilities(scored, "returned"))
