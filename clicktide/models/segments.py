"""Behavioral user segmentation."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.web import is_checkout
from clicktide.models.learning import ModelResult
from clicktide.operators.tallies import filter_user_events
from clicktide.runtime import cached, materialize, run_in_parallel


def segment_visitors(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> ModelResult:
    """Cluster users with k-means on activity and their share of search, product and checkout events.

    Features are standardized first. K-means can converge to a poor local optimum, so the best of
    ``num_runs`` initializations is used. The output has each user's features and ``segment``.
    """
    url = F.col("page_url")
    share_conditions = {
        "search_share": F.col("event_type") == "search",
        "product_share": url.contains("/products"),
        "checkout_share": is_checkout(url),
    }
    users = materialize(
        filter_user_events(events)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("day_no").cast("int").alias("active_days"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in share_conditions.items()
            ],
        )
    )
    user_count = users.count()
    if user_count < 2:
        return ModelResult(
            users.withColumn("segment", F.lit(0)), {"unexplained_variance": None}
        )

    log_features = {"log_events": F.log("events"), "log_days": F.log("active_days")}
    assembler = VectorAssembler(
        inputCols=[*log_features, *share_conditions], outputCol="measures"
    )
    assembled = assembler.transform(users.withColumns(log_features))
    scaler = StandardScaler(
        withMean=True, inputCol="measures", outputCol="features"
    ).fit(assembled)
    scaled = scaler.transform(assembled)
    with cached(scaled.select("features")) as train_df:
        estimators = [
            KMeans(
                k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
            )
            for seed in range(num_runs)
        ]
        models = run_in_parallel(
            events.sparkSession,
            [partial(kmeans.fit, train_df) for kmeans in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    total_variance = (user_count - 1) * int(scaler.std.numNonzeros())
    unexplained_variance = (
        best_model.summary.trainingCost / total_variance if total_variance else None
    )
    segmented = best_model.transform(scaled).select(*users.columns, "segment")
    return ModelResult(segmented, {"unexplained_variance": unexplained_variance})
