"""Shared helpers for model training, evaluation and reporting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.runtime import create_work_folder
from clicktide.sources.filesystem import Folder

# Categorical features are hashed so that model size is independent of their cardinality.
_CATEGORY_HASH_BUCKETS = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and evaluation metrics. Metrics that cannot be computed are None."""

    rows: DataFrame
    quality: dict[str, float | None]

    def report(self, output: Folder, model_name: str) -> None:
        """Log the metrics and write them as one JSON object under ``quality`` in ``output``."""
        _log.info("quality of %s: %s", model_name, self.quality)
        metric_cols = [
            F.lit(value).cast("double").alias(name)
            for name, value in self.quality.items()
        ]
        report = output.spark.range(1, numPartitions=1).select(metric_cols)
        report.write.mode("overwrite").json((output / "quality").child(model_name).path)


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the boolean label's ``probability``.

    If the training data is empty or has a single class, use the Laplace-smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )

    def with_features(input_df: DataFrame) -> DataFrame:
        input_cols = list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=_CATEGORY_HASH_BUCKETS,
                inputCols=list(categorical_cols),
                outputCol="hashed",
            )
            input_df = hasher.transform(input_df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            input_df
        )

    labeled_df = with_features(train_df).withColumn(
        "label", F.col(label_col).cast("double")
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which Spark 4.1 cannot serialize to executors once the session has observed a metric.
    path = (create_work_folder(df.sparkSession, "fitted") / "model").path
    LogisticRegression(regParam=reg_param, tol=1e-5).fit(labeled_df).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(with_features(df)).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def evaluate_probabilities(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and Brier score for ``probability``, plus a constant baseline's score."""
    label = F.col(label_col).cast("double")
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.pow(F.col("probability") - label, 2)).alias("squared_error"),
        F.var_pop(label).alias("constant_squared_error"),
    ).first()
    auc = None
    if metrics["constant_squared_error"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(predictions.withColumn("label", label))
    return {**metrics.asDict(), "auc": auc}
