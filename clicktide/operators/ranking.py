"""Ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.runtime import checkpoint

_GROUP_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest rank limit that Spark pushes down before a window's shuffle."""
    return int(spark.conf.get(_GROUP_LIMIT_THRESHOLD_KEY))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. The ordering must have no ties.

    For small limits, each task shuffles only its local top rows, so no task receives a whole group.
    Limits above Spark's window group limit threshold fall back to :func:`add_row_numbers`.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    if limit <= get_group_limit_threshold(df.sparkSession):
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        ranked_df = df.withColumn("rank", F.row_number().over(window))
    else:
        ranked_df = add_row_numbers(df, group_cols, order_cols, "rank")
    return ranked_df.filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("int")
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group using a distributed sort."""
    return add_sorted_row_numbers(
        sort_into_partitions(df, *group_cols, *order_cols), group_cols, output_col
    )


def sort_into_partitions(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally and add each row's partition id (``_block``) and position (``_place``).

    Range partition boundaries come from sampling, so the result is checkpointed to keep it stable.
    """
    position_cols = {
        "_block": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_cols).withColumns(position_cols))


def add_sorted_row_numbers(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add group row numbers to :func:`sort_into_partitions` output using per-partition offsets."""
    keyed_df = df.withColumn("_group", F.struct(*group_cols))
    partition_stats = keyed_df.groupBy("_group", "_block").agg(
        F.count("*").alias("size"), F.min("_place").alias("first_place")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_block")
    ) - F.col("size")
    offsets = partition_stats.select(
        "_group", "_block", (rows_before + 1 - F.col("first_place")).alias("_shift")
    )
    return keyed_df.join(offsets, ["_group", "_block"]).select(
        *df.drop("_block", "_place").columns,
        (F.col("_place") + F.col("_shift")).alias(output_col),
    )
