"""Exact percentiles for groups that are too large to sort or hold in one task."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket is about one percent wide, and about 4,000 buckets cover all 64-bit values.
_BUCKETS_PER_DOUBLING = 64


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_cols: Mapping[int, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact percentiles per key using the nearest-rank method.

    ``output_cols`` maps each percentile to its column name. Values must be non-negative integers;
    nulls are ignored. A log-scale histogram locates the bucket containing each percentile, and only
    the distinct values in those buckets are sorted. ``weight_col`` optionally names a column with
    each row's frequency.
    """
    total_weight = (F.sum(weight_col) if weight_col else F.count("*")).alias("rows")
    bucket = F.floor(F.log2(F.col(value_col) + 1.0) * _BUCKETS_PER_DOUBLING)
    bucketed = df.filter(F.col(value_col).isNotNull()).withColumn("band", bucket)

    def reaches_percentile(cumulative_col: str, percentile: int) -> Column:
        return F.col(cumulative_col) * 100 >= F.col("total") * percentile

    cumulative_window = Window.partitionBy(key_col).orderBy("band")
    key_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        bucketed.groupBy(key_col, "band")
        .agg(total_weight)
        .withColumn("total", F.sum("rows").over(key_window))
        .withColumn("through", F.sum("rows").over(cumulative_window))
        .withColumn("below", F.col("through") - F.col("rows"))
        .filter(
            reduce(
                or_,
                [
                    reaches_percentile("through", p) & ~reaches_percentile("below", p)
                    for p in output_cols
                ],
            )
        )
        .select(key_col, "band", "total", "below")
    )
    bucket_window = Window.partitionBy(key_col, "band").orderBy(value_col)
    return (
        bucketed.groupBy(key_col, "band", value_col)
        .agg(total_weight)
        .join(target_buckets, [key_col, "band"])
        .withColumn("through", F.col("below") + F.sum("rows").over(bucket_window))
        .groupBy(key_col)
        .agg(
            *[
                F.min(
                    F.when(reaches_percentile("through", percentile), F.col(value_col))
                ).alias(name)
                for percentile, name in output_cols.items()
            ]
        )
    )
