"""Skew-safe operators for per-key, order-dependent processing of events.

A window partitioned by user stalls on a shared id, such as the one for signed-out visitors. For
such hot keys, these operators sort within slices of the timeline and pass on at most two boundary
rows per slice to connect them, so no task receives all of a key's events. All use ``ts_ms`` as the
event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clicktide.functions.times import MINUTE_MS, period_index
from clicktide.operators.ranking import sort_into_partitions
from clicktide.operators.skew import HOT_KEY_THRESHOLD, transform_by_key_size
from clicktide.runtime import materialize

SLICE_MS = 2 * MINUTE_MS


def time_slice(slice_ms: int = SLICE_MS) -> Column:
    """Return the index of the fixed-width time slice that contains ``ts_ms``."""
    return period_index(F.col("ts_ms"), slice_ms)


def with_balanced_slices(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``_slice``, the index of roughly equal-sized range partitions in the given order.

    Unlike fixed-width time slices, these also split bursts of events. Tied rows share a slice.
    """
    sliced_df = (
        sort_into_partitions(df, *order_cols)
        .drop("_place")
        .withColumnRenamed("_block", "_slice")
    )
    # There are only as many slices as tasks, so hash partitioning would give some tasks several.
    return sliced_df.repartitionByRange("_slice")


def with_adjacent_rows(
    df: DataFrame,
    key: str,
    tie_breakers: Sequence[str],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return distinct (key, ts_ms, tie breakers) rows with the previous and next row per key.

    ``previous`` and ``next`` are structs of ``ts_ms`` and the tie breakers. They are null for a
    key's first and last row, respectively.
    """
    order_cols = ["ts_ms", *tie_breakers]
    current_row = F.struct(*order_cols)
    key_window = Window.partitionBy(key).orderBy(*order_cols)

    def lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(current_row).over(window),
            "next": F.lead(current_row).over(window),
        }

    def link_regular_keys(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.repartition(key)
            .distinct()
            .withColumns(lag_lead_columns(key_window))
        )

    def link_hot_keys(subset_df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(key, "_slice").orderBy(*order_cols)
        linked_df = with_balanced_slices(
            subset_df.distinct(), key, *order_cols
        ).withColumns(lag_lead_columns(slice_window))
        is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
        boundary_df = linked_df.filter(~is_interior).withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in lag_lead_columns(key_window).items()
            }
        )
        return linked_df.filter(is_interior).unionByName(boundary_df).drop("_slice")

    return transform_by_key_size(
        df.select(key, *order_cols), key, link_regular_keys, link_hot_keys, hot_rows
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    forward: bool = False,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its timestamp.

    The match is added as the struct column ``mark``, which is null if there is none. With
    ``forward``, the earliest right row at or after the timestamp is used instead. ``right`` must
    have at most one row per key and millisecond.
    """
    payload = F.struct(*[column for column in right.columns if column != key]).alias(
        "mark"
    )
    combined_df = left.unionByName(
        right.select(key, "ts_ms", payload), allowMissingColumns=True
    )
    # The unique row id allows left rows with the same timestamp to be split across slices.
    timeline = materialize(
        combined_df.withColumn("_row", F.monotonically_increasing_id())
    ).withColumns(
        {
            "_position": F.col("ts_ms") * (-1 if forward else 1),
            "_is_probe": F.isnull("mark"),
        }
    )
    last_match = F.last("mark", ignorenulls=True)

    def forward_fill_matches(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("_position", "_is_probe")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return subset_df.withColumn("mark", last_match.over(running_window)).filter(
            "_is_probe"
        )

    def join_regular_keys(subset_df: DataFrame) -> DataFrame:
        return forward_fill_matches(subset_df, key).select(*left.columns, "mark")

    def join_hot_keys(subset_df: DataFrame) -> DataFrame:
        sliced_df = with_balanced_slices(
            subset_df, key, "_position", "_is_probe", "_row"
        )
        last_in_slice = F.max_by(
            "mark", F.when(~F.col("_is_probe"), F.col("_position"))
        )
        key_window = Window.partitionBy(key).orderBy("_slice")
        last_before_slice = last_match.over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            sliced_df.groupBy(key, "_slice")
            .agg(last_in_slice.alias("mark"))
            .select(key, "_slice", last_before_slice.alias("_carried"))
        )
        return (
            forward_fill_matches(sliced_df, key, "_slice")
            .join(carryover_df, [key, "_slice"])
            .select(*left.columns, F.coalesce("mark", "_carried").alias("mark"))
        )

    return transform_by_key_size(
        timeline, key, join_regular_keys, join_hot_keys, hot_rows
    )


def trailing_counts(
    df: DataFrame, key: str, span_ms: int, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """For each key and timestamp t, count rows at t (``rows``) and in (t - span, t] (``trailing``).

    The trailing count is the difference of two running totals, since a sliding frame would re-sum
    the whole span for every row. For hot keys, the end of each slice is replicated into the next.
    A slice holds at most one row per millisecond, regardless of burst size.
    """

    def count_per_timestamp(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(key, "ts_ms").agg(F.count("*").alias("rows"))

    def trailing_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("ts_ms")
        running_total, total_before_span = (
            F.sum("rows").over(window.rangeBetween(Window.unboundedPreceding, offset))
            for offset in (0, -span_ms)
        )
        return running_total - F.coalesce(total_before_span, F.lit(0))

    def count_regular_keys(subset_df: DataFrame) -> DataFrame:
        return count_per_timestamp(subset_df.repartition(key)).withColumn(
            "trailing", trailing_sum(key)
        )

    def count_hot_keys(subset_df: DataFrame) -> DataFrame:
        last_slice = period_index(F.col("ts_ms") + span_ms - 1, SLICE_MS)
        return (
            count_per_timestamp(subset_df)
            .withColumn("_slice", F.explode(F.sequence(time_slice(), last_slice)))
            .withColumn("trailing", trailing_sum(key, "_slice"))
            .filter(F.col("_slice") == time_slice())
            .drop("_slice")
        )

    return transform_by_key_size(
        df.select(key, "ts_ms"), key, count_regular_keys, count_hot_keys, hot_rows
    )
