"""Utilities for handling data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.runtime import materialize

# Maximum number of salt buckets per join key.
NUM_SALTS = 1024
# Minimum row count for a key to be considered hot.
HOT_KEY_THRESHOLD = 10_000

Transform = Callable[[DataFrame], DataFrame]


def transform_by_key_size(
    df: DataFrame,
    key: str,
    regular_transform: Transform,
    hot_transform: Transform,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Union a cheap transform of regular keys with an equivalent skew-safe transform of hot keys.

    Detecting hot keys takes one pass over the key column, which must not be null. They are kept in
    a DataFrame, so there can be any number of them: Spark broadcasts it if it is small and
    otherwise splits the skewed partitions of the join.
    """
    # Joining on the key itself would partition the rows by key, and later steps would inherit that.
    key_hash = F.xxhash64(key)
    key_counts = df.groupBy(key_hash.alias("_hot")).count()
    hot_keys = materialize(key_counts.filter(F.col("count") >= hot_rows).select("_hot"))
    if hot_keys.isEmpty():
        return regular_transform(df)
    regular_df, hot_df = (
        df.join(hot_keys, key_hash == F.col("_hot"), how)
        for how in ("left_anti", "left_semi")
    )
    return regular_transform(regular_df).unionByName(hot_transform(hot_df))


def hash_salt(column: str, num_salts: Column | int = NUM_SALTS) -> Column:
    """Hash the column to a salt in [0, ``num_salts``) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_salts)).cast("int")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join of a skewed left side with a right side of any size.

    Left rows are salted by ``spread_by``. Each right row is replicated only for the salts its join
    key has on the left, so a rare key needs one copy while a hot key is spread across many tasks.
    The left side is read twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a spread join is 'inner' or 'left', not {how!r}")
    salted_left = left.withColumn("_salt", hash_salt(spread_by))
    replicated_right = salted_left.select(*on, "_salt").distinct().join(right, list(on))
    # Force a sort-merge join: broadcasting the left side would put a hot key's matches in one task.
    return salted_left.join(replicated_right.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
