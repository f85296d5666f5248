"""Metric calculations shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clients may send any 64-bit duration, so a bigint sum can overflow, and decimal sums are slow.
# Splitting each value into three parts of this many bits lets bigints sum four trillion values.
_PART_BITS = 21


def split_bigint(value: Column) -> list[Column]:
    """Split a non-negative bigint into its low, middle and high bits."""
    mask = 2**_PART_BITS - 1
    return [
        F.shiftright(value, index * _PART_BITS).bitwiseAND(mask) for index in range(3)
    ]


def exact_sum(parts: Sequence[Column | str]) -> Column:
    """Aggregate values split by :func:`split_bigint` into an exact decimal sum."""
    low, middle, high = (F.sum(part).cast("decimal(19,0)") for part in parts)
    return (high * 2**_PART_BITS + middle) * 2**_PART_BITS + low


def floor_mean(total: Column, count: Column) -> Column:
    """Return the exact floor of ``total / count`` for a non-negative total; null if count is 0."""
    return F.when(count > 0, F.call_function("div", total, count))


def conversion_rate(users: Column, previous_users: Column) -> Column:
    """Return users as a percentage of the previous step, rounded half up to two decimals.

    The rate is 100 if there is no previous step, and 0 if the previous step has no users.
    """
    return (
        F.when(previous_users.isNull(), 100.0)
        .when(
            previous_users > 0, F.floor(users / previous_users * 100 * 100 + 0.5) / 100
        )
        .otherwise(0.0)
    )


def decode_counter(cell: Column) -> Column:
    """Decode a binary counter: big-endian if 8 bytes, otherwise decimal text; 0 if invalid."""
    text = cell.cast("string")
    digits = F.when(F.length(cell) == 8, F.conv(F.hex(cell), 16, -10)).when(
        text.rlike(r"\A[+-]?[0-9]+\z"), text
    )
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))
