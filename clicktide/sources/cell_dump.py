"""Decode result history exported from a wide-column store, with one row per cell version.

A dump has the columns result_table, row_key, qualifier, written_ms and cell_value. Decoding selects
the latest version of each cell and pivots qualifiers into columns in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.measures import decode_counter
from clicktide.sources.day_tables import TableLayout
from clicktide.sources.result_store import (
    DAILY_STATS,
    FUNNEL_STATS,
    HOURLY_STATS,
    PAGE_STATS,
    USER_RETENTION,
)

# Maps each table's counter columns to their qualifiers in the dump.
_COUNTERS = {
    DAILY_STATS: {
        "pv": "pv",
        "uv": "uv",
        "avg_duration": "avgDuration",
        "total_events": "totalEvents",
    },
    PAGE_STATS: {"pv": "pv"},
    HOURLY_STATS: {"pv": "pv", "uv": "uv", "total_events": "totalEvents"},
    USER_RETENTION: {"users": "users"},
    FUNNEL_STATS: {"users": "c"},
}


def decode_cells(
    cells: DataFrame, layout: TableLayout, requested_keys: DataFrame | None = None
) -> DataFrame:
    """Decode a cell dump into the rows of a result table, including their ``row_key``.

    Missing or unparseable counters default to 0. Malformed row key components become null.
    If given, ``requested_keys`` limits decoding to its ``day`` values or (day, url) pairs.
    """
    if requested_keys is not None:
        cells = _filter_requested_cells(cells, requested_keys)
    value = F.col("cell_value")
    agg_exprs = [
        F.coalesce(
            _latest_cell_value(qualifier, decode_counter(value)), F.lit(0)
        ).alias(column)
        for column, qualifier in _COUNTERS[layout].items()
    ]
    if layout == FUNNEL_STATS:
        agg_exprs.append(
            _latest_cell_value("url", F.make_valid_utf8(value.cast("string"))).alias(
                "url"
            )
        )
    pivoted = (
        cells.filter(F.col("result_table") == layout.name)
        .groupBy("row_key")
        .agg(*agg_exprs)
    )
    return pivoted.withColumns(
        {layout.day: F.substring("row_key", 1, 8), **_extra_columns(layout)}
    )


def _filter_requested_cells(cells: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Filter by row key range so the scan can skip other days, then semi-join on the key hash."""
    row_key = F.col("row_key")
    first_day, last_day = requested_keys.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return cells.limit(0)
    in_range = cells.filter(
        (row_key >= first_day) & (row_key < f"{int(last_day) + 1:08}")
    )
    join_key = (
        row_key if "url" in requested_keys.columns else F.substring(row_key, 1, 8)
    )
    key_hashes = requested_keys.select(
        F.xxhash64(F.concat_ws("_", *requested_keys.columns)).alias("_asked")
    ).distinct()
    return in_range.join(
        key_hashes, F.xxhash64(join_key) == F.col("_asked"), "left_semi"
    )


def _latest_cell_value(qualifier: str, value: Column) -> Column:
    matches_qualifier = F.col("qualifier") == qualifier
    return F.max_by(
        F.when(matches_qualifier, value), F.when(matches_qualifier, F.col("written_ms"))
    )


def _extra_columns(layout: TableLayout) -> dict[str, Column]:
    row_key = F.col("row_key")
    suffix = F.when(F.substring(row_key, 9, 1) == "_", F.substr(row_key, F.lit(10)))
    if layout == PAGE_STATS:
        null_bigint = F.lit(None).cast("bigint")
        return {"url": suffix, "avg_duration": null_bigint, "unique_users": null_bigint}
    if layout == HOURLY_STATS:
        return {
            "hour": F.when(row_key.rlike(r"\A[0-9]{8}([01][0-9]|2[0-3])\z"), row_key)
        }
    if layout == USER_RETENTION:
        return {"active_day": suffix}
    if layout == FUNNEL_STATS:
        return {
            "step": F.when(suffix.rlike(r"\A(0|[1-9][0-9]*)\z"), suffix.try_cast("int"))
        }
    return {}
