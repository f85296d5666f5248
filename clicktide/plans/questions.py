"""Answer a table of stats requests from stored metrics, for one route or for all routes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators import answers
from clicktide.runtime import run_in_parallel, materialize
from clicktide.sources import result_store
from clicktide.sources.day_tables import TableLayout
from clicktide.sources.filesystem import Folder
from clicktide.sources.rejects import keep_rejects

# Maps each route to the table it reads and the operator that handles it.
ROUTES = {
    "daily": (result_store.DAILY_STATS, answers.answer_daily),
    "daily_range": (result_store.DAILY_STATS, answers.answer_daily_range),
    "top_pages": (result_store.PAGE_STATS, answers.answer_top_pages),
    "page_detail": (result_store.PAGE_STATS, answers.answer_page_detail),
    "hourly": (result_store.HOURLY_STATS, answers.answer_hourly),
    "retention": (result_store.USER_RETENTION, answers.answer_retention),
    "funnel": (result_store.FUNNEL_STATS, answers.answer_funnel),
}

# Reads a result table from a result store or directly from a cell dump. Given a DataFrame of
# lookup keys (day, or day and URL), it may prune rows that do not match.
RowSource = Callable[[TableLayout, DataFrame | None], DataFrame]


def answer_route(
    requests: DataFrame, route: str, row_source: RowSource, output: Folder
) -> DataFrame:
    """Answer all requests for one route and quarantine invalid ones with their reject reason."""
    validated = answers.validate_requests(requests.filter(F.col("route") == route))
    keep_rejects(
        validated.select(*requests.columns, "reason"), output, f"questions-{route}"
    )
    return _answer_validated_requests(validated, route, row_source)


def answer_all_routes(
    requests: DataFrame, row_source: RowSource, output: Folder
) -> DataFrame:
    """Answer requests for all routes using a common schema and quarantine invalid ones.

    Each matching table row becomes a response item, numbered from 1, with its ``row_key`` and
    metrics. A request with no items gets one row with ``item_no`` 0 and status ``bad_request`` or
    ``empty``. A range that ends before it starts is treated as valid here and reported as empty.
    """
    reason = F.when(
        F.col("route").isin(*ROUTES), F.nullif("reason", F.lit("start_after_end"))
    )
    validated = answers.validate_requests(requests).withColumn(
        "reason", reason.otherwise("bad_route")
    )
    keep_rejects(validated.select(*requests.columns, "reason"), output, "questions")
    route_tasks = [
        partial(_build_response_items, validated, route, row_source) for route in ROUTES
    ]
    items = materialize(
        reduce(DataFrame.union, run_in_parallel(output.spark, route_tasks))
    )
    status = F.when(F.col("reason").isNull(), "empty").otherwise("bad_request")
    unmatched = validated.join(
        items.filter("item_no = 1"), "request_id", "left_anti"
    ).select("request_id", F.lit(0).alias("item_no"), "route", status.alias("status"))
    return items.unionByName(unmatched, allowMissingColumns=True)


def _answer_validated_requests(
    validated: DataFrame, route: str, row_source: RowSource
) -> DataFrame:
    layout, handler = ROUTES[route]
    key_columns = ["day", "url"] if route == "page_detail" else ["day"]
    lookup_keys = (
        validated.filter(F.col("reason").isNull()).select(key_columns)
        if layout.grows
        else None
    )
    return handler(validated, row_source(layout, lookup_keys))


def _build_response_items(
    validated: DataFrame, route: str, row_source: RowSource
) -> DataFrame:
    results = _answer_validated_requests(
        validated.filter(F.col("route") == route), route, row_source
    )
    key_columns = ROUTES[route][0].key

    def first_existing_column(*names: str, data_type: str = "bigint") -> Column:
        existing = [F.col(name) for name in names if name in results.columns]
        return [*existing, F.lit(None)][0].cast(data_type).alias(names[0])

    if route == "funnel":
        results = results.join(validated.select("request_id", "day"), "request_id")
    if "status" in results.columns:
        results = results.filter("status = 'ok'").withColumn("rank", F.lit(1))
    if "rank" not in results.columns:
        request_window = Window.partitionBy("request_id").orderBy(*key_columns)
        results = results.withColumn("rank", F.row_number().over(request_window))
    return results.select(
        "request_id",
        F.col("rank").alias("item_no"),
        F.lit(route).alias("route"),
        F.lit("ok").alias("status"),
        F.concat_ws("_", *key_columns).alias("row_key"),
        first_existing_column("pv"),
        first_existing_column("users", "uv", "unique_users"),
        first_existing_column("avg_duration"),
        first_existing_column("total_events"),
        first_existing_column("rate", data_type="double"),
    )
