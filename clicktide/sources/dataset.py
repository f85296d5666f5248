"""Readers for a site's dataset: a folder with one Parquet table, ``NAME.parquet``, per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.event_json import EVENT_SCHEMA
from clicktide.sources.log_folders import LINE_SCHEMA
from clicktide.sources.result_store import PAGE_STATS

_CELL_SCHEMA = "row_key string, qualifier string, written_ms bigint, cell_value binary"

SCHEMAS = {
    "log_events": f"{EVENT_SCHEMA}, received_at timestamp_ntz",
    "log_lines": f"line_id bigint, {LINE_SCHEMA}",
    "collector_requests": (
        "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
    ),
    "page_cells": _CELL_SCHEMA,
    "summary_cells": f"result_table string, {_CELL_SCHEMA}",
    "stats_requests": (
        "request_id bigint, route string, date_text string, start_text string, end_text string,"
        " url string, limit_text string"
    ),
    "funnel_steps": "funnel string, step int, step_url string",
    "visitor_reviews": (
        "review_id bigint, user_id string, verdict string, reviewed_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored cells of all five result tables as a single cell dump."""
    summary_cells = read_table(spark, data_dir, "summary_cells")
    page_cells = read_table(spark, data_dir, "page_cells")
    return summary_cells.filter(F.col("result_table") != PAGE_STATS.name).unionByName(
        page_cells.withColumn("result_table", F.lit(PAGE_STATS.name))
    )
