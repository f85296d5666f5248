"""Pipeline health and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import monitoring
from clicktide.queries.shared import read_shop_events
from clicktide.sources.cell_dump import decode_cells
from clicktide.sources.dataset import read_cells, read_table
from clicktide.sources.result_store import (
    DAILY_STATS,
    FUNNEL_STATS,
    HOURLY_STATS,
    USER_RETENTION,
    filter_valid_row_keys,
)


def collector_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and events that the collector accepts and rejects, by day and reason."""
    return monitoring.ingestion_outcome_counts(
        read_table(spark, data_dir, "collector_requests")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily arrival delays and count the late events that a nightly run would miss."""
    return monitoring.arrival_delays(read_shop_events(spark, data_dir))


def stored_stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the stored result tables are inconsistent with each other."""
    cells = read_cells(spark, data_dir)
    tables = [
        filter_valid_row_keys(decode_cells(cells, layout), layout)
        for layout in (DAILY_STATS, HOURLY_STATS, USER_RETENTION, FUNNEL_STATS)
    ]
    return monitoring.find_inconsistencies(*tables)
